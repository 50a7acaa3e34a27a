"""Low-latency monitor built on Spark's native state store and watermarks.

Bars, spikes and alerts are append-only and never updated. The trade-off is that ticks older than the
watermark are dropped and only a count is recorded, whereas :mod:`ticksentry.streaming.monitor` includes late ticks.
"""

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from ticksentry.config import DEFAULT_RULES, MonitorRules, validate_bar_width
from ticksentry.operators.bars import bar_aggregates, finalize_bars
from ticksentry.operators.frames import create_literal_df, union_by_name
from ticksentry.operators.signals import (
    filter_alerts,
    detect_spikes,
    flag_alerts,
    require_unique,
)
from ticksentry.operators.ticks import clean_ticks, decode, drop_modifies, union_feeds
from ticksentry.schemas import ALERTS, BARS, LONG, SPIKES, TOKEN_DAY, build_schema
from ticksentry.session import register_pickle_by_value
from ticksentry.sinks.tables import StoredTable
from ticksentry.streaming.live import append_stream, await_all, read_parquet_stream

register_pickle_by_value(__name__)

_MILLIS_PER_DAY = 86_400_000
_DROPPED_ROWS_SCHEMA = build_schema(batch_id=LONG, dropped_rows=LONG)
_STREAM_PROGRESS_SCHEMA = build_schema(stream=LONG, ts_ns=LONG)


def split_by_feed(stream: DataFrame, feed_ids: Iterable[int]) -> list[DataFrame]:
    """Split a raw tick stream into one stream per feed. A tick from a feed not in ``feed_ids`` fails the query."""
    feed_col, feed_ids = F.col("feed_id"), sorted(set(feed_ids))
    unknown_feed_error = F.raise_error(
        F.format_string("feed %d has no watermark of its own", feed_col)
    ).cast("boolean")
    is_first_feed = F.when(
        feed_col.isin(feed_ids), feed_col.isin(feed_ids[:1])
    ).otherwise(unknown_feed_error)
    return [
        stream.where(is_first_feed),
        *(stream.where(feed_col == feed_id) for feed_id in feed_ids[1:]),
    ]


def build_watermarked_bars(
    feeds: Sequence[DataFrame],
    instruments: DataFrame,
    minutes: int = 1,
    delay: str = "0 seconds",
) -> DataFrame:
    """Aggregate raw tick streams into a stream of closed bars.

    Each stream has its own watermark and the global watermark is their minimum, so with :func:`split_by_feed` a
    lagging feed loses no ticks. An idle stream stalls the watermark and blocks all bar output.
    """
    ticks = decode(
        union_feeds(
            *[clean_ticks(feed).withWatermark("event_time", delay) for feed in feeds]
        )
    )
    agg_df = ticks.groupBy(
        F.window("event_time", f"{validate_bar_width(minutes)} minutes"), *TOKEN_DAY
    ).agg(*bar_aggregates())
    return finalize_bars(
        agg_df.withColumn("bucket_start", F.col("window.start")), instruments
    )


def _number_new_spikes(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Assign a running ``repeat_count`` to new spikes for one token and day. Assumes at most one spike per bucket."""
    if state.hasTimedOut:
        state.remove()
        return
    spikes = pd.concat(chunks).sort_values("millis")
    prev_count = state.get[0] if state.exists else 0
    state.update((prev_count + len(spikes),))
    state.setTimeoutTimestamp(
        max(int(spikes["millis"].max()), state.getCurrentWatermarkMs())
        + _MILLIS_PER_DAY
    )
    yield pd.DataFrame(
        {
            "spike": spikes["spike"].to_numpy(),
            "repeat_count": range(prev_count + 1, prev_count + len(spikes) + 1),
        }
    )


def build_alert_stream(
    spikes: DataFrame, rules: MonitorRules = DEFAULT_RULES
) -> DataFrame:
    """Build an alert stream from spikes arriving in event-time order. Daily counter state expires after the day ends."""
    # Serialize each row to JSON for the Python UDF, because pandas casts integer columns with nulls to float.
    serialized_df = spikes.withWatermark("bucket_start", "1 day").select(
        *TOKEN_DAY,
        "bucket_start",
        F.unix_millis("bucket_start").alias("millis"),
        F.to_json(F.struct(*SPIKES.names)).alias("spike"),
    )
    counted_df = serialized_df.groupBy(*TOKEN_DAY).applyInPandasWithState(
        _number_new_spikes,
        "spike string, repeat_count long",
        "spikes long",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    parsed_df = counted_df.withColumn("spike", F.from_json("spike", SPIKES)).select(
        "spike.*", "repeat_count"
    )
    return filter_alerts(flag_alerts(parsed_df, rules))


class WatermarkedMonitor:
    """Three chained streaming queries that write ``bars``, ``spikes`` and ``alerts``, each with its own checkpoint.

    Spark does not support arbitrary stateful processing after a streaming aggregation, so each stage reads the
    previous stage's output table.
    """

    def __init__(
        self,
        base_path: str,
        instruments: DataFrame,
        baselines: DataFrame,
        rules: MonitorRules = DEFAULT_RULES,
    ):
        require_unique(token=instruments, symbol=baselines)
        self.spark = instruments.sparkSession
        self.folder = f"{base_path}/{rules.minutes}min"
        self.instruments = instruments
        self.baselines = baselines
        self.rules = rules
        self.bars = StoredTable(self.spark, f"{self.folder}/bars", BARS)
        self.spikes = StoredTable(self.spark, f"{self.folder}/spikes", SPIKES)
        self.alerts = StoredTable(self.spark, f"{self.folder}/alerts", ALERTS)
        self.dropped = StoredTable(
            self.spark, f"{self.folder}/dropped", _DROPPED_ROWS_SCHEMA, ["batch_id"]
        )
        self._reached = StoredTable(
            self.spark,
            f"{self.folder}/reached",
            _STREAM_PROGRESS_SCHEMA,
            partition_by=(),
        )
        self._reported = -1

    def start_bars(
        self,
        feeds: Sequence[DataFrame],
        delay: str = "0 seconds",
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query that appends each bar once all ``feeds`` have advanced ``delay`` past its window end.

        Spark does not restore per-stream watermarks on restart and would wait for new data on every stream. To
        avoid this, each stream is seeded with a heartbeat carrying its last recorded event time.
        """
        self._reached.read().coalesce(1).write.mode("append").parquet(
            f"{self.folder}/heartbeats"
        )
        heartbeats = read_parquet_stream(
            self.spark, f"{self.folder}/heartbeats", _STREAM_PROGRESS_SCHEMA
        )
        feeds_with_heartbeats = [
            union_by_name(
                drop_modifies(feed)
                .drop("hdr_1", "hdr_2", "hdr_3")
                .observe(str(stream_id), F.max("ts_ns")),
                heartbeats.where(F.col("stream") == stream_id),
            )
            for stream_id, feed in enumerate(feeds)
        ]
        bars = build_watermarked_bars(
            feeds_with_heartbeats, self.instruments, self.rules.minutes, delay
        )
        return append_stream(
            bars, self.bars, f"{self.folder}/checkpoints/bars", trigger_interval
        )

    def record_progress(self, bars_query: StreamingQuery) -> None:
        """Persist each feed's max event time, and write each batch's count of dropped late rows to ``dropped``.

        Late rows are counted after partial aggregation. Spark only retains progress for recent batches, so call
        this regularly while the bars query is running.
        """
        max_event_times = []
        for progress in bars_query.recentProgress:
            if progress.numInputRows and progress.batchId > self._reported:
                self._reported = progress.batchId
                max_event_times += [
                    (int(stream_id), max_ts_ns)
                    for stream_id, (max_ts_ns,) in progress.observedMetrics.items()
                ]
                if dropped_count := sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                ):
                    self.dropped.replace(
                        create_literal_df(
                            self.spark,
                            [(progress.batchId, dropped_count)],
                            _DROPPED_ROWS_SCHEMA,
                        )
                    )
        if max_event_times:
            combined_df = create_literal_df(
                self.spark,
                max_event_times + self._reached.read().collect(),
                _STREAM_PROGRESS_SCHEMA,
            )
            self._reached.replace(
                combined_df.groupBy("stream").agg(F.max("ts_ns").alias("ts_ns")),
                clustered=True,
            )

    def catch_up_bars(
        self, feeds: Sequence[DataFrame], delay: str = "0 seconds"
    ) -> DataFrame:
        """Run the bars stage on all currently available data and return the bars."""
        query = self.start_bars(feeds, delay)
        await_all([query], lambda: self.record_progress(query))
        return self.bars.read()

    def start_spikes(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query that detects spikes in new bars and appends them to ``spikes``."""
        spikes = detect_spikes(self._follow(self.bars), self.baselines, self.rules)
        return append_stream(
            spikes, self.spikes, f"{self.folder}/checkpoints/spikes", trigger_interval
        )

    def start_alerts(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query that derives alerts from new spikes and appends them to ``alerts``."""
        return append_stream(
            self.alert_stream(),
            self.alerts,
            f"{self.folder}/checkpoints/alerts",
            trigger_interval,
        )

    def alert_stream(self) -> DataFrame:
        """Return the alerts as a streaming DataFrame, for use with other sinks such as the console."""
        return build_alert_stream(self._follow(self.spikes), self.rules)

    def start(
        self, feeds: Sequence[DataFrame], delay: str, trigger_interval: str
    ) -> list[StreamingQuery]:
        """Start all stages with the given ``trigger_interval`` and return their queries, with the bars query first."""
        return [
            self.start_bars(feeds, delay, trigger_interval),
            self.start_spikes(trigger_interval),
            self.start_alerts(trigger_interval),
        ]

    def catch_up(
        self, feeds: Sequence[DataFrame], delay: str = "0 seconds"
    ) -> DataFrame:
        """Run the stages sequentially on all currently available data and return the alerts."""
        self.catch_up_bars(feeds, delay)
        self.start_spikes().awaitTermination()
        self.start_alerts().awaitTermination()
        return self.alerts.read()

    def _follow(self, table: StoredTable) -> DataFrame:
        # Micro-batches have partition columns last. A stream started on an empty table can't infer that order.
        read_schema = StructType(
            sorted(table.schema, key=lambda field: field.name in table.partition_by)
        )
        return self.spark.readStream.schema(read_schema).parquet(table.path)
