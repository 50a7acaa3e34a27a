"""Append-only bars with per-feed watermarks. Ticks that arrive after their bucket has closed are dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksentry.config import validate_bar_width
from ticksentry.functions.arithmetic import sum_if
from ticksentry.functions.clock import add_seconds, time_bucket
from ticksentry.operators.bars import (
    merge_sums,
    aggregate_bar_sums,
    finalize_bars,
    merge_feed_sums,
)
from ticksentry.operators.feed_logs import find_bucket_closing_rows
from ticksentry.operators.frames import collect_session_dates
from ticksentry.operators.joins import lookup_join
from ticksentry.operators.ticks import clean_ticks
from ticksentry.schemas import (
    FEED,
    FEED_BAR_SUMS,
    FEED_BARS,
    FEED_KEY,
    LONG,
    TIMESTAMP,
    build_schema,
)
from ticksentry.session import run_concurrently
from ticksentry.sinks.ledger import BatchLog, CompactingBatchLog
from ticksentry.streaming.live import LiveJob
from ticksentry.workspace import materialize

_FEED_PROGRESS_SCHEMA = build_schema(
    FEED, reached=TIMESTAMP, ticks=LONG, dropped_ticks=LONG
)


def _merge_feed_progress(progress: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("ticks", "dropped_ticks")]
    return progress.groupBy(*FEED_KEY).agg(
        F.max("reached").alias("reached"), *sum_exprs
    )


class FeedWatermarkBars(LiveJob):
    """Builds per-feed bars from a raw tick stream. Each feed's rows must arrive in log order.

    A bucket closes when its feed delivers a tick with an event time at least ``wait_seconds`` past the bucket's end.
    Unlike Spark's watermark, which is shared by all feeds and advances between batches, this is evaluated per feed
    and row, so the result is independent of other feeds and of batch boundaries.
    """

    def __init__(
        self,
        folder: str,
        instruments: DataFrame,
        minutes: int = 1,
        wait_seconds: int = 10,
    ):
        if wait_seconds < 0:
            raise ValueError("wait_seconds can't be negative")
        super().__init__(f"{folder}/{validate_bar_width(minutes)}min")
        spark = instruments.sparkSession
        self.instruments = instruments
        self.minutes = minutes
        self.wait_seconds = wait_seconds
        self.bars = BatchLog(spark, f"{self.folder}/bars", FEED_BARS)
        self._progress = CompactingBatchLog(
            spark,
            f"{self.folder}/progress",
            _FEED_PROGRESS_SCHEMA,
            _merge_feed_progress,
        )
        self._sums = CompactingBatchLog(
            spark,
            f"{self.folder}/sums",
            build_schema(FEED_BAR_SUMS, reached=TIMESTAMP),
            self._still_open,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_ticks(stream.filter(F.col("ts_ns").isNotNull())).drop("ref_a")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        closing_rows = materialize(
            find_bucket_closing_rows(batch, self.minutes, closer=self.wait_seconds)
        )
        dates = collect_session_dates(closing_rows)
        previous_max_times = self._clocks(
            self._progress.read(dates, before=batch_id), "old_clock"
        )
        sums = materialize(
            self._sums_by_lateness(
                batch, closing_rows.join(previous_max_times, list(FEED_KEY), "left")
            )
        )
        progress = sums.groupBy(*FEED_KEY).agg(
            F.max("reached").alias("reached"),
            F.sum("ticks").alias("ticks"),
            sum_if(F.col("late"), "ticks").alias("dropped_ticks"),
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self._sums.record(
                sums.filter(~F.col("late") & F.col("token").isNotNull()), batch_id
            ),
            lambda: self._progress.record(progress, batch_id),
        )
        max_times = self._clocks(self._progress.read(dates), "new_clock").join(
            previous_max_times, list(FEED_KEY), "left"
        )
        on_time_sums = lookup_join(
            self._sums.read(dates),
            max_times,
            FEED_KEY,
            salt_by=["token", "bucket_start"],
        )
        newly_closed_sums = on_time_sums.filter(
            self._closed_by(F.col("new_clock")) & ~self._closed_by(F.col("old_clock"))
        )
        self.bars.record(
            finalize_bars(
                merge_sums(newly_closed_sums, by=["feed_id"]), self.instruments
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.bars.read()

    def dropped(self) -> DataFrame:
        """Return the number of timestamped ``ticks`` received and of ``dropped_ticks``, per session and feed."""
        return _merge_feed_progress(self._progress.read()).drop("reached")

    def _still_open(self, sums: DataFrame) -> DataFrame:
        """Compact the sums of completed batches, keeping only the buckets that those batches left open."""
        sums_with_max_time = lookup_join(
            sums,
            self._clocks(sums, "clock"),
            FEED_KEY,
            salt_by=["token", "bucket_start"],
        )
        return merge_feed_sums(
            sums_with_max_time.filter(~self._closed_by(F.col("clock"))),
            F.max("reached").alias("reached"),
        )

    def _sums_by_lateness(self, batch: DataFrame, closing_rows: DataFrame) -> DataFrame:
        """Aggregate a batch by feed and ``late`` flag, set for ticks whose bucket had closed in this or a prior batch."""
        bucketed_ticks = batch.withColumn(
            "bucket_start", time_bucket("event_time", self.minutes)
        )
        is_late = self._closed_by(F.col("old_clock")) | F.coalesce(
            F.col("row_no") > F.col("closer"), F.lit(False)
        )
        ticks = lookup_join(
            bucketed_ticks,
            closing_rows,
            [*FEED_KEY, "bucket_start"],
            salt_by=["row_no"],
        ).withColumn("late", is_late)
        progress_exprs = [
            F.count("*").alias("ticks"),
            F.max("event_time").alias("reached"),
        ]
        return aggregate_bar_sums(
            ticks, self.minutes, by=["feed_id", "late"], extra=progress_exprs
        )

    def _closed_by(self, max_event_time: Column) -> Column:
        closing_time = add_seconds(
            "bucket_start", self.minutes * 60 + self.wait_seconds
        )
        return max_event_time.isNotNull() & (max_event_time >= closing_time)

    @staticmethod
    def _clocks(progress: DataFrame, output_col: str) -> DataFrame:
        return progress.groupBy(*FEED_KEY).agg(F.max("reached").alias(output_col))
