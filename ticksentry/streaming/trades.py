"""Streaming views of priced trades: latest prices, sliding-window spikes and bursts. Late trades are never dropped."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksentry.analytics.prices import volume_aggregates
from ticksentry.config import FIVE_MINUTE_RULES, MonitorRules
from ticksentry.functions.clock import (
    date_of,
    from_feed_epoch,
    is_on_session_date,
    period_index,
    add_seconds,
    time_bucket,
)
from ticksentry.operators.frames import union_by_name
from ticksentry.operators.signals import is_spike, require_unique, scale_baselines
from ticksentry.operators.ticks import TICK_ORDER, filter_priced_trades
from ticksentry.schemas import (
    DATE,
    FEED,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    TOKEN_DAY,
    build_schema,
)
from ticksentry.sinks.ledger import CompactingBatchLog
from ticksentry.sinks.tables import StoredTable
from ticksentry.streaming.live import LiveJob
from ticksentry.streaming.state import HourlyTable, get_distinct_dates
from ticksentry.workspace import materialize

_LAST_TRADES_SCHEMA = build_schema(
    FEED,
    token=LONG,
    ts_ns=LONG,
    row_no=LONG,
    price=LONG,
    trades=LONG,
    traded_qty=LONG,
    batch_id=LONG,
)
_SLIDING_WINDOWS_SCHEMA = build_schema(
    span_date=DATE,
    span_start=TIMESTAMP,
    token=LONG,
    symbol=STRING,
    trades=LONG,
    traded_qty=LONG,
    base_trades=LONG,
)
_BURSTS_SCHEMA = build_schema(
    session_date=DATE,
    token=LONG,
    burst_start=TIMESTAMP,
    burst_end=TIMESTAMP,
    trades=LONG,
    traded_qty=LONG,
    low_price=LONG,
    high_price=LONG,
)


class LastTrades(LiveJob):
    """Maintains one row per token with its last price and the trade count and volume of its latest traded session.

    Each row stores the ID of the last applied batch, so a replayed batch isn't double-counted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.table = StoredTable(
            spark, f"{folder}/last_trades", _LAST_TRADES_SCHEMA, partition_by=()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_priced_trades(stream).select(
            *TOKEN_DAY, *TICK_ORDER, "price", "qty"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.recover()
        stored_totals = self.table.read()
        if not stored_totals.filter(F.col("batch_id") >= batch_id).isEmpty():
            return
        last_trade = F.max(F.struct(*TICK_ORDER, "price")).alias("last")
        batch_totals = (
            batch.groupBy(*TOKEN_DAY)
            .agg(last_trade, *volume_aggregates())
            .select("*", "last.*")
        )
        daily_totals = (
            union_by_name(stored_totals, batch_totals.drop("last"))
            .groupBy(*TOKEN_DAY)
            .agg(
                last_trade,
                F.sum("trades").alias("trades"),
                F.sum("traded_qty").alias("traded_qty"),
            )
        )
        latest_day = F.max(
            F.struct("session_date", "last.*", "trades", "traded_qty")
        ).alias("day")
        latest_totals = (
            daily_totals.groupBy("token").agg(latest_day).select("token", "day.*")
        )
        self.table.rewrite(latest_totals.withColumn("batch_id", F.lit(batch_id)))

    def result(self) -> DataFrame:
        return self.table.read().select(
            "token",
            "session_date",
            from_feed_epoch("ts_ns").alias("last_time"),
            F.col("price").alias("last_price"),
            F.col("trades").alias("day_trades"),
            F.col("traded_qty").alias("day_qty"),
        )


class SlidingSpikes(LiveJob):
    """Detects spikes in bar-width windows that slide by one minute, catching bursts that cross bucket boundaries."""

    def __init__(
        self,
        folder: str,
        instruments: DataFrame,
        baselines: DataFrame,
        rules: MonitorRules = FIVE_MINUTE_RULES,
    ):
        require_unique(token=instruments, symbol=baselines)
        super().__init__(f"{folder}/{rules.minutes}min")
        spark = instruments.sparkSession
        self.rules = rules
        scaled_baselines = scale_baselines(baselines, rules.minutes).filter(
            F.col("base_trades") > 0
        )
        self.watched = instruments.join(scaled_baselines, "symbol")
        self.spikes = HourlyTable(
            spark,
            f"{self.folder}/spikes",
            _SLIDING_WINDOWS_SCHEMA,
            day="span_date",
            moment="span_start",
        )
        self._spans = CompactingBatchLog(
            spark,
            f"{self.folder}/spans",
            build_schema(_SLIDING_WINDOWS_SCHEMA, hour=INT),
            self._by_hour,
            day="span_date",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            filter_priced_trades(stream)
            .filter(is_on_session_date())
            .select("token", "event_time", "qty")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by minute so that the overlapping windows fan out per-minute rows, not individual trades.
        windows = (
            batch.groupBy("token", time_bucket("event_time").alias("minute"))
            .agg(*volume_aggregates())
            .join(self.watched, "token")
            .withColumn(
                "span_start",
                F.window("minute", f"{self.rules.minutes} minutes", "1 minute").start,
            )
            .withColumn("span_date", date_of("span_start"))
        )
        batch_totals = materialize(self._add_up(windows))
        hours = self.spikes.hours_of(batch_totals)
        self._spans.record(self.spikes.with_hour(batch_totals), batch_id)
        totals = self._add_up(
            self._spans.read(get_distinct_dates(hours)).filter(self.spikes.among(hours))
        )
        self.spikes.restate(
            totals.filter(is_spike(self.rules.spike_multiple, count="trades")), hours
        )

    def result(self) -> DataFrame:
        return self.spikes.read().drop("span_date")

    def _by_hour(self, windows: DataFrame) -> DataFrame:
        return self.spikes.with_hour(self._add_up(windows)).orderBy("hour")

    @staticmethod
    def _add_up(windows: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("trades", "traded_qty")]
        return windows.groupBy(
            "span_date", "span_start", "token", "symbol", "base_trades"
        ).agg(*sum_exprs)


class TradeBursts(LiveJob):
    """Sessionizes each token's trades into runs of at least ``min_trades`` trades, at most ``gap_seconds`` apart.

    Runs of every length are kept in state, because a late trade can merge two short ones. A batch recomputes only the
    tokens that traded in it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = 10,
        min_trades: int = 20,
    ):
        super().__init__(folder)
        self.gap_seconds = gap_seconds
        self.min_trades = min_trades
        self.bursts = StoredTable(spark, f"{folder}/bursts", _BURSTS_SCHEMA)
        self._runs = CompactingBatchLog(
            spark, f"{folder}/runs", _BURSTS_SCHEMA, self._unite
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            filter_priced_trades(stream)
            .filter(is_on_session_date())
            .select(*TOKEN_DAY, "event_time", "price", "qty")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # All trades in one period of gap_seconds belong to the same run. Pre-aggregating by period bounds
        # the number of rows in each window partition, regardless of how many trades the token has that day.
        period_stats = batch.groupBy(
            *TOKEN_DAY, period_index("event_time", self.gap_seconds)
        ).agg(
            F.min("event_time").alias("burst_start"),
            F.max("event_time").alias("burst_end"),
            *volume_aggregates(),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        batch_runs = materialize(self._unite(period_stats))
        dates = self._runs.record(batch_runs, batch_id)
        updated_runs = self._unite(
            self._runs.read(dates).join(batch_runs, list(TOKEN_DAY), "left_semi")
        )
        self.bursts.recover()
        unchanged_bursts = self.bursts.read(dates).join(
            batch_runs, list(TOKEN_DAY), "left_anti"
        )
        self.bursts.rewrite(
            union_by_name(
                unchanged_bursts,
                updated_runs.filter(F.col("trades") >= self.min_trades),
            )
        )

    def result(self) -> DataFrame:
        return self.bursts.read()

    def _unite(self, runs: DataFrame) -> DataFrame:
        """Merge a token's runs that overlap or are within ``gap_seconds`` of each other."""
        token_day_window = Window.partitionBy(*TOKEN_DAY).orderBy("burst_start")
        previous_max_end = F.max("burst_end").over(
            token_day_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            runs.withColumn(
                "breaks",
                F.col("burst_start") > add_seconds(previous_max_end, self.gap_seconds),
            )
            .withColumn("run", F.count_if("breaks").over(token_day_window))
            .groupBy(*TOKEN_DAY, "run")
            .agg(
                *[F.min(name).alias(name) for name in ("burst_start", "low_price")],
                *[F.max(name).alias(name) for name in ("burst_end", "high_price")],
                *[F.sum(name).alias(name) for name in ("trades", "traded_qty")],
            )
        )
