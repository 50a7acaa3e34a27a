"""Queries that derive bars, spikes and alerts from ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksentry.config import BAR_WIDTHS
from ticksentry.jobs.bar_store import BarStore
from ticksentry.jobs.monitors import BasicMonitor, FullMonitor, backfill
from ticksentry.operators import bars, signals
from ticksentry.operators.feed_logs import with_mark
from ticksentry.operators.frames import union_by_name
from ticksentry.operators.ticks import drop_modifies
from ticksentry.schemas import BAR_KEY, TOKEN_DAY
from ticksentry.sinks.tables import export_csv, overwrite_partitions
from ticksentry.sources.dataset import Dataset
from ticksentry.workspace import fresh_folder, materialize


def load_bars(data: Dataset, minutes: int = 1) -> DataFrame:
    """Build bars of width ``minutes`` from the dataset's raw ticks."""
    return bars.build_bars(data.raw_ticks, data.instruments, minutes)


def load_watched_bars(data: Dataset) -> DataFrame:
    """Return the dataset's one-minute bars that are eligible for spike detection, with their baselines."""
    return signals.filter_watched_bars(load_bars(data), data.baselines)


def load_spike_log(data: Dataset) -> DataFrame:
    """Return the dataset's one-minute spikes with their repeat counts and alert flags."""
    return signals.build_spike_log(load_bars(data), data.baselines)


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the one-minute bar history."""
    return overwrite_partitions(
        load_bars(Dataset(spark, data_dir)), fresh_folder(spark, "bars")
    )


def five_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five-minute bar history as headerless CSV and return it."""
    bar_history = materialize(load_bars(Dataset(spark, data_dir), minutes=5))
    export_csv(bar_history, fresh_folder(spark, "bars"), header=False, partition_by=())
    return bar_history


def minute_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades, volume, price and new orders per token and active minute, including minutes with no bar."""
    return bars.aggregate_bucket_activity(Dataset(spark, data_dir).raw_ticks)


def closed_feed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed per-feed one-minute bars: the feed's trades, new buys and new sells have all advanced past them."""
    data = Dataset(spark, data_dir)
    bar_sums = materialize(
        bars.aggregate_bar_sums(drop_modifies(data.raw_ticks), 1, by=["feed_id"])
    )
    return bars.build_closed_bars_per_kind(bar_sums, data.instruments)


def merge_partial_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build rounded partial bars for each replicated increment, and merge them into one-minute bars."""
    data = Dataset(spark, data_dir)
    return bars.combine_partial_bars(
        bars.build_partial_bars(data.raw_ticks, data.feed_marks), data.instruments
    )


def restate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bars for the replicated rows, upsert the remaining rows, and return each bar with its upsert action."""
    data = Dataset(spark, data_dir)
    store = BarStore(fresh_folder(spark, "bars"), data.instruments)
    ticks = with_mark(data.raw_ticks, data.feed_marks)
    is_replicated = F.col("row_no") <= F.col("mark")
    store.apply(ticks.filter(is_replicated).drop("mark"))
    actions = store.apply(ticks.filter(~is_replicated).drop("mark")).select(
        *BAR_KEY, "action"
    )
    return (
        store.bars.read()
        .join(actions, list(BAR_KEY), "left")
        .fillna({"action": "unchanged"})
    )


def scaled_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each symbol's daily baselines to the per-bar values the monitor uses, at both bar widths."""
    daily = Dataset(spark, data_dir).baselines
    scaled = [
        signals.scale_baselines(daily, width).select(F.lit(width).alias("minutes"), "*")
        for width in BAR_WIDTHS
    ]
    return union_by_name(*scaled)


def trade_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every one-minute spike with its repeat count and alert flag."""
    data = Dataset(spark, data_dir)
    signals.require_unique(token=data.instruments, symbol=data.baselines)
    return overwrite_partitions(load_spike_log(data), fresh_folder(spark, "spikes"))


def basic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute bars flagged by the basic monitor's looser rule, across the full history."""
    data = Dataset(spark, data_dir)
    return signals.detect_basic_spikes(load_bars(data), data.baselines)


def spike_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the spike log, publish the daily reports from it, and return the reports."""
    monitor = FullMonitor(spark, fresh_folder(spark, "monitor"))
    monitor.spikes.replace(load_spike_log(Dataset(spark, data_dir)))
    monitor.publish_reports(monitor.spikes.days())
    return monitor.reports.read()


def daily_spike_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spikes per instrument and day."""
    data = Dataset(spark, data_dir)
    return signals.count_daily_spikes(
        signals.detect_spikes(load_bars(data), data.baselines)
    )


def compute_buy_sell_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of new buy orders to new sell orders during spikes, per instrument and day."""
    totals = signals.aggregate_spike_totals(load_spike_log(Dataset(spark, data_dir)))
    return totals.select(
        *TOKEN_DAY, "symbol", "spikes", "buy_orders", "sell_orders", "factor"
    )


def run_full_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monitor on the clean files of every day, and return the alerts."""
    data = Dataset(spark, data_dir)
    return FullMonitor(spark, fresh_folder(spark, "monitor")).run(
        data.clean_lines, data.instruments, data.baselines
    )


def basic_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the basic monitor on each clean file, and return the flagged five-minute bars."""
    data = Dataset(spark, data_dir)
    return BasicMonitor(spark, fresh_folder(spark, "monitor")).run(
        data.clean_lines, data.instruments, data.baselines
    )


def backfill_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the alerts for all trading days at both bar widths."""
    data = Dataset(spark, data_dir)
    return backfill(
        data.raw_ticks,
        data.instruments,
        data.baselines,
        data.holidays,
        fresh_folder(spark, "alerts"),
    )
