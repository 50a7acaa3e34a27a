"""Queries for reference data: instruments, baselines and the trading calendar."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksentry.analytics import baselines
from ticksentry.jobs.lists import StoredList, export_baselines
from ticksentry.operators import trading_days
from ticksentry.operators.frames import union_by_name
from ticksentry.operators.lists import build_list_history, detect_spikes_as_of
from ticksentry.plans.monitoring import load_bars
from ticksentry.sinks.quarantine import quarantine
from ticksentry.sinks.tables import overwrite_partitions
from ticksentry.sources.dataset import Dataset
from ticksentry.sources.feed_lines import select_valid_rows
from ticksentry.sources.list_updates import (
    BASELINE_UPDATES,
    INSTRUMENT_UPDATES,
    ListFormat,
    validate_updates,
    get_unrecognized_updates,
)
from ticksentry.workspace import fresh_folder, materialize

_log = logging.getLogger(__name__)


def _upsert(
    start: DataFrame, lines: DataFrame, fmt: ListFormat, action: Column
) -> DataFrame:
    out_dir = fresh_folder(start.sparkSession, "list")
    table = StoredList(start.sparkSession, f"{out_dir}/list", fmt)
    table.start_from(start)
    return table.upsert(lines, f"{out_dir}/quarantine").select(
        *fmt.fields.names, "updated_on", action.alias("action")
    )


def _build_history(start: DataFrame, lines: DataFrame, fmt: ListFormat) -> DataFrame:
    return build_list_history(
        start, select_valid_rows(validate_updates(lines, fmt)), fmt
    )


def upsert_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all update files into the instrument list, labelling each token as inserted, updated or unchanged."""
    data = Dataset(spark, data_dir)
    action = (
        F.when(~F.col("existed"), "inserted")
        .when(F.col("changed"), "updated")
        .otherwise("unchanged")
    )
    return _upsert(data.instruments, data.master_lines, INSTRUMENT_UPDATES, action)


def upsert_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all update files into the baselines, labelling each symbol as inserted, replaced or kept."""
    data = Dataset(spark, data_dir)
    action = (
        F.when(~F.col("existed"), "inserted")
        .when(F.col("updated_on").isNull(), "kept")
        .otherwise("replaced")
    )
    return _upsert(data.baselines, data.master_lines, BASELINE_UPDATES, action)


def quarantine_list_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the instrument and baseline update lines that cannot be applied, with the reason."""
    lines = Dataset(spark, data_dir).master_lines
    validated_dfs = [
        validate_updates(lines, fmt) for fmt in (INSTRUMENT_UPDATES, BASELINE_UPDATES)
    ]
    return quarantine(
        union_by_name(*validated_dfs, get_unrecognized_updates(lines)),
        fresh_folder(spark, "quarantine"),
    )


def symbol_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each token's symbol history with effective date ranges (SCD type 2)."""
    data = Dataset(spark, data_dir)
    history = _build_history(data.instruments, data.master_lines, INSTRUMENT_UPDATES)
    return overwrite_partitions(
        history, fresh_folder(spark, "symbols"), partition_by=()
    )


def point_in_time_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect one-minute spikes using the instruments and baselines in effect on each session date."""
    data = Dataset(spark, data_dir)
    return detect_spikes_as_of(
        data.raw_ticks,
        _build_history(data.instruments, data.master_lines, INSTRUMENT_UPDATES),
        _build_history(data.baselines, data.master_lines, BASELINE_UPDATES),
    )


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trading calendar with daily tick counts. Unparseable holiday entries are written separately."""
    data = Dataset(spark, data_dir)
    out_dir = fresh_folder(spark, "unreadable-holidays")
    if not overwrite_partitions(
        trading_days.find_unparseable_holidays(data.holidays), out_dir, partition_by=()
    ).isEmpty():
        _log.warning(
            "some holiday entries name no date; they are listed in %s", out_dir
        )
    return trading_days.build_trading_calendar(data.raw_ticks, data.holidays)


def compute_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed symbol's daily baselines from the ticks, export them as a baseline file, and return them."""
    data = Dataset(spark, data_dir)
    daily_baselines = materialize(
        baselines.compute_baselines(data.raw_ticks, data.instruments, data.holidays)
    )
    export_baselines(daily_baselines, fresh_folder(spark, "baselines"))
    return daily_baselines


def baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's stored baseline trade count with its observed trade count."""
    data = Dataset(spark, data_dir)
    return baselines.baseline_drift(data.raw_ticks, data.instruments, data.baselines)


def spike_free_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's mean trade count per one-minute bar, excluding spikes."""
    return baselines.trimmed_mean_rates(load_bars(Dataset(spark, data_dir)))


def unwatched_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traded tokens that the one-minute monitor can never flag, with the reason."""
    data = Dataset(spark, data_dir)
    return baselines.unwatched_tokens(data.raw_ticks, data.instruments, data.baselines)
