"""Spike detection and alerting on bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksentry.config import (
    DEFAULT_RULES,
    SESSION_MINUTES,
    MonitorRules,
    validate_bar_width,
)
from ticksentry.functions.arithmetic import to_decimal, finite_or_null, floor_div
from ticksentry.operators.frames import union_by_name
from ticksentry.schemas import ALERTS, SPIKE_LOG, SPIKE_REPORT, TOKEN_DAY


class DuplicateKeyError(ValueError):
    """Raised when a lookup table has a duplicate key, so joining it would duplicate bars."""


def require_unique(**tables: DataFrame) -> None:
    """Raise :class:`DuplicateKeyError` unless each table is unique on the column named by its keyword."""
    key_dfs = [
        df.select(F.lit(name).alias("name"), F.col(name).cast("string").alias("value"))
        for name, df in tables.items()
    ]
    duplicate = (
        union_by_name(*key_dfs)
        .groupBy("name", "value")
        .count()
        .filter(F.col("count") > 1)
        .first()
    )
    if duplicate:
        raise DuplicateKeyError(
            f"{duplicate['name']} {duplicate['value']!r} is listed {duplicate['count']} times"
        )


def daily_to_per_bar(daily_col: str, minutes: int, factor: int = 1) -> Column:
    """Divide a daily value by the number of bars per day, round down, then multiply by ``factor``."""
    bars_per_day = SESSION_MINUTES // validate_bar_width(minutes)
    return F.try_multiply(
        F.floor(finite_or_null(daily_col) / bars_per_day), F.lit(factor)
    )


def scale_baselines(baselines: DataFrame, minutes: int, factor: int = 1) -> DataFrame:
    """Return each symbol's per-bar baselines as ``base_qty`` and ``base_trades``."""
    return baselines.select(
        "symbol",
        daily_to_per_bar("daily_qty", minutes, factor).alias("base_qty"),
        daily_to_per_bar("daily_trades", minutes, factor).alias("base_trades"),
    )


def attach_baselines(
    bars: DataFrame, baselines: DataFrame, minutes: int, factor: int = 1
) -> DataFrame:
    """Join per-bar baselines on an exact symbol match. Bars without a baseline are dropped."""
    bar_baselines = scale_baselines(baselines, minutes, factor)
    return bars.join(bar_baselines, "symbol").select(
        *bars.columns, "base_qty", "base_trades"
    )


def filter_watched_bars(
    bars: DataFrame, baselines: DataFrame, minutes: int = 1
) -> DataFrame:
    """Keep the bars eligible for spike detection: those with a baseline of at least one trade per bar."""
    return attach_baselines(bars, baselines, minutes).filter(F.col("base_trades") > 0)


def is_spike(multiplier: Column | int, count: str = "trade_count") -> Column:
    """Check that a bar has a positive baseline trade count and exceeds ``multiplier`` times that baseline."""
    return (F.col("base_trades") > 0) & (
        F.col(count) > to_decimal("base_trades") * multiplier
    )


def is_alert(
    min_repeat: Column | int, min_trades: Column | int, qty_multiple: Column | int
) -> Column:
    """Check that a numbered spike meets all three thresholds; false if its baseline volume is null."""
    meets_repeat = F.col("repeat_count") >= min_repeat
    meets_trades = F.col("trade_count") >= min_trades
    meets_volume = F.col("traded_qty") >= to_decimal("base_qty") * qty_multiple
    return F.coalesce(meets_repeat & meets_trades & meets_volume, F.lit(False))


def detect_spikes(
    bars: DataFrame, baselines: DataFrame, rules: MonitorRules = DEFAULT_RULES
) -> DataFrame:
    """Return the bars that are spikes, with their baselines."""
    return attach_baselines(bars, baselines, rules.minutes).filter(
        is_spike(rules.spike_multiple)
    )


def detect_basic_spikes(
    bars: DataFrame, baselines: DataFrame, rules: MonitorRules = DEFAULT_RULES
) -> DataFrame:
    """Return the bars above their multiplied baseline. Unlike :func:`detect_spikes`, a baseline of 0 flags any trade."""
    bars_with_thresholds = attach_baselines(
        bars, baselines, rules.minutes, rules.basic_multiple
    )
    return bars_with_thresholds.filter(F.col("trade_count") > F.col("base_trades"))


def flag_alerts(
    numbered_spikes: DataFrame, rules: MonitorRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``qty_ratio`` and ``is_alert`` to spikes that already have a ``repeat_count``."""
    alert_condition = is_alert(rules.min_repeat, rules.min_trades, rules.qty_multiple)
    flagged = numbered_spikes.withColumns(
        {"qty_ratio": floor_div("traded_qty", "base_qty"), "is_alert": alert_condition}
    )
    return flagged.select(SPIKE_LOG.names)


def grade_spikes(spikes: DataFrame, rules: MonitorRules = DEFAULT_RULES) -> DataFrame:
    """Number the spikes per token and day as ``repeat_count``, and flag the alerts.

    A spike's count includes only itself and earlier spikes, so a backfill produces the same alerts as a live
    run. Each window partition holds at most one row per bucket, regardless of the instrument's tick volume.
    """
    token_day_window = Window.partitionBy(*TOKEN_DAY).orderBy("bucket_start")
    return flag_alerts(
        spikes.withColumn(
            "repeat_count", F.row_number().over(token_day_window).cast("long")
        ),
        rules,
    )


def build_spike_log(
    bars: DataFrame, baselines: DataFrame, rules: MonitorRules = DEFAULT_RULES
) -> DataFrame:
    """Detect the spikes in ``bars``, number them and flag the alerts."""
    return grade_spikes(detect_spikes(bars, baselines, rules), rules)


def filter_alerts(spike_log: DataFrame) -> DataFrame:
    """Return the spikes that are flagged as alerts."""
    return spike_log.filter("is_alert").select(ALERTS.names)


def count_daily_spikes(spikes: DataFrame) -> DataFrame:
    """Count each instrument's spikes per day, consecutive or not, as ``day_spikes``."""
    return spikes.groupBy(*TOKEN_DAY).agg(F.count("*").alias("day_spikes"))


def build_spike_report(spikes: DataFrame) -> DataFrame:
    """Return every spike with its instrument's spike count for the whole day."""
    return spikes.join(count_daily_spikes(spikes), list(TOKEN_DAY)).select(
        SPIKE_REPORT.names
    )


def aggregate_spike_totals(spike_log: DataFrame) -> DataFrame:
    """Aggregate the spike log by instrument and day.

    ``factor`` is the ratio of new buy orders to new sell orders: above 1, buyers drove the spikes.
    """
    return (
        spike_log.groupBy(*TOKEN_DAY, "symbol")
        .agg(
            F.count("*").alias("spikes"),
            F.count_if("is_alert").alias("alerts"),
            F.min("bucket_start").alias("first_spike"),
            F.max("bucket_start").alias("last_spike"),
            F.sum("buy_orders").alias("buy_orders"),
            F.sum("sell_orders").alias("sell_orders"),
        )
        .withColumn("factor", F.try_divide("buy_orders", "sell_orders"))
    )
