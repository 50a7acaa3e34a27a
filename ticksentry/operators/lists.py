"""Upserts of dated updates into the instrument and baseline lists, and point-in-time lookups on their history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksentry.config import DEFAULT_RULES, MonitorRules
from ticksentry.operators.bars import is_two_sided, aggregate_token_sums
from ticksentry.operators.frames import union_by_name
from ticksentry.operators.signals import is_spike, daily_to_per_bar
from ticksentry.schemas import BAR_KEY
from ticksentry.sources.list_updates import UPDATE_ORDER, ListFormat


def _get_latest_updates(
    updates: DataFrame, list_format: ListFormat, *extra_keys: str
) -> DataFrame:
    """Return the latest update for each combination of the list's key and ``extra_keys``."""
    latest = F.max_by(
        F.struct(*list_format.values, *UPDATE_ORDER), F.struct(*UPDATE_ORDER)
    )
    return (
        updates.groupBy(list_format.key, *extra_keys)
        .agg(latest.alias("winner"))
        .select(list_format.key, "winner.*")
    )


def apply_updates(
    current: DataFrame, updates: DataFrame, list_format: ListFormat
) -> DataFrame:
    """Upsert the latest update for each key into the list. Nothing is deleted.

    Each row records the origin of its update (``UPDATE_ORDER``), whether the key was already present (``existed``) and
    whether its values changed (``changed``). ``current`` has the same origin columns, null in rows that
    were never updated, and an older update never overwrites a newer one.
    """

    def pack_version(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            list_format.key,
            F.struct(*list_format.values).alias(name),
            F.struct(*UPDATE_ORDER).alias(f"{name}_from"),
        )

    latest_origin = F.greatest("old_from", "new_from")
    values = F.when(F.col("new_from") == latest_origin, F.col("new")).otherwise(
        F.col("old")
    )
    joined = pack_version(current, "old").join(
        pack_version(_get_latest_updates(updates, list_format), "new"),
        list_format.key,
        "full",
    )
    return joined.select(
        list_format.key,
        *[values[name].alias(name) for name in list_format.values],
        *[latest_origin[name].alias(name) for name in UPDATE_ORDER],
        F.col("old").isNotNull().alias("existed"),
        (~values.eqNullSafe(F.col("old"))).alias("changed"),
    )


def build_list_history(
    initial: DataFrame, updates: DataFrame, list_format: ListFormat
) -> DataFrame:
    """Build an SCD Type 2 history with each key's values per ``version``, effective over ``[valid_from, valid_to)``.

    Rows of the initial list have a null ``valid_from``, and the latest version has a null ``valid_to``. A no-op update
    creates no version. Updates are first deduplicated to one per key and day, which bounds the window size.
    """
    versions = union_by_name(
        initial, _get_latest_updates(updates, list_format, "updated_on")
    ).withColumnRenamed("updated_on", "valid_from")
    key_window = Window.partitionBy(list_format.key).orderBy(
        F.col("valid_from").asc_nulls_first()
    )
    values = F.struct(*list_format.values)
    changes = versions.withColumn(
        "repeats", values.eqNullSafe(F.lag(values).over(key_window))
    ).filter(~F.col("repeats"))
    return changes.select(
        list_format.key,
        F.row_number().over(key_window).alias("version"),
        *list_format.values,
        "valid_from",
        F.lead("valid_from").over(key_window).alias("valid_to"),
    )


def _holds_or_unbounded(bound_check: Column) -> Column:
    return F.coalesce(bound_check, F.lit(True))


def detect_spikes_as_of(
    ticks: DataFrame,
    symbol_history: DataFrame,
    baseline_history: DataFrame,
    rules: MonitorRules = DEFAULT_RULES,
) -> DataFrame:
    """Detect each session's spikes using the symbols and baselines in effect on that date.

    The validity intervals of the two histories are intersected per token first, so the bars are joined only once.
    """
    bar_baselines = baseline_history.select(
        "symbol",
        daily_to_per_bar("daily_trades", rules.minutes).alias("base_trades"),
        F.col("valid_from").alias("norm_from"),
        F.col("valid_to").alias("norm_to"),
    )
    start_date = F.col("first_day")
    end_date = F.col("end")
    watched_intervals = (
        symbol_history.join(bar_baselines.filter(F.col("base_trades") > 0), "symbol")
        .withColumns(
            {
                "first_day": F.greatest("valid_from", "norm_from"),
                "end": F.least("valid_to", "norm_to"),
            }
        )
        .filter(_holds_or_unbounded(start_date < end_date))
    )
    is_effective = _holds_or_unbounded(
        F.col("session_date") >= start_date
    ) & _holds_or_unbounded(F.col("session_date") < end_date)
    return (
        aggregate_token_sums(ticks, rules.minutes)
        .filter(is_two_sided())
        .join(watched_intervals, "token")
        .filter(is_effective & is_spike(rules.spike_multiple))
        .select(*BAR_KEY, "symbol", "trade_count", "base_trades")
    )
