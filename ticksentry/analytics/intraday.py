"""Gap-filled intraday time series, volume profiles and rolling activity scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksentry.analytics.prices import candles, volume_aggregates
from ticksentry.config import SESSION_MINUTES
from ticksentry.functions.arithmetic import to_decimal, zero_if_null
from ticksentry.functions.clock import (
    in_trading_hours,
    period_index,
    session_slot,
    slot_start,
)
from ticksentry.operators.ticks import filter_priced_trades
from ticksentry.schemas import BAR_KEY, TOKEN_DAY

QUARTER_HOUR_MINUTES = 15
QUARTER_HOURS_PER_SESSION = SESSION_MINUTES // QUARTER_HOUR_MINUTES


def _fill_idle_slots(
    traded_slots: DataFrame, keys: Sequence[str], num_slots: int
) -> DataFrame:
    """Gap-fill each series to ``num_slots`` slots, with zero trades and quantity in the missing slots.

    Added rows forward-fill the other columns from the latest traded slot, which is ``idle`` slots earlier. Before
    the first traded slot, ``idle`` is null and those columns should be ignored.
    """
    series_window = Window.partitionBy(*keys).orderBy("slot")
    first_slot = F.when(F.lag("slot").over(series_window).isNull(), 0).otherwise(
        F.col("slot")
    )
    last_slot = F.lead("slot", 1, num_slots).over(series_window) - 1
    slot_ranges = traded_slots.withColumns(
        {"first": first_slot, "last": last_slot}
    ).withColumnRenamed("slot", "traded_slot")
    idle_slots = (F.col("slot") - F.col("traded_slot")).cast("int")
    volume_cols = {
        name: F.when(idle_slots == 0, F.col(name)).otherwise(0)
        for name in ("trades", "traded_qty")
    }
    return (
        slot_ranges.withColumn("slot", F.explode(F.sequence("first", "last")))
        .withColumns({"idle": F.when(idle_slots >= 0, idle_slots), **volume_cols})
        .drop("first", "last", "traded_slot")
    )


def regular_series(raw: DataFrame, minutes: int = 5) -> DataFrame:
    """Resample each token that traded in trading hours to one row per bucket, forward-filling the last price."""
    session_candles = candles(raw, minutes).filter(in_trading_hours("bucket_start"))
    traded_slots = session_candles.withColumn(
        "slot", session_slot("bucket_start", minutes)
    )
    return _fill_idle_slots(traded_slots, TOKEN_DAY, SESSION_MINUTES // minutes).select(
        "session_date",
        slot_start("slot", minutes).alias("bucket_start"),
        "token",
        "trades",
        "traded_qty",
        F.when(F.col("idle").isNotNull(), F.col("close_price")).alias("last_price"),
        F.col("idle").alias("idle_buckets"),
    )


def quarter_hour_volumes(raw: DataFrame) -> DataFrame:
    """Aggregate trade count and quantity per token and traded quarter hour (``slot``) across all sessions."""
    slot = session_slot("event_time", QUARTER_HOUR_MINUTES).cast("int")
    return (
        filter_priced_trades(raw)
        .filter(in_trading_hours())
        .groupBy("token", slot.alias("slot"))
        .agg(*volume_aggregates())
    )


def volume_profile(raw: DataFrame) -> DataFrame:
    """Compute each token's volume distribution across the quarter hours of the trading day."""
    token_window = Window.partitionBy("token")
    volumes = quarter_hour_volumes(raw).withColumns(
        {
            "total": F.sum("traded_qty").over(token_window),
            "so_far": F.sum("traded_qty").over(token_window.orderBy("slot")),
        }
    )
    cumulative_qty = zero_if_null(F.when(F.col("idle").isNotNull(), F.col("so_far")))
    return _fill_idle_slots(volumes, ["token"], QUARTER_HOURS_PER_SESSION).select(
        "token",
        "slot",
        "trades",
        "traded_qty",
        (F.col("traded_qty") / F.col("total")).alias("qty_share"),
        (cumulative_qty / F.col("total")).alias("cumulative_share"),
    )


def trailing_sum(value: Column, max_lag: int, min_lag: int, minutes: int = 1) -> Column:
    """Sum ``value`` per token and session from ``max_lag`` to ``min_lag`` buckets ago, inclusive.

    The result is the difference of two cumulative sums, which cost one addition per row; a sliding window frame
    would be recomputed for every row.
    """
    session_window = Window.partitionBy(*TOKEN_DAY).orderBy(
        period_index("bucket_start", minutes * 60)
    )

    def cumulative_sum(buckets_ago: int) -> Column:
        return zero_if_null(
            F.sum(value).over(
                session_window.rangeBetween(Window.unboundedPreceding, -buckets_ago)
            )
        )

    return cumulative_sum(min_lag) - cumulative_sum(max_lag + 1)


def activity_scores(raw: DataFrame, lookback: int = 30) -> DataFrame:
    """Compute each traded minute's trade count z-score against the token's previous ``lookback`` minutes.

    Idle minutes count as 0. The variance uses integer arithmetic, so a constant series has a standard deviation of
    exactly 0.
    """
    rolling_sums = candles(raw).select(
        *BAR_KEY,
        "trades",
        trailing_sum(F.col("trades"), lookback, 1).alias("total"),
        trailing_sum(to_decimal("trades") * to_decimal("trades"), lookback, 1).alias(
            "squares"
        ),
    )
    mean = F.col("total") / lookback
    stddev = (
        F.sqrt(F.col("squares") * lookback - to_decimal("total") * to_decimal("total"))
        / lookback
    )
    return rolling_sums.select(
        *BAR_KEY, "trades", mean.alias("history_mean"), stddev.alias("history_std")
    ).withColumn(
        "z_score", F.try_divide(F.col("trades") - F.col("history_mean"), "history_std")
    )
