"""Forecast each instrument's trade count for the next five minutes, using linear regression on log counts."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksentry.analytics.intraday import trailing_sum
from ticksentry.config import SESSION_MINUTES
from ticksentry.functions.arithmetic import zero_if_null
from ticksentry.functions.clock import (
    in_trading_hours,
    period_index,
    add_seconds,
    session_slot,
    time_bucket,
)
from ticksentry.models.holdout import HOLDOUT_SESSIONS, feature_array, split_sessions
from ticksentry.operators.frames import collect_session_dates
from ticksentry.operators.ticks import filter_priced_trades
from ticksentry.schemas import BAR_KEY, TOKEN_DAY
from ticksentry.workspace import materialize

_BUCKET_MINUTES = 5
_BUCKETS_PER_DAY = SESSION_MINUTES // _BUCKET_MINUTES


def _count_trades_per_bucket(raw: DataFrame) -> DataFrame:
    """Count each token's ``trades`` per bucket, with a per-minute breakdown in ``by_minute``."""
    minute = F.pmod(period_index("event_time", 60), F.lit(_BUCKET_MINUTES))
    by_minute = F.array(
        *[F.count_if(minute == offset) for offset in range(_BUCKET_MINUTES)]
    )
    trades = filter_priced_trades(raw).withColumn(
        "bucket_start", time_bucket("event_time", _BUCKET_MINUTES)
    )
    return trades.groupBy(*BAR_KEY).agg(
        F.count("*").alias("trades"), by_minute.alias("by_minute")
    )


def _build_feature_columns() -> dict[str, Column]:
    """Build the features known at bucket close, covering ongoing bursts and the token's baseline activity."""
    log_trades = F.log1p("trades")
    log_last_minute = F.log1p(F.get("by_minute", 4))
    log_prev_minute = F.log1p(F.get("by_minute", 3))
    buckets_since_open = F.greatest(
        session_slot("bucket_start", _BUCKET_MINUTES), F.lit(0)
    )
    # A token has at most one row per bucket, so the date range bounds the size of each window partition.
    history_window = Window.partitionBy("token").orderBy(F.unix_date("session_date"))
    prior_sessions_sum = F.sum(log_trades).over(
        history_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    historical_mean = zero_if_null(
        F.try_divide(
            prior_sessions_sum,
            (F.dense_rank().over(history_window) - 1) * _BUCKETS_PER_DAY,
        )
    )
    market_open_next = in_trading_hours(
        add_seconds("bucket_start", _BUCKET_MINUTES * 60)
    ).cast("double")
    return {
        "trades": log_trades,
        "trades in the last minute": log_last_minute,
        "the same, squared": log_last_minute * log_last_minute,
        "traded in the last minute": log_last_minute > 0,
        "trades in the minute before": log_prev_minute,
        "both of the last minutes": log_last_minute * log_prev_minute,
        "trades in the quietest minute": F.log1p(F.array_min("by_minute")),
        "trades in the bucket before": trailing_sum(log_trades, 1, 1, _BUCKET_MINUTES),
        "level of the day so far": trailing_sum(
            log_trades, _BUCKETS_PER_DAY, 1, _BUCKET_MINUTES
        )
        / (buckets_since_open + 3),
        "usual level": historical_mean * market_open_next,
        "usual level during a burst": historical_mean * log_last_minute,
        "market open in the next bucket": market_open_next,
        "burst running into open market": market_open_next * log_last_minute,
    }


def build_forecast_examples(raw: DataFrame) -> DataFrame:
    """Return each traded bucket with its ``features``, all known at bucket close, and the label ``next_trades``."""
    day_window = Window.partitionBy(*TOKEN_DAY).orderBy("bucket_start")
    next_row = F.lead(F.struct("bucket_start", "trades")).over(day_window)
    next_trades = F.when(
        next_row.bucket_start == add_seconds("bucket_start", _BUCKET_MINUTES * 60),
        next_row.trades,
    )
    # Partitioning by token lets the per-day and full-history windows share one shuffle.
    return (
        _count_trades_per_bucket(raw)
        .repartition("token")
        .select(
            *BAR_KEY,
            "trades",
            zero_if_null(next_trades).alias("next_trades"),
            feature_array(_build_feature_columns())
        )
    )


def forecast_trades(
    raw: DataFrame, holdout_sessions: int = HOLDOUT_SESSIONS
) -> DataFrame:
    """Train on all but the latest ``holdout_sessions`` and forecast those. Without training data, predict no change."""
    training, holdout = split_sessions(
        materialize(build_forecast_examples(raw)),
        collect_session_dates(raw),
        holdout_sessions,
    )
    columns = [*BAR_KEY, "trades", "next_trades"]
    if training.isEmpty():
        return holdout.select(
            *columns, F.col("trades").cast("double").alias("forecast")
        )
    labelled = training.withColumn("label", F.log1p("next_trades"))
    model = LinearRegression(solver="normal", regParam=0.001).fit(labelled)
    forecast = F.expm1(F.greatest("prediction", F.lit(0.0)))
    return model.transform(holdout).select(*columns, forecast.alias("forecast"))
