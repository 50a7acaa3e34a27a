"""Analytics on the monitor's output: spike episodes, market breadth, threshold calibration and alert drill-downs."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksentry.analytics.prices import candles
from ticksentry.analytics.traffic import estimate_quantiles
from ticksentry.config import DEFAULT_RULES, MonitorRules
from ticksentry.functions.arithmetic import to_decimal, zero_if_null, relative_change
from ticksentry.functions.clock import (
    from_feed_epoch,
    hour_of_day,
    period_index,
    add_seconds,
    time_bucket,
)
from ticksentry.operators.bars import is_two_sided, aggregate_token_sums
from ticksentry.operators.frames import create_literal_df
from ticksentry.operators.joins import lookup_join
from ticksentry.operators.signals import is_alert, is_spike, scale_baselines
from ticksentry.operators.ticks import TICK_ORDER, filter_priced_trades
from ticksentry.schemas import BAR_KEY, INT, TOKEN_DAY, build_schema
from ticksentry.workspace import materialize


@dataclass(frozen=True)
class ThresholdGrid:
    """Candidate values for each alert threshold; the sweep evaluates every combination."""

    spike_multiples: Sequence[int] = (2, 3, 4, 5)
    min_repeats: Sequence[int] = (2, 4, 6)
    min_trades: Sequence[int] = (10, 20, 30)
    qty_multiples: Sequence[int] = (1, 2, 3)


def _flag_spikes(bars: DataFrame, rules: MonitorRules) -> DataFrame:
    """Add ``is_spike``, a running ``repeat_count`` and ``is_alert`` to bars with baselines, keeping all rows."""
    running_window = Window.partitionBy(*TOKEN_DAY).orderBy("bucket_start")
    return (
        bars.withColumn(
            "is_spike", F.coalesce(is_spike(rules.spike_multiple), F.lit(False))
        )
        .withColumn("repeat_count", F.count_if("is_spike").over(running_window))
        .withColumn(
            "is_alert",
            F.col("is_spike")
            & is_alert(rules.min_repeat, rules.min_trades, rules.qty_multiple),
        )
    )


def episodes(spike_log: DataFrame, minutes: int = 1) -> DataFrame:
    """Group each token's spikes in consecutive buckets into episodes, returning one row per episode."""
    # Gaps and islands: the bucket index minus the repeat count is constant within a run and changes after a gap.
    run_id = period_index("bucket_start", minutes * 60) - F.col("repeat_count")
    return (
        spike_log.groupBy(*TOKEN_DAY, run_id.alias("run"))
        .agg(
            F.min("bucket_start").alias("episode_start"),
            add_seconds(F.max("bucket_start"), minutes * 60).alias("episode_end"),
            F.count("*").alias("spikes"),
            F.count_if("is_alert").alias("alerts"),
            F.sum("trade_count").alias("trade_count"),
            F.sum("traded_qty").alias("traded_qty"),
            F.min_by(
                "bucket_start", F.struct(-F.col("trade_count"), "bucket_start")
            ).alias("peak_minute"),
        )
        .drop("run")
    )


def market_breadth(
    watched_bars: DataFrame, rules: MonitorRules = DEFAULT_RULES
) -> DataFrame:
    """Count spikes and alerts among the watched bars per bucket, and find the spiking token with the most trades."""
    spike_flag = F.col("is_spike")
    bucket_stats = (
        _flag_spikes(watched_bars, rules)
        .groupBy("session_date", "bucket_start")
        .agg(
            F.count("*").alias("watched_bars"),
            F.count_if(spike_flag).alias("spikes"),
            F.count_if("is_alert").alias("alerts"),
            (F.count_if(spike_flag) / F.count("*")).alias("spike_share"),
            F.count_if(spike_flag & (F.col("repeat_count") == 1)).alias("new_tokens"),
            F.min_by(
                "token", F.when(spike_flag, F.struct(-F.col("trade_count"), "token"))
            ).alias("top_token"),
        )
    )
    cumulative_tokens = F.sum("new_tokens").over(
        Window.partitionBy("session_date").orderBy("bucket_start")
    )
    return bucket_stats.select(
        *bucket_stats.columns[:-1],
        cumulative_tokens.alias("tokens_so_far"),
        "top_token"
    )


def monitor_funnel(
    raw_ticks: DataFrame,
    instruments: DataFrame,
    baselines: DataFrame,
    rules: MonitorRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the (token, bucket) pairs that pass each stage of the monitor, per session."""
    scaled_baselines = scale_baselines(baselines, rules.minutes).withColumn(
        "has_baseline", F.lit(True)
    )
    instrument_baselines = instruments.withColumn("listed", F.lit(True)).join(
        scaled_baselines, "symbol", "left"
    )
    traded_buckets = (
        aggregate_token_sums(raw_ticks, rules.minutes)
        .filter(F.col("trade_count").isNotNull())
        .join(instrument_baselines, "token", "left")
        .withColumns(
            {
                "base_trades": F.when(is_two_sided(), F.col("base_trades")),
                "traded_qty": zero_if_null("traded_qty"),
            }
        )
    )
    stage_conditions = {
        "traded": F.lit(True),
        "two_sided": is_two_sided(),
        "bars": is_two_sided() & F.col("listed"),
        "with_baseline": is_two_sided() & F.col("has_baseline"),
        "basic_spikes": F.col("trade_count")
        > to_decimal("base_trades") * rules.basic_multiple,
        "spikes": F.col("is_spike"),
        "alerts": F.col("is_alert"),
    }
    stage_counts = [
        F.count_if(condition).alias(stage)
        for stage, condition in stage_conditions.items()
    ]
    funnel = (
        _flag_spikes(traded_buckets, rules).groupBy("session_date").agg(*stage_counts)
    )
    return (
        raw_ticks.select("session_date")
        .distinct()
        .join(funnel, "session_date", "left")
        .fillna(0)
    )


def threshold_sweep(
    watched_bars: DataFrame, grid: ThresholdGrid = ThresholdGrid()
) -> DataFrame:
    """Count spikes, alerts and token-days with alerts for each combination in ``grid``, in one pass over the bars."""
    combinations = list(
        product(
            grid.spike_multiples, grid.min_repeats, grid.min_trades, grid.qty_multiples
        )
    )
    threshold_cols = ["spike_multiple", "min_repeat", "min_trades", "qty_multiple"]

    def explode_values(name: str, values: Sequence[int]) -> Column:
        return F.explode(F.lit(list(values))).alias(name)

    running_window = Window.partitionBy(*TOKEN_DAY, "spike_multiple").orderBy(
        "bucket_start"
    )
    spikes = materialize(
        watched_bars.select("*", explode_values("spike_multiple", grid.spike_multiples))
        .filter(is_spike(F.col("spike_multiple")))
        .withColumn("repeat_count", F.row_number().over(running_window))
        .select(
            *TOKEN_DAY,
            "spike_multiple",
            "repeat_count",
            "trade_count",
            "traded_qty",
            "base_qty"
        )
    )
    alert_counts = (
        spikes.select("*", explode_values("min_repeat", grid.min_repeats))
        .select("*", explode_values("min_trades", grid.min_trades))
        .select("*", explode_values("qty_multiple", grid.qty_multiples))
        .filter(
            is_alert(F.col("min_repeat"), F.col("min_trades"), F.col("qty_multiple"))
        )
        .groupBy(*threshold_cols)
        .agg(
            F.count("*").alias("alerts"),
            F.count_distinct(*TOKEN_DAY).alias("token_days"),
        )
    )
    return (
        create_literal_df(
            watched_bars.sparkSession,
            combinations,
            build_schema(**dict.fromkeys(threshold_cols, INT)),
        )
        .join(
            spikes.groupBy("spike_multiple").agg(F.count("*").alias("spikes")),
            "spike_multiple",
            "left",
        )
        .join(alert_counts, threshold_cols, "left")
        .fillna(0)
    )


def multiple_quantiles(
    watched_bars: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate the median and upper quantiles of the watched bars' trade-count-to-baseline ratio by hour of day."""
    hour = hour_of_day("bucket_start").alias("hour_of_day")
    return estimate_quantiles(
        watched_bars,
        [hour],
        F.col("trade_count") / F.col("base_trades"),
        "bars",
        rank_error,
    )


def alert_evidence(
    alerts: DataFrame, raw_ticks: DataFrame, top_n: int = 5, minutes: int = 1
) -> DataFrame:
    """Return the ``top_n`` largest distinct trades in each alert's bar, with their buy and sell order IDs.

    Spark also applies the rank limit before the shuffle, so no single task sorts all trades in a high-volume bar.
    """
    trades = filter_priced_trades(raw_ticks).withColumn(
        "bucket_start", time_bucket("event_time", minutes)
    )
    trades = trades.select(*BAR_KEY, *TICK_ORDER, "price", "qty", "ref_a", "ref_b")
    rank = F.row_number().over(
        Window.partitionBy(*BAR_KEY).orderBy(F.desc("qty"), *TICK_ORDER)
    )
    return (
        lookup_join(
            trades, materialize(alerts.select(*BAR_KEY)), BAR_KEY, salt_by=TICK_ORDER
        )
        .distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .withColumn("event_time", from_feed_epoch("ts_ns"))
        .withColumnsRenamed({"ref_a": "buy_order", "ref_b": "sell_order"})
        .select(
            *BAR_KEY,
            "place",
            "feed_id",
            "row_no",
            "event_time",
            "price",
            "qty",
            "buy_order",
            "sell_order"
        )
    )


def price_followup(
    alerts: DataFrame, raw_ticks: DataFrame, horizons: Sequence[int] = (5, 15, 30)
) -> DataFrame:
    """Compute the trade count and price change after each one-minute alert, for each horizon in minutes."""
    alerts = materialize(alerts.select(*BAR_KEY, F.lit(True).alias("alerted")))
    minute_bars = (
        candles(raw_ticks)
        .join(alerts, list(TOKEN_DAY), "left_semi")
        .select(*BAR_KEY, "trades", "close_price")
        .join(alerts, list(BAR_KEY), "full")
        .withColumn("minute", period_index("bucket_start", 60))
    )
    day_window = Window.partitionBy(*TOKEN_DAY).orderBy("minute")
    last_price = F.last("close_price", ignorenulls=True)

    def build_followup_struct(horizon: int) -> Column:
        forward_window = day_window.rangeBetween(1, horizon)
        return F.struct(
            F.lit(horizon).alias("horizon_minutes"),
            last_price.over(day_window).alias("alert_price"),
            zero_if_null(F.sum("trades").over(forward_window)).alias("later_trades"),
            last_price.over(forward_window).alias("later_price"),
        )

    return (
        minute_bars.withColumn(
            "followups", F.array(*map(build_followup_struct, horizons))
        )
        .filter("alerted")
        .select(*BAR_KEY, F.inline("followups"))
        .withColumn("price_change", relative_change("later_price", "alert_price"))
    )
