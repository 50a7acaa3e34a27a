"""Compute and audit the baselines that bars are compared against, and detect spikes with alternative baselines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksentry.analytics.intraday import QUARTER_HOUR_MINUTES
from ticksentry.config import DEFAULT_RULES, MonitorRules
from ticksentry.functions.arithmetic import to_decimal, zero_if_null
from ticksentry.functions.clock import in_trading_hours, session_slot
from ticksentry.operators.bars import attach_symbols
from ticksentry.operators.frames import collect_session_dates
from ticksentry.operators.signals import is_spike, daily_to_per_bar, scale_baselines
from ticksentry.operators.ticks import filter_priced_trades, trades
from ticksentry.operators.trading_days import select_trading_days
from ticksentry.schemas import BAR_KEY, TOKEN_DAY
from ticksentry.workspace import materialize


def _aggregate_symbol_days(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Aggregate ``trades`` and ``qty`` per symbol and active session, combining tokens that share a symbol."""
    token_days = (
        filter_priced_trades(raw)
        .groupBy(*TOKEN_DAY)
        .agg(F.count("*").alias("trades"), F.sum("qty").alias("qty"))
    )
    return (
        attach_symbols(token_days, instruments)
        .groupBy("symbol", "session_date")
        .agg(F.sum("trades").alias("trades"), F.sum(to_decimal("qty")).alias("qty"))
    )


def compute_baselines(
    raw: DataFrame, instruments: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compute each listed symbol's mean volume and trade count per trading day, counting inactive days as zero."""
    trading_days = select_trading_days(collect_session_dates(raw), holidays)
    daily_means = (
        _aggregate_symbol_days(
            raw.filter(F.col("session_date").isin(trading_days)), instruments
        )
        .groupBy("symbol")
        .agg(
            (F.sum("qty").cast("double") / len(trading_days)).alias("daily_qty"),
            (F.sum("trades") / len(trading_days)).alias("daily_trades"),
            F.count("*").alias("active_sessions"),
        )
    )
    return (
        instruments.select("symbol")
        .dropna()
        .distinct()
        .join(daily_means, "symbol", "left")
        .fillna(0)
    )


def baseline_drift(
    raw: DataFrame, instruments: DataFrame, baselines: DataFrame, tolerance: float = 2
) -> DataFrame:
    """Compare each baseline trade count with the symbol's session median; ``ok`` means within a factor of ``tolerance``."""
    num_sessions = len(collect_session_dates(raw))
    # At most one count per session, sorted descending; indexes past the end are inactive sessions and count as zero.
    session_counts = (
        _aggregate_symbol_days(raw, instruments)
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list("trades"), asc=False).alias("counts"))
    )
    median = (
        zero_if_null(F.get("counts", (num_sessions - 1) // 2))
        + zero_if_null(F.get("counts", num_sessions // 2))
    ) / 2
    baseline = F.col("daily_trades")
    drift_status = (
        F.when(median > baseline * tolerance, "too_low")
        .when(median < baseline / tolerance, "too_high")
        .otherwise("ok")
    )
    return (
        baselines.filter(baseline > 0)
        .join(instruments.select("symbol").distinct(), "symbol", "left_semi")
        .join(session_counts, "symbol", "left")
        .withColumns(
            {
                "median_trades": median,
                "ratio": median / baseline,
                "verdict": drift_status,
            }
        )
        .select("symbol", "daily_trades", "median_trades", "ratio", "verdict")
    )


def unwatched_tokens(
    raw: DataFrame, instruments: DataFrame, baselines: DataFrame, minutes: int = 1
) -> DataFrame:
    """Return traded tokens that can never spike at this bar width, with the first reference data check each fails."""
    traded_tokens = (
        trades(raw)
        .filter(F.col("token").isNotNull())
        .groupBy("token")
        .agg(
            F.count("*").alias("trades"),
            F.count_distinct("session_date").alias("sessions"),
            F.max("session_date").alias("last_session"),
        )
    )
    reason = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("symbol").isNull(), "no_symbol")
        .when(F.col("has_baseline").isNull(), "no_baseline")
        .when(zero_if_null("base_trades") <= 0, "low_baseline")
    )
    return (
        traded_tokens.join(
            instruments.withColumn("listed", F.lit(True)), "token", "left"
        )
        .join(
            scale_baselines(baselines, minutes).withColumn("has_baseline", F.lit(True)),
            "symbol",
            "left",
        )
        .select(
            "token",
            "symbol",
            reason.alias("reason"),
            "trades",
            "sessions",
            "last_session",
        )
        .filter(F.col("reason").isNotNull())
    )


def trimmed_mean_rates(
    bars: DataFrame, multiple: int = DEFAULT_RULES.spike_multiple
) -> DataFrame:
    """Compute each token's mean trades per bar after iteratively trimming bars above ``multiple`` times the mean.

    Trimming always removes the highest remaining counts, so a single descending pass over a token's distinct counts
    covers all iterations. The accumulator holds the remaining bars and trades, plus the totals behind the current mean
    (``basis_*``); a count that only exceeds the recomputed threshold starts the next iteration. A token with n trades
    has at most about sqrt(2n) distinct counts.
    """

    def make_state(*values: Column) -> Column:
        field_names = ("bars", "trades", "basis_bars", "basis_trades", "rounds")
        return F.struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(field_names, values)
            ]
        )

    def trim_step(acc: Column, count_bin: Column) -> Column:
        def exceeds_threshold(bar_count: Column, trade_total: Column) -> Column:
            return (
                to_decimal(count_bin.trade_count) * to_decimal(bar_count)
                > to_decimal(trade_total) * multiple
            )

        remaining = (
            acc.bars - count_bin.bars,
            acc.trades - count_bin.bars * count_bin.trade_count,
        )
        same_iteration = make_state(
            *remaining, acc.basis_bars, acc.basis_trades, acc.rounds
        )
        next_iteration = make_state(*remaining, acc.bars, acc.trades, acc.rounds + 1)
        return (
            F.when(exceeds_threshold(acc.basis_bars, acc.basis_trades), same_iteration)
            .when(exceeds_threshold(acc.bars, acc.trades), next_iteration)
            .otherwise(acc)
        )

    histograms = (
        bars.groupBy("token", "trade_count")
        .agg(F.count("*").alias("bars"))
        .groupBy("token")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("trade_count", "bars")), asc=False
            ).alias("levels"),
            F.sum(F.col("bars") * F.col("trade_count")).alias("trades"),
            F.sum("bars").alias("bars"),
        )
    )
    initial_state = make_state(
        F.col("bars"), F.col("trades"), F.lit(0), F.lit(0), F.lit(0)
    )
    return histograms.withColumn(
        "calm", F.aggregate("levels", initial_state, trim_step)
    ).select(
        "token",
        "bars",
        F.col("calm.bars").alias("calm_bars"),
        (F.col("calm.trades") / F.col("calm.bars")).alias("calm_mean"),
        F.col("calm.rounds").cast("int").alias("rounds"),
    )


def trailing_spikes(
    bars: DataFrame,
    sessions: Sequence[date],
    lookback: int = 5,
    min_bars: int = 3,
    rules: MonitorRules = DEFAULT_RULES,
) -> DataFrame:
    """Return bars that spike against their token's mean trades per bar over the previous ``lookback`` sessions."""
    bars = materialize(bars.select(*BAR_KEY, "trade_count"))
    session_no = F.array_position(
        F.lit(sorted(sessions)).cast("array<date>"), F.col("session_date")
    )
    lookback_window = (
        Window.partitionBy("token").orderBy(session_no).rangeBetween(-lookback, -1)
    )
    trailing_baselines = (
        bars.groupBy(*TOKEN_DAY)
        .agg(F.count("*").alias("bars"), F.sum("trade_count").alias("trades"))
        .withColumns(
            {
                "history_bars": F.sum("bars").over(lookback_window),
                "total": F.sum("trades").over(lookback_window),
            }
        )
        .filter((F.col("history_bars") >= min_bars) & (F.col("total") > 0))
    )
    return (
        bars.join(trailing_baselines, list(TOKEN_DAY))
        .filter(
            F.col("trade_count") * F.col("history_bars")
            > F.col("total") * rules.spike_multiple
        )
        .select(
            *bars.columns,
            "history_bars",
            (F.col("total") / F.col("history_bars")).alias("normal_trades")
        )
    )


def time_of_day_spikes(
    bars: DataFrame, baselines: DataFrame, rules: MonitorRules = DEFAULT_RULES
) -> DataFrame:
    """Return bars that spike against a baseline weighted by the market-wide intraday trade distribution.

    ``flat_spike`` indicates whether the uniform baseline also flags the bar.
    """
    quarter_hour = session_slot("bucket_start", QUARTER_HOUR_MINUTES).alias("quarter")
    bars = materialize(
        bars.filter(in_trading_hours("bucket_start")).select(
            *BAR_KEY, "symbol", "trade_count", quarter_hour
        )
    )
    market_trades = bars.agg(F.sum("trade_count")).scalar()
    # One row per quarter hour of the trading day, so the broadcast has a fixed size.
    quarter_hour_shares = (
        bars.groupBy("quarter")
        .agg(F.sum("trade_count").alias("trades"))
        .select("quarter", F.try_divide("trades", market_trades).alias("share"))
    )
    expected_trades = (
        F.col("daily_trades") * F.col("share") / (QUARTER_HOUR_MINUTES // rules.minutes)
    )
    bar_baselines = baselines.withColumn(
        "base_trades", daily_to_per_bar("daily_trades", rules.minutes)
    )
    return (
        bars.join(bar_baselines.filter(F.col("base_trades") > 0), "symbol")
        .join(F.broadcast(quarter_hour_shares), "quarter")
        .filter(F.col("trade_count") > rules.spike_multiple * expected_trades)
        .withColumns(
            {
                "expected_trades": expected_trades,
                "flat_spike": is_spike(rules.spike_multiple),
            }
        )
        .select(*BAR_KEY, "trade_count", "expected_trades", "flat_spike")
    )
