"""Price and volume analytics on priced trades: OHLCV candles, daily summaries, running VWAP and risk metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksentry.functions.arithmetic import (
    to_decimal,
    magnitude_band,
    relative_change,
    weighted_price,
)
from ticksentry.functions.clock import add_seconds, time_bucket
from ticksentry.operators.bars import attach_symbols
from ticksentry.operators.joins import lookup_join, salted_join
from ticksentry.operators.regression import fit_lines
from ticksentry.operators.running import (
    RunningFrame,
    exact_median,
    running_max,
    running_sum,
    with_running_aggregates,
)
from ticksentry.operators.ticks import TICK_ORDER, filter_priced_trades, tick_slice
from ticksentry.schemas import BAR_KEY, ROW_KEY, TOKEN_DAY
from ticksentry.workspace import materialize


def volume_aggregates() -> list[Column]:
    """Return aggregate expressions for the trade count (``trades``) and total quantity (``traded_qty``)."""
    return [F.count("*").alias("trades"), F.sum("qty").alias("traded_qty")]


def _price_aggregates() -> list[Column]:
    tick_order = F.struct(*TICK_ORDER)
    return [
        F.min_by("price", tick_order).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", tick_order).alias("close_price"),
        *volume_aggregates(),
        F.sum(to_decimal("price") * to_decimal("qty")).alias("turnover"),
    ]


def candles(raw_ticks: DataFrame, minutes: int = 1) -> DataFrame:
    """Compute OHLCV, ``turnover`` and ``vwap`` for each token and time bucket with at least one trade.

    Catalyst's column pruning skips any aggregates that the caller does not select.
    """
    trades = filter_priced_trades(raw_ticks).withColumn(
        "bucket_start", time_bucket("event_time", minutes)
    )
    return (
        trades.groupBy(*BAR_KEY)
        .agg(*_price_aggregates())
        .withColumn("vwap", weighted_price("turnover", "traded_qty"))
    )


def daily_summary(raw_ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Summarize each token's daily prices and volume, with the price change since its previous traded session."""
    daily_bars = (
        filter_priced_trades(raw_ticks).groupBy(*TOKEN_DAY).agg(*_price_aggregates())
    )
    previous_close = F.lag("close_price").over(
        Window.partitionBy("token").orderBy("session_date")
    )
    return (
        daily_bars.withColumn("previous_close", previous_close)
        .withColumn("price_change", relative_change("close_price", "previous_close"))
        .join(instruments, "token", "left")
        .select(
            *TOKEN_DAY,
            "symbol",
            *daily_bars.columns[len(TOKEN_DAY) :],
            "previous_close",
            "price_change",
        )
    )


def running_vwap(raw_ticks: DataFrame) -> DataFrame:
    """Return each distinct trade with its token's cumulative volume and VWAP for the day."""
    trades = (
        filter_priced_trades(raw_ticks)
        .select(*ROW_KEY, "token", "ts_ns", "price", "qty")
        .distinct()
    )
    running_totals = with_running_aggregates(
        trades,
        TOKEN_DAY,
        order_by=TICK_ORDER,
        slice_by=tick_slice(),
        running_qty=running_sum("qty"),
        turnover=running_sum(to_decimal("price") * to_decimal("qty")),
    )
    vwap = weighted_price("turnover", "running_qty")
    return running_totals.select(
        *ROW_KEY, "token", "price", "running_qty", vwap.alias("running_vwap")
    )


def volume_at_price(raw_ticks: DataFrame) -> DataFrame:
    """Compute each token's daily volume and cumulative share by price level, flagging the highest-volume level."""
    price_levels = (
        filter_priced_trades(raw_ticks)
        .groupBy(*TOKEN_DAY, "price")
        .agg(*volume_aggregates())
    )
    volume_sort_key = F.struct("traded_qty", (-F.col("price")).alias("cheapness"))
    running_totals = with_running_aggregates(
        price_levels,
        TOKEN_DAY,
        order_by=["price"],
        slice_by=magnitude_band("price"),
        qty_so_far=running_sum("traded_qty"),
        day_qty=running_sum("traded_qty", RunningFrame.WHOLE),
        busiest=running_max(volume_sort_key, RunningFrame.WHOLE),
    )
    return running_totals.select(
        *price_levels.columns,
        (F.col("qty_so_far") / F.col("day_qty")).alias("cumulative_share"),
        (F.col("busiest") == volume_sort_key).alias("is_busiest"),
    )


def most_active(
    raw_ticks: DataFrame, instruments: DataFrame, top_n: int = 10, minutes: int = 5
) -> DataFrame:
    """Return the ``top_n`` listed tokens by turnover in each bucket, with their share of the bucket's total.

    Spark also applies the rank limit before the shuffle, so no single task sorts all tokens in a bucket.
    """
    bucket_key = ["session_date", "bucket_start"]
    bars = materialize(
        attach_symbols(
            candles(raw_ticks, minutes).select(*BAR_KEY, "trades", "turnover"),
            instruments,
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(*bucket_key).orderBy(F.desc("turnover"), "token")
    )
    top_tokens = bars.withColumn("place", rank).filter(F.col("place") <= top_n)
    totals = bars.groupBy(*bucket_key).agg(F.sum("turnover").alias("total"))
    share = F.col("turnover").cast("double") / F.col("total").cast("double")
    return top_tokens.join(totals, bucket_key).select(
        *bucket_key,
        "place",
        "token",
        "symbol",
        "trades",
        "turnover",
        share.alias("turnover_share"),
    )


def block_trades(
    raw_ticks: DataFrame, multiple: int = 20, min_trades: int = 30
) -> DataFrame:
    """Return distinct trades of at least ``multiple`` times the token's median trade size.

    Tokens with fewer than ``min_trades`` trades are excluded.
    """
    trades = materialize(
        filter_priced_trades(raw_ticks)
        .select(*ROW_KEY, "token", "event_time", "price", "qty")
        .distinct()
    )
    size_stats = exact_median(trades, ["token"], "qty").filter(
        F.col("population") >= min_trades
    )
    medians = materialize(
        size_stats.select("token", F.col("median").alias("median_qty"))
    )
    return (
        lookup_join(trades, medians, ["token"], salt_by=ROW_KEY)
        .filter(F.col("qty") >= multiple * F.col("median_qty"))
        .select(
            *trades.columns,
            "median_qty",
            (F.col("qty") / F.col("median_qty")).alias("size_multiple"),
        )
    )


def realized_volatility(raw_ticks: DataFrame) -> DataFrame:
    """Compute realized volatility and maximum drawdown per token and day from one-minute closes.

    Volatility is the square root of the sum of squared log returns.
    """
    day_window = Window.partitionBy(*TOKEN_DAY).orderBy("bucket_start")
    close = F.col("close_price")
    returns = candles(raw_ticks).select(
        *TOKEN_DAY,
        F.log(close / F.lag(close).over(day_window)).alias("log_return"),
        F.abs(relative_change(close, F.max(close).over(day_window))).alias("drawdown"),
    )
    return (
        returns.groupBy(*TOKEN_DAY)
        .agg(
            F.count("*").alias("traded_minutes"),
            F.sqrt(F.sum(F.col("log_return") * F.col("log_return"))).alias(
                "volatility"
            ),
            F.max("drawdown").alias("max_drawdown"),
        )
        .filter(F.col("traded_minutes") >= 2)
    )


def with_log_return(bars: DataFrame, price_col: str, minutes: int) -> DataFrame:
    """Add the ``log_return`` of ``price_col``, dropping rows whose token has no row in the preceding bucket."""
    day_window = Window.partitionBy(*TOKEN_DAY).orderBy("bucket_start")
    is_consecutive = add_seconds(
        F.lag("bucket_start").over(day_window), minutes * 60
    ) == F.col("bucket_start")
    log_return = F.when(
        is_consecutive, F.log(F.col(price_col) / F.lag(price_col).over(day_window))
    )
    return bars.withColumn("log_return", log_return).filter(
        F.col("log_return").isNotNull()
    )


def market_beta(
    raw_ticks: DataFrame, minutes: int = 5, min_returns: int = 3
) -> DataFrame:
    """Estimate each token's beta and correlation to the market, using the per-bucket median as the market return."""
    bucket_key = ["session_date", "bucket_start"]
    returns = materialize(
        with_log_return(candles(raw_ticks, minutes), "close_price", minutes).select(
            *BAR_KEY, "log_return"
        )
    )
    market_returns = exact_median(returns, bucket_key, "log_return").select(
        *bucket_key, "median"
    )
    joined_returns = salted_join(returns, market_returns, bucket_key, salt_by=["token"])
    fits = fit_lines(joined_returns, ["token"], x="median", y="log_return").filter(
        F.col("observations") >= min_returns
    )
    return fits.select(
        "token", "observations", F.col("slope").alias("beta"), "correlation"
    )
