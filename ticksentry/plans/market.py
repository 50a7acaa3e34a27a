"""Queries for price and volume analytics."""

from pyspark.sql import DataFrame, SparkSession

from ticksentry.analytics import intraday, prices, traffic
from ticksentry.sinks.tables import overwrite_partitions
from ticksentry.sources.dataset import Dataset
from ticksentry.workspace import fresh_folder


def ohlc_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLC candles for every minute with trades."""
    return prices.candles(Dataset(spark, data_dir).raw_ticks).drop("turnover")


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the end-of-day summary for each session."""
    data = Dataset(spark, data_dir)
    return overwrite_partitions(
        prices.daily_summary(data.raw_ticks, data.instruments),
        fresh_folder(spark, "sheets"),
    )


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with the day's cumulative volume-weighted average price (VWAP)."""
    return prices.running_vwap(Dataset(spark, data_dir).raw_ticks)


def volume_at_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each instrument's daily volume by price."""
    return prices.volume_at_price(Dataset(spark, data_dir).raw_ticks)


def top_active_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten instruments by turnover in each five-minute window."""
    data = Dataset(spark, data_dir)
    return prices.most_active(data.raw_ticks, data.instruments)


def block_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades that are much larger than their instrument's typical trade size."""
    return prices.block_trades(Dataset(spark, data_dir).raw_ticks)


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate trade size quantiles per instrument."""
    return traffic.trade_size_quantiles(Dataset(spark, data_dir).raw_ticks)


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's daily realized volatility and maximum drawdown."""
    return prices.realized_volatility(Dataset(spark, data_dir).raw_ticks)


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's market beta from five-minute returns."""
    return prices.market_beta(Dataset(spark, data_dir).raw_ticks)


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled five-minute time series for each instrument and day with trades."""
    return intraday.regular_series(Dataset(spark, data_dir).raw_ticks)


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's typical intraday volume profile in 15-minute buckets."""
    return intraday.volume_profile(Dataset(spark, data_dir).raw_ticks)


def rolling_activity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each minute with trades against its instrument's trailing 30-minute window."""
    return intraday.activity_scores(Dataset(spark, data_dir).raw_ticks)
