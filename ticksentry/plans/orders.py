"""Queries for orders and the order book."""

from pyspark.sql import DataFrame, SparkSession

from ticksentry.analytics import order_book, orders
from ticksentry.operators.copies import each_message_once
from ticksentry.sources.dataset import Dataset


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return each_message_once(Dataset(spark, data_dir).raw_ticks)


def order_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the buy/sell imbalance of new orders per instrument and minute."""
    return orders.order_imbalance(Dataset(spark, data_dir).raw_ticks)


def orders_far_from_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new orders priced more than five percent away from the last trade."""
    return orders.far_from_market(Dataset(spark, data_dir).raw_ticks)


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's lifecycle from placement to final status."""
    return orders.order_lifecycle(_messages(spark, data_dir))


def aggressor_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each minute's volume into buyer-initiated and seller-initiated trades."""
    return orders.aggressor_volume(_messages(spark, data_dir))


def quick_cancels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders cancelled within one second and the order-to-trade ratio, per instrument and day."""
    return orders.quick_cancels(_messages(spark, data_dir))


def closing_book_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five price levels of each order book at the end of each session."""
    return order_book.closing_depth(_messages(spark, data_dir))


def best_quotes_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best bid, best ask and spread at the end of each minute with trades."""
    return order_book.best_quotes(_messages(spark, data_dir))
