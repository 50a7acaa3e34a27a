"""Operators for cleaning, decoding and filtering ticks."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksentry.functions.arithmetic import floor_div
from ticksentry.functions.clock import NANOS_PER_SECOND, from_feed_epoch
from ticksentry.functions.fields import parse_token
from ticksentry.operators.frames import with_columns_no_pushdown
from ticksentry.schemas import CLEAN_TICKS, ROW_KEY

# Feed message type and side codes. Matching is exact: "t" and "N " are unknown types.
TRADE = "T"
NEW_ORDER = "N"
MODIFY = "M"
CANCEL = "X"
HEARTBEAT = "Z"
BUY = "B"
SELL = "S"

# Sort key that orders ticks chronologically across feeds.
TICK_ORDER = ("ts_ns", "feed_id", "row_no")


def tick_slice() -> Column:
    """Return a raw tick's timestamp in whole seconds.

    Windows sorted in tick order are partitioned per second, never just per instrument or order.
    """
    return floor_div("ts_ns", NANOS_PER_SECOND)


def is_type(*codes: str) -> Column:
    """Return whether a tick's message type is one of ``codes``, or null if the type is null."""
    return F.col("msg_type").isin(*codes)


def is_modify() -> Column:
    """Return whether a tick is an order modification. Null-safe: a null message type yields false."""
    return F.col("msg_type").eqNullSafe(MODIFY)


def is_new_order(*sides: str) -> Column:
    """Return whether a decoded tick is a new order on one of ``sides``."""
    return is_type(NEW_ORDER) & F.col("side").isin(*sides)


def has_token_and_time() -> Column:
    """Return whether a decoded tick has a non-null token and event time."""
    return F.col("token").isNotNull() & F.col("event_time").isNotNull()


def is_priced_trade() -> Column:
    """Return whether a decoded tick is a trade with a token, an event time, and a positive price and quantity."""
    return (
        is_type(TRADE)
        & (F.col("price") > 0)
        & (F.col("qty") > 0)
        & has_token_and_time()
    )


def with_event_time(raw_ticks: DataFrame) -> DataFrame:
    """Add ``event_time``, decoded from the feed's nanosecond counter."""
    return raw_ticks.withColumn("event_time", from_feed_epoch("ts_ns"))


def drop_modifies(ticks: DataFrame) -> DataFrame:
    """Filter out order modifications, keeping ticks with an unknown or null message type."""
    return ticks.filter(~is_modify())


def clean_ticks(raw_ticks: DataFrame) -> DataFrame:
    """Decode the event time of raw ticks, and drop capture header columns and order modifications."""
    return with_event_time(drop_modifies(raw_ticks)).select(CLEAN_TICKS.names)


def decode(ticks: DataFrame) -> DataFrame:
    """Add ``token`` and ``side`` to raw or clean ticks, plus ``event_time`` if it is missing.

    Trades store the token in ``ref_c``. All other messages store it in ``ref_b``, with the side in ``ref_c``.
    """
    timestamped_ticks = (
        ticks if "event_time" in ticks.columns else with_event_time(ticks)
    )
    is_trade = F.col("msg_type").eqNullSafe(TRADE)
    token = parse_token(F.when(is_trade, F.col("ref_c")).otherwise(F.col("ref_b")))
    side = F.when(~is_trade & F.col("ref_c").isin(BUY, SELL), F.col("ref_c"))
    return with_columns_no_pushdown(timestamped_ticks, token=token).withColumn(
        "side", side
    )


def to_typed_ticks(raw_ticks: DataFrame) -> DataFrame:
    """Clean raw ticks and split the three overloaded ``ref`` columns into token, side and order ID columns."""
    is_trade = F.col("msg_type").eqNullSafe(TRADE)
    return decode(clean_ticks(raw_ticks)).select(
        *ROW_KEY,
        "seq_no",
        "msg_type",
        "event_time",
        "token",
        "side",
        F.when(~is_trade, F.col("ref_a")).alias("order_id"),
        F.when(is_trade, F.col("ref_a")).alias("buy_order"),
        F.when(is_trade, F.col("ref_b")).alias("sell_order"),
        "price",
        "qty",
    )


def trades(ticks: DataFrame) -> DataFrame:
    """Return all decoded trades, including those with missing or invalid fields."""
    return decode(ticks).filter(is_type(TRADE))


def filter_priced_trades(ticks: DataFrame) -> DataFrame:
    """Return the decoded trades that are valid for price and volume metrics."""
    return decode(ticks).filter(is_priced_trade())


def new_orders(ticks: DataFrame, side: str | None = None) -> DataFrame:
    """Return the decoded new orders for ``side``, or for both sides by default."""
    return decode(ticks).filter(is_new_order(side) if side else is_new_order(BUY, SELL))


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union batch or streaming feeds by column name. All feeds must have the same columns."""
    return reduce(DataFrame.unionByName, feeds)
