"""Reconstruct the order book from deduplicated messages without replaying any instrument in a single task.

An order's state is its latest new, modify or cancel message, and subsequent fills reduce its quantity. Messages
are aggregated into per-minute order positions, then price level deltas, then quotes. An order's states and fills
are co-located in one shuffle. Hot keys (placeholder IDs referenced by many trades) are first pre-aggregated with
a salted join, which spreads them across tasks. Window inputs have at most one row per minute for each order
or price.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksentry.analytics.orders import explode_order_ids
from ticksentry.functions.clock import from_feed_epoch, time_bucket
from ticksentry.operators.frames import union_by_name
from ticksentry.operators.joins import in_hot_bucket, salted_join
from ticksentry.operators.ticks import (
    BUY,
    CANCEL,
    MODIFY,
    NEW_ORDER,
    SELL,
    TICK_ORDER,
    TRADE,
    decode,
    has_token_and_time,
    is_priced_trade,
    is_type,
)
from ticksentry.schemas import BAR_KEY, ORDER_KEY, TOKEN_DAY
from ticksentry.workspace import materialize

_LEVEL_KEY = (*TOKEN_DAY, "side", "price")
_MOMENT = ("ts_ns", "row_no")
_STATE = ("token", "side", "price", "qty")


def _minute_bucket() -> Column:
    return time_bucket(from_feed_epoch("ts_ns")).alias("bucket_start")


def _extract_order_events(messages: DataFrame) -> DataFrame:
    """Decode order state updates and fills, materializing them because downstream steps read them repeatedly.

    Only state updates have a ``side``.
    """
    is_state_update = (
        is_type(NEW_ORDER, MODIFY, CANCEL)
        & has_token_and_time()
        & F.col("side").isNotNull()
    )
    effective_qty = F.when(
        ~is_type(CANCEL) & (F.col("price") > 0) & (F.col("qty") > 0), F.col("qty")
    ).otherwise(0)
    events = decode(messages).filter(is_state_update | is_priced_trade())
    return materialize(
        events.select(
            *TOKEN_DAY,
            *TICK_ORDER,
            "msg_type",
            "ref_a",
            F.when(is_type(TRADE), F.col("ref_b")).alias("ref_b"),
            "side",
            F.when(~is_type(TRADE, CANCEL), F.col("price")).alias("price"),
            effective_qty.alias("qty"),
        )
    )


def _latest_state_agg() -> Column:
    state = F.struct(F.struct(*_MOMENT).alias("at"), *_STATE)
    return F.max(F.when(F.col("side").isNotNull(), state)).alias("state")


def _is_after_state(moment: Column) -> Column:
    return F.col("state").isNull() | (moment > F.col("state.at"))


def _compact_order_events(events: DataFrame, per: Sequence[Column]) -> DataFrame:
    """Compact each order and ``per`` group to at most two equivalent events: its latest state and summed later fills."""
    keys = events.select(*ORDER_KEY, *per).columns
    events = events.select("*", *per)
    moment = F.struct(*_MOMENT)
    states = (
        events.filter(F.col("side").isNotNull()).groupBy(keys).agg(_latest_state_agg())
    )
    fills = salted_join(
        events.filter(F.col("side").isNull()),
        states,
        keys,
        salt_by=["row_no"],
        how="left",
    )
    later_fills = (
        fills.filter(_is_after_state(moment))
        .groupBy(keys)
        .agg(F.max(moment).alias("at"), F.sum("qty").alias("qty"))
    )
    return union_by_name(states.select(*ORDER_KEY, "state.*"), later_fills).select(
        *ORDER_KEY, "at.*", *_STATE
    )


def _get_latest_states(events: DataFrame, per: Sequence[Column]) -> DataFrame:
    """Return the latest ``state``, if any, and the quantity ``filled`` after it for each order and ``per`` period.

    The result is partitioned by order, so a window over an order's periods needs no further shuffle.
    """
    exploded_events = explode_order_ids(events).withColumn(
        "token", F.when(~is_type(TRADE, CANCEL), F.col("token"))
    )
    order_events = exploded_events.select(*ORDER_KEY, *_MOMENT, *_STATE)
    if (is_hot := in_hot_bucket(order_events, ORDER_KEY)) is not None:
        order_events = union_by_name(
            order_events.filter(~is_hot),
            _compact_order_events(order_events.filter(is_hot), per),
        )
    fills = F.collect_list(
        F.when(F.col("side").isNull(), F.struct(*_MOMENT, "qty"))
    ).alias("fills")
    later_fills = F.filter(
        "fills", lambda fill: _is_after_state(fill.dropFields("qty"))
    )
    filled_qty = F.aggregate(
        later_fills, F.lit(0).cast("long"), lambda acc, fill: acc + fill["qty"]
    )
    return (
        order_events.repartition(*ORDER_KEY)
        .groupBy(*ORDER_KEY, *per)
        .agg(_latest_state_agg(), fills)
        .withColumn("filled", filled_qty)
        .withColumn("state", F.col("state").dropFields("at"))
        .drop("fills")
    )


def _build_resting_intervals(events: DataFrame) -> DataFrame:
    """Return one row per resting order and interval over which its end-of-minute state is unchanged.

    The order has ``open_qty`` at its token, side and price from the end of minute ``bucket_start`` (inclusive) to
    the end of minute ``until`` (exclusive). ``until`` is null if the interval lasts to the end of the session.
    """
    order_window = Window.partitionBy(*ORDER_KEY).orderBy("bucket_start")
    running_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    minute_states = _get_latest_states(events, [_minute_bucket()]).withColumn(
        "total_filled", F.sum("filled").over(running_window)
    )
    # A state is fully filled once the order's cumulative fills reach this total.
    fill_threshold = F.col("state.qty") + F.col("total_filled") - F.col("filled")
    positions = minute_states.select(
        "session_date",
        "bucket_start",
        F.lead("bucket_start").over(order_window).alias("until"),
        F.last("state", ignorenulls=True).over(running_window).alias("state"),
        (
            F.last(fill_threshold, ignorenulls=True).over(running_window)
            - F.col("total_filled")
        ).alias("open_qty"),
    )
    return positions.filter(F.col("open_qty") > 0).select(
        "session_date",
        "state.token",
        "state.side",
        "state.price",
        "open_qty",
        "bucket_start",
        "until",
    )


def _price_priority() -> Column:
    return F.when(F.col("side") == BUY, -F.col("price")).otherwise(F.col("price"))


def closing_depth(messages: DataFrame, levels: int = 5) -> DataFrame:
    """Return the top ``levels`` price levels on each side of each token's book at the end of each session."""
    book_level = F.row_number().over(
        Window.partitionBy(*TOKEN_DAY, "side").orderBy(_price_priority())
    )
    return (
        _get_latest_states(_extract_order_events(messages), per=[])
        .select(
            "session_date",
            "state.*",
            (F.col("state.qty") - F.col("filled")).alias("open_qty"),
        )
        .filter(F.col("open_qty") > 0)
        .groupBy(*_LEVEL_KEY)
        .agg(F.count("*").alias("open_orders"), F.sum("open_qty").alias("open_qty"))
        .select(
            *TOKEN_DAY,
            "side",
            book_level.alias("book_level"),
            "price",
            "open_orders",
            "open_qty",
        )
        .filter(F.col("book_level") <= levels)
    )


def _compute_level_deltas(positions: DataFrame) -> DataFrame:
    """Compute the net ``change`` in each price level's quantity from the end of one minute to the next."""

    def make_delta(minute_col: str, qty: Column) -> Column:
        return F.struct(F.col(minute_col).alias("bucket_start"), qty.alias("change"))

    entry_exit_deltas = F.array(
        make_delta("bucket_start", F.col("open_qty")),
        make_delta("until", -F.col("open_qty")),
    )
    return (
        positions.select(*_LEVEL_KEY, F.inline(entry_exit_deltas))
        .filter(F.col("bucket_start").isNotNull())
        .groupBy(*_LEVEL_KEY, "bucket_start")
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )


def _assign_quote_indexes(traded: DataFrame, deltas: DataFrame) -> DataFrame:
    """Assign each token-day's ``traded`` minutes a 0-based ``quote`` index; other minutes get the next one's index."""
    session_window = Window.partitionBy(*TOKEN_DAY)
    preceding_window = session_window.orderBy("bucket_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_minutes = union_by_name(
        traded.withColumn("traded", F.lit(True)), deltas.select(*BAR_KEY)
    )
    return (
        all_minutes.groupBy(*BAR_KEY)
        .agg(F.bool_or("traded").alias("traded"))
        .withColumns(
            {
                "quote": F.count("traded").over(preceding_window),
                "quotes": F.count("traded").over(session_window),
            }
        )
    )


def best_quotes(messages: DataFrame) -> DataFrame:
    """Return the best bid and ask, their quantities and the spread at the end of each minute in which a token traded.

    A level's quantity is exploded only over the traded minutes it spans, and only until a better price appears that
    lasts the rest of the session. The exploded rows are immediately reduced to best prices map-side.
    """
    events = _extract_order_events(messages)
    deltas = materialize(_compute_level_deltas(_build_resting_intervals(events)))
    traded = events.filter(is_type(TRADE)).select(*TOKEN_DAY, _minute_bucket())
    quote_indexes = materialize(_assign_quote_indexes(traded, deltas))

    level_window = Window.partitionBy(*_LEVEL_KEY).orderBy("bucket_start")
    level_intervals = deltas.join(quote_indexes, list(BAR_KEY)).select(
        *_LEVEL_KEY,
        F.sum("change").over(level_window).alias("qty"),
        "quotes",
        F.col("quote").alias("first"),
        (F.coalesce(F.lead("quote").over(level_window), "quotes") - 1).alias("last"),
    )
    better_price_window = (
        Window.partitionBy(*TOKEN_DAY, "side")
        .orderBy(_price_priority())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    superseded_from = F.min(
        F.when(F.col("last") == F.col("quotes") - 1, F.col("first"))
    ).over(better_price_window)
    is_nonempty = F.col("first") <= F.col("last")
    bid, ask = (F.when(F.col("side") == side, F.col("price")) for side in (BUY, SELL))
    top_of_book = (
        level_intervals.filter((F.col("qty") > 0) & is_nonempty)
        .withColumn("last", F.least("last", superseded_from - 1))
        .filter(is_nonempty)
        .withColumn("quote", F.explode(F.sequence("first", "last")))
        .groupBy(*TOKEN_DAY, "quote")
        .agg(
            F.max(bid).alias("best_bid"),
            F.max_by("qty", bid).alias("bid_qty"),
            F.min(ask).alias("best_ask"),
            F.min_by("qty", ask).alias("ask_qty"),
        )
    )
    return (
        quote_indexes.filter("traded")
        .join(top_of_book, [*TOKEN_DAY, "quote"], "left")
        .select(*BAR_KEY, "best_bid", "bid_qty", "best_ask", "ask_qty")
        .withColumn("spread", F.col("best_ask") - F.col("best_bid"))
    )
