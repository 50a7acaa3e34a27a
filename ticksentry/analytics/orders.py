"""Order flow analytics: order lifecycle, aggressor side classification and anomalous order detection.

Order IDs are unique only within a session and feed. Placeholder IDs can appear in a large share of all
trades, so every shuffle on order ID is pre-aggregated or salted to avoid data skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksentry.functions.arithmetic import (
    to_decimal,
    floor_div,
    relative_change,
    sum_if,
)
from ticksentry.functions.clock import NANOS_PER_SECOND, from_feed_epoch, time_bucket
from ticksentry.operators.joins import salted_join
from ticksentry.operators.running import running_max, with_running_aggregates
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
    is_new_order,
    is_priced_trade,
    is_type,
    new_orders,
    filter_priced_trades,
    tick_slice,
)
from ticksentry.schemas import BAR_KEY, FEED_KEY, ORDER_KEY, ROW_KEY, TOKEN_DAY
from ticksentry.workspace import materialize


def explode_order_ids(ticks: DataFrame) -> DataFrame:
    """Explode each tick into one row per referenced ``order_id``. Only trades can reference two orders."""
    sell_order_id = F.when(
        is_type(TRADE) & ~F.col("ref_b").eqNullSafe(F.col("ref_a")), F.col("ref_b")
    )
    return ticks.withColumn(
        "order_id", F.explode(F.array("ref_a", sell_order_id))
    ).filter(F.col("order_id").isNotNull())


def order_imbalance(raw_ticks: DataFrame) -> DataFrame:
    """Compute the buy/sell imbalance of new orders per token and minute, with the cumulative daily net quantity."""
    is_buy = F.col("side") == BUY
    is_sell = F.col("side") == SELL
    has_positive_qty = F.col("qty") > 0
    minute_totals = (
        new_orders(raw_ticks)
        .filter(has_token_and_time())
        .withColumn("bucket_start", time_bucket("event_time"))
        .groupBy(*BAR_KEY)
        .agg(
            F.count_if(is_buy).alias("buy_orders"),
            F.count_if(is_sell).alias("sell_orders"),
            sum_if(is_buy & has_positive_qty, "qty").alias("buy_qty"),
            sum_if(is_sell & has_positive_qty, "qty").alias("sell_qty"),
        )
    )
    net_qty = F.col("buy_qty") - F.col("sell_qty")
    return minute_totals.select(
        "*",
        F.try_divide(net_qty, F.col("buy_qty") + F.col("sell_qty")).alias("imbalance"),
        F.sum(net_qty)
        .over(Window.partitionBy(*TOKEN_DAY).orderBy("bucket_start"))
        .alias("running_net_qty"),
    )


def order_lifecycle(messages: DataFrame) -> DataFrame:
    """Return one row per placed order with its modifications, fills and outcome. Expects deduplicated messages."""
    is_placement = is_new_order(BUY, SELL) & has_token_and_time()
    is_fill = is_priced_trade()
    events = decode(messages).filter(
        F.col("ts_ns").isNotNull() & (is_placement | is_fill | is_type(MODIFY, CANCEL))
    )
    placement = F.struct(
        "token",
        "side",
        F.col("event_time").alias("placed_at"),
        F.col("qty").alias("order_qty"),
    )
    orders = (
        explode_order_ids(events)
        .groupBy(*ORDER_KEY)
        .agg(
            F.min_by(
                placement, F.when(is_placement, F.struct("ts_ns", "row_no"))
            ).alias("placement"),
            F.count_if(is_type(MODIFY)).alias("modifies"),
            F.count_if(is_fill).alias("fills"),
            sum_if(is_fill, "qty").alias("filled_qty"),
            F.min(F.when(is_fill, F.col("event_time"))).alias("first_fill_at"),
            F.bool_or(is_type(CANCEL)).alias("cancelled"),
        )
    )
    outcome = (
        F.when(F.col("cancelled"), "cancelled")
        .when(F.col("fills") > 0, "traded")
        .otherwise("open")
    )
    return orders.filter(F.col("placement").isNotNull()).select(
        *FEED_KEY,
        "order_id",
        "placement.*",
        "modifies",
        "fills",
        "filled_qty",
        "first_fill_at",
        outcome.alias("outcome"),
    )


def aggressor_volume(messages: DataFrame) -> DataFrame:
    """Split traded volume per token and minute by aggressor side. Expects deduplicated messages.

    The aggressor is the side whose order was placed later. An order that never entered the book
    executed on arrival, so it is treated as the later one.
    """
    messages = materialize(
        messages.filter(is_type(NEW_ORDER, TRADE)).drop("seq_no", "copies")
    )
    placements = (
        messages.filter(is_type(NEW_ORDER) & F.col("ref_a").isNotNull())
        .groupBy(F.col("ref_a").alias("order_id"), *FEED_KEY)
        .agg(F.min("ts_ns").alias("placed"))
    )
    trades = filter_priced_trades(messages).select(
        *ROW_KEY,
        time_bucket("event_time").alias("bucket_start"),
        "token",
        "ref_a",
        "ref_b",
        "qty",
    )
    raw_trades = messages.filter(is_type(TRADE))
    for order_col, placed_col in (("ref_a", "buy_placed"), ("ref_b", "sell_placed")):
        lookup = placements.withColumnsRenamed(
            {"order_id": order_col, "placed": placed_col}
        )
        trades = salted_join(
            trades,
            lookup,
            [order_col, *FEED_KEY],
            salt_by=["row_no"],
            how="left",
            keyed_as=raw_trades,
        )

    def is_aggressor(side_col: str, other_col: str) -> Column:
        return F.col(other_col).isNotNull() & (
            F.col(side_col).isNull() | (F.col(side_col) > F.col(other_col))
        )

    return trades.groupBy(*BAR_KEY).agg(
        sum_if(is_aggressor("buy_placed", "sell_placed"), "qty").alias("buyer_qty"),
        sum_if(is_aggressor("sell_placed", "buy_placed"), "qty").alias("seller_qty"),
        sum_if(F.col("buy_placed").eqNullSafe(F.col("sell_placed")), "qty").alias(
            "unknown_qty"
        ),
    )


def _get_cancel_bounds(
    ticks: DataFrame, order_key: list[str], within_ns: int
) -> DataFrame:
    """Return each order's latest cancel time per ``within_ns`` period and its earliest in the next period.

    These two bounds are enough to check whether a cancel follows any timestamp in the period within ``within_ns``.
    """
    cancel_period = floor_div("ts_ns", within_ns)
    return (
        ticks.filter(is_type(CANCEL) & F.col("ref_a").isNotNull())
        .withColumn("period", F.explode(F.array(cancel_period, cancel_period - 1)))
        .groupBy(*order_key, "period")
        .agg(
            F.max(F.when(F.col("period") == cancel_period, F.col("ts_ns"))).alias(
                "latest_cancel"
            ),
            F.min(F.when(F.col("period") < cancel_period, F.col("ts_ns"))).alias(
                "next_cancel"
            ),
        )
    )


def quick_cancels(messages: DataFrame, within_ns: int = NANOS_PER_SECOND) -> DataFrame:
    """Count orders cancelled within ``within_ns`` and compute the order-to-trade ratio per token and day."""
    ticks = decode(messages).filter(
        has_token_and_time() & is_type(NEW_ORDER, MODIFY, CANCEL, TRADE)
    )
    ticks = materialize(ticks.select(*FEED_KEY, "token", "msg_type", "ts_ns", "ref_a"))
    order_key = ["ref_a", *FEED_KEY, "token"]
    placements = ticks.filter(is_type(NEW_ORDER)).withColumn(
        "period", floor_div("ts_ns", within_ns)
    )
    quick_cancel_counts = (
        placements.join(
            _get_cancel_bounds(ticks, order_key, within_ns), [*order_key, "period"]
        )
        .filter(
            (F.col("latest_cancel") >= F.col("ts_ns"))
            | (F.col("next_cancel") - F.col("ts_ns") <= within_ns)
        )
        .groupBy(*TOKEN_DAY)
        .agg(F.count("*").alias("quick_cancels"))
    )
    msg_types = {
        "new_orders": NEW_ORDER,
        "modifies": MODIFY,
        "cancels": CANCEL,
        "trades": TRADE,
    }
    counts = ticks.groupBy(*TOKEN_DAY).agg(
        *[F.count_if(is_type(code)).alias(name) for name, code in msg_types.items()]
    )
    order_message_count = F.col("new_orders") + F.col("modifies") + F.col("cancels")
    return (
        counts.filter(F.col("new_orders") > 0)
        .join(quick_cancel_counts, list(TOKEN_DAY), "left")
        .fillna({"quick_cancels": 0})
        .withColumn("quick_share", F.col("quick_cancels") / F.col("new_orders"))
        .withColumn("order_to_trade", F.try_divide(order_message_count, "trades"))
    )


def far_from_market(raw_ticks: DataFrame, threshold_pct: int = 5) -> DataFrame:
    """Return distinct new orders priced more than ``threshold_pct`` percent from the token's previous trade that day."""
    is_priced_order = (
        is_new_order(BUY, SELL) & has_token_and_time() & (F.col("price") > 0)
    )
    ticks = (
        decode(raw_ticks.filter(is_type(TRADE, NEW_ORDER)))
        .filter(is_priced_order | is_priced_trade())
        .select(*ROW_KEY, "token", "side", "ts_ns", "price")
        .distinct()
    )
    is_trade = F.col("side").isNull()
    # Orders sort before trades with the same timestamp, so they are compared only with strictly earlier trades.
    ticks_with_last_trade = with_running_aggregates(
        ticks,
        TOKEN_DAY,
        order_by=["ts_ns", is_trade],
        slice_by=tick_slice(),
        last=running_max(F.when(is_trade, F.struct(*TICK_ORDER, "price"))),
    )
    last_price = F.col("last.price")
    exceeds_threshold = (
        to_decimal(F.abs(F.col("price") - last_price)) * 100
        > to_decimal(last_price) * threshold_pct
    )
    return ticks_with_last_trade.filter(~is_trade & exceeds_threshold).select(
        *ROW_KEY,
        "token",
        "side",
        from_feed_epoch("ts_ns").alias("event_time"),
        "price",
        last_price.alias("last_price"),
        from_feed_epoch("last.ts_ns").alias("last_trade_time"),
        relative_change("price", last_price).alias("deviation"),
    )
