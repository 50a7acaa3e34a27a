"""Streaming join of trades to the new orders they fill."""

from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksentry.functions.arithmetic import floor_div
from ticksentry.functions.clock import MICROS_PER_SECOND, is_on_session_date
from ticksentry.operators.joins import lookup_join, salted_join
from ticksentry.operators.ticks import (
    BUY,
    NEW_ORDER,
    SELL,
    TRADE,
    decode,
    is_new_order,
    is_priced_trade,
    is_type,
)
from ticksentry.schemas import (
    BOOLEAN,
    FEED,
    FEED_KEY,
    LONG,
    ROW_KEY,
    STRING,
    build_schema,
)
from ticksentry.sinks.ledger import BatchLog, CompactingBatchLog
from ticksentry.streaming.ingest import DeliveredRowTracker
from ticksentry.streaming.live import LiveJob
from ticksentry.workspace import materialize

# Number of time gaps to skip when scanning stored messages. The longest gaps a batch doesn't touch are chosen.
_SKIPPED_GAPS = 16
# A trade has an order ID for both sides; a new order has only its own ID, on its own side.
_MESSAGES_SCHEMA = build_schema(
    FEED,
    row_no=LONG,
    is_trade=BOOLEAN,
    token=LONG,
    micros=LONG,
    buyer=STRING,
    seller=STRING,
    price=LONG,
    qty=LONG,
)
_FILLS_SCHEMA = build_schema(
    FEED,
    order_row_no=LONG,
    trade_row_no=LONG,
    token=LONG,
    side=STRING,
    price=LONG,
    qty=LONG,
    wait_micros=LONG,
)


class OrderFills(LiveJob):
    """Match each new order to the trades that fill it within ``within_seconds``, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str, within_seconds: int = 60):
        if within_seconds < 1:
            raise ValueError("within_seconds must be at least 1")
        super().__init__(folder)
        self.within_micros = within_seconds * MICROS_PER_SECOND
        self.fills = BatchLog(spark, f"{folder}/fills", _FILLS_SCHEMA)
        self._arrivals = DeliveredRowTracker(spark, f"{folder}/arrivals")
        # Sort by time during compaction so that time filters can skip irrelevant files and pages.
        self._messages = CompactingBatchLog(
            spark,
            f"{folder}/messages",
            _MESSAGES_SCHEMA,
            lambda df: df.orderBy("micros"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_trade = is_type(TRADE)
        is_valid = (
            is_on_session_date()
            & F.col("token").isNotNull()
            & (is_new_order(BUY, SELL) | is_priced_trade())
        )
        messages_df = decode(stream_df.filter(is_type(TRADE, NEW_ORDER))).filter(
            is_valid
        )
        return messages_df.select(
            *ROW_KEY,
            is_trade.alias("is_trade"),
            "token",
            F.unix_micros("event_time").alias("micros"),
            F.when(is_trade | is_new_order(BUY), F.col("ref_a")).alias("buyer"),
            F.when(is_trade, F.col("ref_b"))
            .when(is_new_order(SELL), F.col("ref_a"))
            .alias("seller"),
            *[F.when(is_trade, F.col(name)).alias(name) for name in ("price", "qty")],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        days = self._messages.record(
            self._arrivals.first(batch_df, batch_id), batch_id, clustered=True
        )
        if days:
            candidates_df = self._near_batch(
                self._messages.read_numbered(days), batch_id
            )
            self.fills.record(self._new_matches(candidates_df, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.fills.read()

    def _near_batch(self, messages_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the messages within one period of a batch message on the same feed, however late it arrived."""
        period = floor_div("micros", self.within_micros)
        batch_periods_df = (
            messages_df.filter(F.col("batch_id") == batch_id)
            .select(*FEED_KEY, period.alias("period"))
            .distinct()
        )
        nearby_periods_df = materialize(
            batch_periods_df.selectExpr(
                *FEED_KEY, "explode(sequence(period - 1, period + 1)) AS period"
            )
        )
        periods = sorted(nearby_periods_df.agg(F.collect_set("period")).first()[0])
        gaps = sorted(
            nlargest(_SKIPPED_GAPS, pairwise(periods), key=lambda gap: gap[1] - gap[0])
        )
        bounds = [
            bound * self.within_micros
            for bound in (periods[0], *chain(*gaps), periods[-1])
        ]
        time_filters = [
            F.col("micros").between(low, high + self.within_micros)
            for low, high in zip(bounds[::2], bounds[1::2])
        ]
        pruned_df = messages_df.filter(reduce(or_, time_filters)).withColumn(
            "period", period
        )
        return lookup_join(
            pruned_df,
            nearby_periods_df,
            [*FEED_KEY, "period"],
            salt_by=["row_no"],
            how="left_semi",
        )

    def _new_matches(self, messages_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the matches a batch completes: its trades joined to any order, and earlier trades to its orders.

        The period is part of the join key, so an order ID is only matched within the same or the next period.
        """
        order_id_by_side = F.create_map(F.lit(BUY), "buyer", F.lit(SELL), "seller")
        legs_df = messages_df.select(
            "*", F.explode(order_id_by_side).alias("side", "order_id")
        ).filter(F.col("order_id").isNotNull())
        order_key = ["order_id", *FEED_KEY, "token", "side"]
        in_current_batch = F.col("batch_id") == batch_id
        orders_df = legs_df.filter(~F.col("is_trade")).select(
            *order_key,
            F.explode(F.array("period", F.col("period") + 1)).alias("period"),
            F.col("row_no").alias("order_row_no"),
            F.col("micros").alias("placed"),
            F.when(in_current_batch & (batch_id > 0), F.lit([True, False]))
            .otherwise(F.lit([True]))
            .alias("new_trade"),
        )
        orders_df = orders_df.withColumn("new_trade", F.explode("new_trade"))
        trades_df = legs_df.filter("is_trade").withColumns(
            {"new_trade": in_current_batch, "trade_row_no": F.col("row_no")}
        )
        return (
            salted_join(
                trades_df,
                orders_df,
                [*order_key, "period", "new_trade"],
                salt_by=["row_no"],
            )
            .withColumn("wait_micros", F.col("micros") - F.col("placed"))
            .filter(F.col("wait_micros").between(0, self.within_micros))
        )
