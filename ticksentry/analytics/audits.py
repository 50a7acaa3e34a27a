"""Audit the impact of known feed issues: duplicates, conflicting resends, multi-feed tokens and missing orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksentry.analytics.orders import explode_order_ids
from ticksentry.config import DEFAULT_RULES, MonitorRules
from ticksentry.operators.bars import build_bars
from ticksentry.operators.copies import each_message_once
from ticksentry.operators.frames import changed_fields
from ticksentry.operators.joins import lookup_join, salted_join
from ticksentry.operators.signals import filter_alerts, build_spike_log
from ticksentry.operators.ticks import NEW_ORDER, TRADE, is_type, filter_priced_trades
from ticksentry.schemas import BAR_KEY, FEED_KEY, ORDER_KEY, TOKEN_DAY
from ticksentry.workspace import materialize

_MESSAGE_KEY = (*FEED_KEY, "seq_no")
_PAYLOAD_COLUMNS = ("msg_type", "ts_ns", "ref_a", "ref_b", "ref_c", "price", "qty")


def alerts_without_repeats(
    raw: DataFrame,
    instruments: DataFrame,
    baselines: DataFrame,
    rules: MonitorRules = DEFAULT_RULES,
) -> DataFrame:
    """Return every alert, flagged with whether it ``still_spikes`` and ``still_alerts`` after deduplicating messages.

    The monitor counts every input row, so a range of rows replicated twice is enough to trigger an alert.
    """
    raw_spikes, deduped_spikes = (
        build_spike_log(build_bars(ticks, instruments, rules.minutes), baselines, rules)
        for ticks in (raw, each_message_once(raw))
    )
    deduped_flags = deduped_spikes.select(
        *BAR_KEY,
        F.lit(True).alias("still_spikes"),
        F.col("is_alert").alias("still_alerts")
    )
    alerts = filter_alerts(raw_spikes).select(*BAR_KEY, "symbol", "trade_count")
    return alerts.join(deduped_flags, list(BAR_KEY), "left").fillna(False)


def resend_conflicts(raw: DataFrame) -> DataFrame:
    """Return distinct resent rows whose payload differs from the first (authoritative) row for their sequence number."""
    row_ranges = raw.filter(F.col("seq_no").isNotNull()).groupBy(*_MESSAGE_KEY)
    row_ranges = row_ranges.agg(
        F.min("row_no").alias("first_row_no"), F.max("row_no").alias("last_row_no")
    )
    resent_keys = materialize(row_ranges.filter("first_row_no < last_row_no"))
    arrivals = lookup_join(raw, resent_keys, _MESSAGE_KEY, salt_by=["row_no"])
    arrivals = arrivals.select(
        *_MESSAGE_KEY,
        "first_row_no",
        "row_no",
        F.struct(*_PAYLOAD_COLUMNS).alias("again")
    )
    arrivals = materialize(arrivals.distinct())
    first_arrivals = arrivals.filter("row_no = first_row_no").select(
        *_MESSAGE_KEY, F.col("again").alias("first")
    )
    return (
        salted_join(arrivals, first_arrivals, _MESSAGE_KEY, salt_by=["row_no"])
        .filter(F.col("again") != F.col("first"))
        .select(
            *_MESSAGE_KEY,
            "first_row_no",
            "row_no",
            changed_fields("first", "again", _PAYLOAD_COLUMNS)
        )
    )


def split_tokens(raw: DataFrame) -> DataFrame:
    """Return tokens that traded on multiple feeds in a session, which per-feed monitoring undercounts.

    ``main_feed`` is the feed with the most trades (lowest ID on ties), and ``main_share`` is its share of the trades.
    """
    feed_counts = filter_priced_trades(raw).groupBy(*TOKEN_DAY, "feed_id").count()
    token_stats = feed_counts.groupBy(*TOKEN_DAY).agg(
        F.count("*").alias("feeds"),
        F.sum("count").alias("trades"),
        F.min_by("feed_id", F.struct(-F.col("count"), "feed_id")).alias("main_feed"),
        (F.max("count") / F.sum("count")).alias("main_share"),
    )
    return token_stats.filter(F.col("feeds") > 1)


def unplaced_orders(raw: DataFrame) -> DataFrame:
    """Count the distinct orders referenced by trades, and those with no new-order message, per session and feed.

    A rise in ``unplaced_share`` indicates lost messages even when the sequence numbers have no gaps.
    """
    orders = (
        explode_order_ids(raw.filter(is_type(TRADE, NEW_ORDER)))
        .groupBy(*ORDER_KEY)
        .agg(
            F.bool_or(is_type(TRADE)).alias("traded"),
            F.bool_or(is_type(NEW_ORDER)).alias("placed"),
        )
    )
    return (
        orders.filter("traded")
        .groupBy(*FEED_KEY)
        .agg(
            F.count("*").alias("traded_orders"),
            F.count_if(~F.col("placed")).alias("unplaced_orders"),
        )
        .withColumn("unplaced_share", F.col("unplaced_orders") / F.col("traded_orders"))
    )
