"""Bars: trades, volume, volume-weighted price and new orders per instrument and time bucket.

Bars are built in two steps. *Aggregation* produces exact sums that can be merged across feeds, increments and
micro-batches; a count is null until a tick of its kind has been seen. *Finalization* divides once to get the VWAP,
filters to two-sided buckets and joins symbols.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksentry.functions.arithmetic import to_decimal, zero_if_null, weighted_price
from ticksentry.functions.clock import time_bucket
from ticksentry.operators.feed_logs import with_increment
from ticksentry.operators.frames import union_by_name
from ticksentry.operators.ticks import (
    BUY,
    NEW_ORDER,
    SELL,
    TRADE,
    decode,
    is_new_order,
    is_type,
)
from ticksentry.schemas import BAR_KEY, BARS, FEED_BARS, FEED_KEY

COUNT_COLUMNS = ("trade_count", "buy_orders", "sell_orders")
SUM_COLUMNS = ("trade_count", "traded_qty", "turnover", "buy_orders", "sell_orders")


def bar_aggregates() -> list[Column]:
    """Return the aggregate expressions for decoded ticks. Counts include only ticks with a sequence number."""

    def count_sequenced(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("seq_no").isNotNull().cast("long")))

    return [
        count_sequenced(is_type(TRADE)).alias("trade_count"),
        F.sum(F.when(is_type(TRADE), F.col("qty"))).alias("traded_qty"),
        F.sum(F.when(is_type(TRADE), to_decimal("price") * to_decimal("qty"))).alias(
            "turnover"
        ),
        count_sequenced(is_new_order(BUY)).alias("buy_orders"),
        count_sequenced(is_new_order(SELL)).alias("sell_orders"),
    ]


def aggregate_bar_sums(
    ticks: DataFrame, minutes: int, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate raw or clean ticks by session, bucket, token and the ``by`` columns, with ``extra`` aggregates.

    Timestamped ticks that belong to no bar are grouped under a null token, so the sums also track each
    feed's event-time progress.
    """
    token = F.when(is_type(TRADE, NEW_ORDER), F.col("token"))
    return (
        decode(ticks)
        .filter(F.col("event_time").isNotNull())
        .groupBy(
            "session_date",
            *by,
            time_bucket("event_time", minutes).alias("bucket_start"),
            token.alias("token"),
        )
        .agg(*bar_aggregates(), *extra)
    )


def aggregate_token_sums(
    ticks: DataFrame, minutes: int, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Apply :func:`aggregate_bar_sums` to trades and new orders only, and drop rows with a null token."""
    return aggregate_bar_sums(
        ticks.filter(is_type(TRADE, NEW_ORDER)), minutes, by, extra
    ).filter(F.col("token").isNotNull())


def merge_sums(
    sums: DataFrame, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Merge partial sums by session, bucket, token and the ``by`` columns, dropping rows with a null token."""
    totals = [F.sum(name).alias(name) for name in SUM_COLUMNS]
    return (
        sums.filter(F.col("token").isNotNull())
        .groupBy(*BAR_KEY, *by)
        .agg(*totals, *extra)
    )


def merge_feed_sums(
    sums: DataFrame, *extra: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Merge :func:`aggregate_bar_sums` output by bar key, feed and the ``by`` columns, keeping null tokens."""
    return sums.groupBy(*BAR_KEY, "feed_id", *by).agg(
        *[F.sum(name).alias(name) for name in SUM_COLUMNS], *extra
    )


def is_two_sided() -> Column:
    """Check that a row of sums includes a trade, a new buy order and a new sell order, as a bar requires."""
    return (
        F.col("trade_count").isNotNull()
        & F.col("buy_orders").isNotNull()
        & F.col("sell_orders").isNotNull()
    )


def with_vwap(sums: DataFrame) -> DataFrame:
    """Add ``vwap``, the volume-weighted average price rounded down, or null if there is no volume."""
    vwap = weighted_price(zero_if_null("turnover"), "traded_qty")
    return sums.withColumns({"vwap": vwap, "traded_qty": zero_if_null("traded_qty")})


def attach_symbols(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Join each token's symbol, dropping unlisted tokens.

    Call this after aggregation, when tokens are no longer skewed. Spark broadcasts ``instruments`` if it is small enough.
    """
    return df.join(instruments, "token")


def finalize_bars(sums: DataFrame, instruments: DataFrame) -> DataFrame:
    """Convert fully merged sums to bars. The bars are per feed if ``sums`` has a ``feed_id`` column."""
    columns = FEED_BARS.names if "feed_id" in sums.columns else BARS.names
    return attach_symbols(with_vwap(sums.filter(is_two_sided())), instruments).select(
        columns
    )


def build_bars(ticks: DataFrame, instruments: DataFrame, minutes: int = 1) -> DataFrame:
    """Build bars across all feeds from raw or clean ticks, in one scan and one shuffle."""
    return finalize_bars(aggregate_token_sums(ticks, minutes), instruments)


def aggregate_bucket_activity(ticks: DataFrame, minutes: int = 1) -> DataFrame:
    """Compute bar metrics for every token and bucket with a trade or new order, even if one-sided or unlisted."""
    active_buckets = with_vwap(aggregate_token_sums(ticks, minutes)).filter(
        F.coalesce(*COUNT_COLUMNS).isNotNull()
    )
    columns = [name for name in BARS.names if name != "symbol"]
    return active_buckets.withColumns(
        {name: zero_if_null(name) for name in COUNT_COLUMNS}
    ).select(columns)


def newest_buckets(feed_sums: DataFrame) -> DataFrame:
    """Return each feed's latest ``bucket_start`` across all tick types and tokens."""
    return feed_sums.groupBy(*FEED_KEY).agg(F.max("bucket_start").alias("bucket_start"))


def exclude_buckets(feed_sums: DataFrame, buckets: DataFrame) -> DataFrame:
    """Drop the rows whose feed and bucket appear in ``buckets``."""
    return feed_sums.join(buckets, [*FEED_KEY, "bucket_start"], "left_anti")


def build_closed_bars(feed_sums: DataFrame, instruments: DataFrame) -> DataFrame:
    """Build bars across all feeds, excluding each feed's latest bucket, which may be incomplete."""
    return finalize_bars(
        merge_sums(exclude_buckets(feed_sums, newest_buckets(feed_sums))), instruments
    )


def build_closed_bars_per_kind(
    feed_sums: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Build the per-feed bars that precede the feed's latest trade, new-buy and new-sell buckets.

    A bar needs all three kinds, so no bar follows the earliest of those buckets, and only that bucket is open.
    """
    latest_per_kind = [
        F.max(F.when(F.col(name).isNotNull(), F.col("bucket_start")))
        for name in COUNT_COLUMNS
    ]
    open_buckets = feed_sums.groupBy(*FEED_KEY).agg(
        F.least(*latest_per_kind).alias("bucket_start")
    )
    return finalize_bars(exclude_buckets(feed_sums, open_buckets), instruments)


def build_partial_bars(raw: DataFrame, marks: DataFrame, minutes: int = 1) -> DataFrame:
    """Build the partial bars that a monitor would see when processing each feed one increment at a time.

    Each increment's trades form a partial bar with its own rounded ``vwap``. New orders need no such split and
    are appended as separate rows without trades.
    """
    trade_sums = aggregate_token_sums(
        with_increment(raw.filter(is_type(TRADE)), marks),
        minutes,
        by=["feed_id", "increment"],
    )
    return union_by_name(
        with_vwap(trade_sums),
        aggregate_token_sums(raw.filter(is_type(NEW_ORDER)), minutes),
    ).drop("turnover")


def combine_partial_bars(partial_bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Merge partial bars that have a rounded ``vwap`` but no turnover.

    ``merged_vwap`` is the volume-weighted average of the partial prices. It is rounded twice and can fall below the
    bar's true VWAP, so prefer :func:`merge_sums` when the sums are available.
    """
    merged_sums = partial_bars.groupBy(*BAR_KEY).agg(
        *[F.sum(name).alias(name) for name in (*COUNT_COLUMNS, "traded_qty")],
        F.sum(to_decimal("traded_qty") * to_decimal("vwap")).alias("turnover"),
        F.count("trade_count").alias("pieces"),
    )
    bars = attach_symbols(with_vwap(merged_sums.filter(is_two_sided())), instruments)
    return bars.select(*BARS.names, "pieces").withColumnRenamed("vwap", "merged_vwap")
