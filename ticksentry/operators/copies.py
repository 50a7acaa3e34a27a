"""Deduplication of repeated rows and retransmitted messages, in one scan and one shuffle at any scale.

For reports, map-side aggregation runs before the shuffle, so heavily duplicated rows cause no skew. For a table
that is stored by feed, ``by_feed`` instead repartitions by feed and by large blocks of its row or sequence numbers. Rows
are deduplicated within those partitions and can be written directly, with ``clustered=True``, into few files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ticksentry.schemas import FEED_KEY, ROW_KEY

_BLOCK_BITS = 20
_MESSAGE_COLUMNS = (
    "row_no",
    "seq_no",
    "msg_type",
    "ts_ns",
    "ref_a",
    "ref_b",
    "ref_c",
    "price",
    "qty",
)


def _repartition_by_block(rows: DataFrame, position: Column) -> DataFrame:
    return rows.withColumn("_block", F.shiftright(position, _BLOCK_BITS)).repartition(
        *FEED_KEY, "_block"
    )


def _group_rows(
    rows: DataFrame, keys: Sequence[Column | str], position: Column, by_feed: bool
) -> GroupedData:
    return (
        _repartition_by_block(rows, position).groupBy(*keys, "_block")
        if by_feed
        else rows.groupBy(*keys)
    )


def count_duplicates(rows: DataFrame, by_feed: bool = False) -> DataFrame:
    """Return each distinct feed log row with its occurrence count, ``copies``."""
    if not by_feed:
        return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    # Nearly all rows are distinct, and an aggregate would hold them in two hash tables. A single sort groups the
    # duplicates, in the order that writing by feed requires anyway.
    value_columns = [name for name in rows.columns if name not in ROW_KEY]
    duplicate_window = Window.partitionBy(*ROW_KEY, "_block", *value_columns).orderBy(
        "row_no"
    )
    window_columns = {
        "copies": F.count("*").over(duplicate_window),
        "_copy": F.row_number().over(duplicate_window),
    }
    ranked = _repartition_by_block(rows, F.col("row_no")).withColumns(window_columns)
    return ranked.filter(F.col("_copy") == 1).select(*rows.columns, "copies")


def distinct_rows(rows: DataFrame, by_feed: bool = False) -> DataFrame:
    """Drop exact duplicates from the feed logs. Messages retransmitted under a new row number are kept."""
    return count_duplicates(rows, by_feed).drop("copies")


def each_message_once(raw: DataFrame, by_feed: bool = False) -> DataFrame:
    """Deduplicate exchange messages, keeping the first arrival and the number of ``copies`` received.

    Messages are keyed by feed and sequence number, falling back to the row number if the sequence number is null.
    """
    fallback_key = F.when(F.col("seq_no").isNull(), F.col("row_no"))
    return (
        _group_rows(
            raw,
            ["seq_no", *FEED_KEY, fallback_key],
            F.coalesce("seq_no", "row_no"),
            by_feed,
        )
        .agg(
            F.min_by(F.struct(*_MESSAGE_COLUMNS), "row_no").alias("first"),
            F.count("*").alias("copies"),
        )
        .select(*FEED_KEY, "first.*", "copies")
    )
