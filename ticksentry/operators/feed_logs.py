"""Operators on feed logs in arrival order: high-water marks, increments and bucket-closing rows.

A *mark* (high-water mark) is the last row number that the copy job has ingested from a feed's log for one session. An
*increment* is the range of rows above one mark, up to and including the next.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksentry.functions.arithmetic import count_below, floor_div, zero_if_null
from ticksentry.functions.bitmaps import bitmap_agg, has_bit, word_index
from ticksentry.functions.clock import period_index, time_bucket
from ticksentry.operators.frames import union_by_name
from ticksentry.operators.joins import lookup_join
from ticksentry.schemas import FEED_KEY, ROW_KEY
from ticksentry.workspace import materialize

LOG_SLICE_ROWS = 32_768


def log_slice(position: Column | str = "row_no") -> Column:
    """Return the index of the log slice containing ``position``. Windows are partitioned by slice, not by whole feed."""
    return floor_div(position, LOG_SLICE_ROWS)


def get_current_marks(marks: DataFrame) -> DataFrame:
    """Return each feed's highest saved row number as ``mark``."""
    return marks.groupBy(*FEED_KEY).agg(F.max("row_no").alias("mark"))


def with_mark(
    df: DataFrame, marks: DataFrame, default_mark: int | None = 0
) -> DataFrame:
    """Add the feed's current ``mark`` to each row, or ``default_mark`` if the feed has none."""
    joined = lookup_join(
        df, get_current_marks(marks), FEED_KEY, salt_by=["row_no"], how="left"
    )
    return joined.withColumn("mark", F.coalesce("mark", F.lit(default_mark)))


def get_latest_rows(raw: DataFrame) -> DataFrame:
    """Return the last row of each feed's log, with all its columns."""
    max_row_numbers = materialize(
        raw.groupBy(*FEED_KEY).agg(F.max("row_no").alias("row_no"))
    )
    return (
        lookup_join(raw, max_row_numbers, ROW_KEY, salt_by=["row_no"])
        .select(raw.columns)
        .distinct()
    )


def get_pending_spans(raw: DataFrame, marks: DataFrame) -> DataFrame:
    """Return the current ``mark`` and the last row number, ``new_mark``, of each feed with rows past its mark."""
    new_marks = raw.groupBy(*FEED_KEY).agg(F.max("row_no").alias("new_mark"))
    spans = new_marks.join(get_current_marks(marks), list(FEED_KEY), "left").withColumn(
        "mark", zero_if_null("mark")
    )
    return spans.filter(F.col("new_mark") > F.col("mark"))


def filter_to_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    """Keep the rows whose row number is in their feed's ``(mark, new_mark]`` range, without adding columns."""
    in_span = (F.col("row_no") > F.col("mark")) & (F.col("row_no") <= F.col("new_mark"))
    return (
        lookup_join(df, spans, FEED_KEY, salt_by=["row_no"])
        .filter(in_span)
        .select(df.columns)
    )


def build_row_bitmaps(df: DataFrame) -> DataFrame:
    """Encode each feed's row numbers as a bitmap, with one row per ``word`` index and its 64 ``bits``."""
    row_no = F.col("row_no")
    return df.groupBy(*FEED_KEY, word_index(row_no).alias("word")).agg(
        bitmap_agg(row_no).alias("bits")
    )


def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Merge the :func:`build_row_bitmaps` output of several increments into one row per feed and word."""
    return bitmaps.groupBy(*FEED_KEY, "word").agg(F.bit_or("bits").alias("bits"))


def filter_unseen_rows(
    df: DataFrame, batch_bitmaps: DataFrame, seen_bitmaps: DataFrame
) -> DataFrame:
    """Keep the rows whose row numbers aren't in ``seen_bitmaps``, however late they arrive.

    ``batch_bitmaps`` are the bitmaps of ``df``. Only overlapping words are joined to the rows, and usually there are none.
    """
    overlap = seen_bitmaps.join(
        batch_bitmaps.withColumnRenamed("bits", "own"), [*FEED_KEY, "word"]
    ).filter("bits & own != 0")
    indexed = df.withColumn("word", word_index(F.col("row_no")))
    indexed = lookup_join(
        indexed,
        materialize(merge_bitmaps(overlap)),
        [*FEED_KEY, "word"],
        ["row_no"],
        how="left",
    )
    return indexed.filter(~has_bit(F.col("bits"), F.col("row_no"))).select(df.columns)


def with_increment(df: DataFrame, marks: DataFrame) -> DataFrame:
    """Add each row's ``increment`` index: the number of distinct marks of its feed below its row number.

    Marks are collected into one short sorted array per log slice, which is searched for each row, so rows need no sort.
    """
    saved_marks = marks.select(
        *FEED_KEY, log_slice().alias("stretch"), F.col("row_no").alias("mark")
    ).dropna()
    slices = union_by_name(
        saved_marks, df.select(*FEED_KEY, log_slice().alias("stretch")).distinct()
    )
    slice_marks = slices.groupBy(*FEED_KEY, "stretch").agg(
        F.sort_array(F.collect_set("mark")).alias("marks")
    )
    prior_mark_count = F.sum(F.size("marks")).over(
        Window.partitionBy(*FEED_KEY).orderBy("stretch")
    ) - F.size("marks")
    slice_lookup = slice_marks.withColumn("earlier", prior_mark_count).hint(
        "shuffle_hash"
    )
    sliced = df.withColumn("stretch", log_slice())
    sliced = lookup_join(
        sliced,
        slice_lookup,
        [*FEED_KEY, "stretch"],
        salt_by=["row_no"],
        sized_as=slices,
    )
    increment = F.col("earlier") + count_below("marks", "row_no", LOG_SLICE_ROWS)
    return sliced.select(*df.columns, increment.alias("increment"))


def find_bucket_closing_rows(ticks: DataFrame, minutes: int, **waits: int) -> DataFrame:
    """Find the row number that closes each feed's buckets of timestamped ticks, for each grace period in ``waits``.

    This is the feed's first row timestamped at least that many seconds after the bucket's end, or null if there is none.
    Rows of the bucket with a higher number are late. Ticks are only aggregated here, never sorted: the window runs
    over the first row of each time period, in descending period order.
    """
    if min(waits.values()) < 0:
        raise ValueError("a wait can't be negative")
    period_seconds = math.gcd(60, *waits.values())
    periods = ticks.groupBy(
        *FEED_KEY,
        time_bucket("event_time", minutes).alias("bucket_start"),
        period_index("event_time", period_seconds).alias("own_period"),
    ).agg(F.min("row_no").alias("first_row"))
    # Each period also emits a probe row at its bucket's start, with a null row number, to look up the closing rows.
    arrival = F.struct(
        F.col("own_period").alias("period"), F.col("first_row").alias("row_no")
    )
    probe = F.struct(
        period_index("bucket_start", period_seconds).alias("period"),
        F.lit(None).cast("long").alias("row_no"),
    )
    latest_first = Window.partitionBy(*FEED_KEY).orderBy(-F.col("period"))
    closing_row_columns = {
        name: F.min("row_no").over(
            latest_first.rangeBetween(
                Window.unboundedPreceding, -((minutes * 60 + wait) // period_seconds)
            )
        )
        for name, wait in waits.items()
    }
    return (
        periods.select(*FEED_KEY, "bucket_start", F.inline(F.array(arrival, probe)))
        .withColumns(closing_row_columns)
        .filter(F.col("row_no").isNull())
        .select(*FEED_KEY, "bucket_start", *waits)
        .distinct()
    )
