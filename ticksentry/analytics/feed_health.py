"""Completeness, latency and data quality reports for the feeds and their replicas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksentry.functions.arithmetic import zero_if_null
from ticksentry.functions.bitmaps import bitmap_agg, bitmap_to_ranges, word_index
from ticksentry.functions.clock import (
    from_feed_epoch,
    in_trading_hours,
    micros_between,
    is_on_session_date,
    period_index,
    seconds_between,
    time_bucket,
)
from ticksentry.operators.feed_logs import (
    find_bucket_closing_rows,
    log_slice,
    with_increment,
    with_mark,
)
from ticksentry.operators.frames import (
    changed_fields,
    collect_session_dates,
    union_by_name,
)
from ticksentry.operators.joins import lookup_join
from ticksentry.operators.running import (
    RunningFrame,
    running_max,
    running_sum,
    with_running_aggregates,
)
from ticksentry.operators.ticks import (
    CANCEL,
    HEARTBEAT,
    MODIFY,
    NEW_ORDER,
    TRADE,
    decode,
    drop_modifies,
    is_modify,
    is_type,
    with_event_time,
)
from ticksentry.schemas import FEED_KEY, RAW_FIELDS, ROW_KEY
from ticksentry.workspace import materialize

ALLOWED_LATENESS_SECONDS = (0, 10, 60, 300, 1800)


def feed_progress(raw: DataFrame, marks: DataFrame) -> DataFrame:
    """Report each feed's last row, max sequence number, latest minute and distinct rows past its high-water mark."""
    row_no = F.col("row_no")
    # Grouping by message type keeps every aggregate numeric, so this pass over all ticks needs no sort.
    partial_aggs = (
        with_mark(raw, marks)
        .groupBy(*FEED_KEY, "mark", "msg_type", word_index(row_no))
        .agg(
            F.max(row_no).alias("last_row_no"),
            F.max_by("ts_ns", row_no).alias("last_ts_ns"),
            F.max("seq_no").alias("seq_no"),
            F.max("ts_ns").alias("ts_ns"),
            bitmap_agg(F.when(row_no > F.col("mark"), row_no)).alias("pending"),
        )
    )
    return partial_aggs.groupBy(*FEED_KEY).agg(
        F.max("last_row_no").alias("last_row_no"),
        F.max_by("msg_type", "last_row_no").alias("last_msg_type"),
        from_feed_epoch(F.max_by("last_ts_ns", "last_row_no")).alias("last_time"),
        F.max(F.when(~is_modify(), F.col("seq_no"))).alias("max_seq_no"),
        time_bucket(from_feed_epoch(F.max(F.when(~is_modify(), F.col("ts_ns"))))).alias(
            "newest_minute"
        ),
        F.max("mark").alias("mark"),
        zero_if_null(F.sum(F.bit_count("pending"))).alias("pending_rows"),
    )


def quality_report(raw: DataFrame) -> DataFrame:
    """Count duplicate rows, missing rows and invalid rows that would distort bars, per session and feed."""

    def fails_check(check: Column) -> Column:
        return ~F.coalesce(check, F.lit(False))

    is_bar_input = is_type(TRADE, NEW_ORDER)
    violations = {
        "unknown_type": fails_check(
            is_type(TRADE, NEW_ORDER, MODIFY, CANCEL, HEARTBEAT)
        ),
        "bad_time": fails_check(is_on_session_date()),
        "no_seq": is_bar_input & F.col("seq_no").isNull(),
        "no_token": is_bar_input & F.col("token").isNull(),
        "bad_amount": is_bar_input
        & fails_check((F.col("price") > 0) & (F.col("qty") > 0)),
        "no_side": is_type(NEW_ORDER) & F.col("side").isNull(),
    }
    partial_aggs = (
        decode(raw)
        .groupBy(*FEED_KEY, word_index(F.col("row_no")))
        .agg(
            F.count("*").alias("row_count"),
            F.bit_count(bitmap_agg(F.col("row_no"))).alias("distinct_rows"),
            F.min("row_no").alias("low"),
            F.max("row_no").alias("high"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ],
        )
    )
    return partial_aggs.groupBy(*FEED_KEY).agg(
        F.sum("row_count").alias("row_count"),
        (F.sum("row_count") - F.sum("distinct_rows")).alias("repeated_rows"),
        (F.max("high") - F.min("low") - F.sum("distinct_rows") + 1).alias("lost_rows"),
        *[F.sum(name).alias(name) for name in violations],
    )


def sequence_gaps(raw: DataFrame) -> DataFrame:
    """Return the missing ranges of ``row_no`` (lost in replication) and ``seq_no`` (lost by the feed)."""
    partition_cols = [*FEED_KEY, "counter"]
    counters = [
        F.struct(F.lit(name).alias("counter"), F.col(name).alias("value"))
        for name in ("row_no", "seq_no")
    ]
    ranges = (
        raw.select(*FEED_KEY, F.inline(F.array(*counters)))
        .filter(F.col("value").isNotNull())
        .groupBy(*partition_cols, word_index(F.col("value")).alias("word"))
        .agg(bitmap_agg(F.col("value")).alias("bits"))
        .select(
            *partition_cols, F.inline(bitmap_to_ranges(F.col("word"), F.col("bits")))
        )
    )
    ranges_with_prev_max = with_running_aggregates(
        ranges,
        partition_cols,
        order_by=["low"],
        slice_by=log_slice("low"),
        reached=running_max("high", RunningFrame.BEFORE),
    )
    gap_start = F.col("reached") + 1
    gap_end = F.col("low") - 1
    return ranges_with_prev_max.filter(gap_start <= gap_end).select(
        *partition_cols,
        gap_start.alias("gap_start"),
        gap_end.alias("gap_end"),
        (gap_end - gap_start + 1).alias("missing"),
    )


def late_ticks(
    raw: DataFrame, waits: Sequence[int] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count the ticks each feed would drop from one-minute buckets for each allowed lateness in ``waits`` (seconds)."""
    ticks = with_event_time(drop_modifies(raw).filter(F.col("ts_ns").isNotNull()))
    closing_rows = materialize(
        find_bucket_closing_rows(ticks, 1, **{f"closer_{wait}": wait for wait in waits})
    )

    def count_late_ticks(wait: int) -> Column:
        is_late = F.col("row_no") > F.col(f"closer_{wait}")
        return F.struct(
            F.lit(wait).alias("wait_seconds"),
            F.count("*").alias("ticks"),
            F.count_if(is_late).alias("late_ticks"),
            F.count_if(is_late & is_type(TRADE)).alias("late_trades"),
        )

    bucketed_ticks = ticks.withColumn("bucket_start", time_bucket("event_time"))
    return (
        lookup_join(
            bucketed_ticks,
            closing_rows,
            [*FEED_KEY, "bucket_start"],
            salt_by=["row_no"],
        )
        .groupBy(*FEED_KEY)
        .agg(F.array(*map(count_late_ticks, waits)).alias("losses"))
        .select(*FEED_KEY, F.inline("losses"))
    )


def minute_spans(ticks: DataFrame) -> DataFrame:
    """Aggregate ``first_time``, ``last_time`` and the number of ``ticks`` per feed and non-empty minute."""
    return ticks.groupBy(
        *FEED_KEY, time_bucket("event_time").alias("bucket_start")
    ).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count("*").alias("ticks"),
    )


def feed_silences(raw: DataFrame, threshold_seconds: int = 60) -> DataFrame:
    """Find gaps over ``threshold_seconds`` between a feed's ticks in trading hours, with other feeds' tick counts.

    The threshold is at least a minute, so a gap always runs from the last tick of one minute to the first of another.
    """
    if threshold_seconds < 60:
        raise ValueError("a silence is at least 60 seconds long")
    ticks = (
        with_event_time(raw).filter(in_trading_hours()).select(*FEED_KEY, "event_time")
    )
    prev_tick_time = F.lag("last_time").over(
        Window.partitionBy(*FEED_KEY).orderBy("bucket_start")
    )
    gaps = (
        minute_spans(ticks)
        .select(
            *FEED_KEY,
            prev_tick_time.alias("silence_start"),
            F.col("first_time").alias("silence_end"),
        )
        .withColumn("seconds", seconds_between("silence_start", "silence_end"))
        .filter(F.col("seconds") > threshold_seconds)
    )
    return _add_other_tick_counts(materialize(gaps), ticks)


def _add_other_tick_counts(gaps: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add ``other_ticks``: the session's running tick count just before a gap ends, minus the count at its start.

    Only ticks in minutes containing a gap boundary keep their exact timestamp; the rest are pre-aggregated per minute.
    """
    just_before_end = F.timestamp_micros(F.unix_micros("silence_end") - 1)
    boundary_pair = F.array(
        F.struct(F.col("silence_start").alias("moment"), F.lit(-1).alias("sign")),
        F.struct(just_before_end.alias("moment"), F.lit(1).alias("sign")),
    )
    boundaries = gaps.select("*", F.inline(boundary_pair))
    boundary_minutes = boundaries.select(
        "session_date",
        time_bucket("moment").alias("minute"),
        F.lit(True).alias("has_edge"),
    )
    bucketed_ticks = ticks.withColumn("minute", time_bucket("event_time"))
    group_time = F.when(F.col("has_edge"), F.col("event_time")).otherwise(
        F.col("minute")
    )
    tick_counts = (
        lookup_join(
            bucketed_ticks,
            boundary_minutes.distinct(),
            ["session_date", "minute"],
            salt_by=ticks.columns,
            how="left",
        )
        .groupBy("session_date", group_time.alias("moment"))
        .count()
    )
    timeline = with_running_aggregates(
        union_by_name(tick_counts, boundaries),
        ["session_date"],
        order_by=["moment", F.col("sign").asc_nulls_first()],
        slice_by=period_index("moment", 1),
        so_far=running_sum("count"),
    )
    return (
        timeline.filter(F.col("sign").isNotNull())
        .groupBy(gaps.columns)
        .agg(F.sum(F.col("sign") * F.col("so_far")).alias("other_ticks"))
    )


def replication_lag(raw: DataFrame, marks: DataFrame) -> DataFrame:
    """Report each saved high-water mark with the row count and replication lag of its increment.

    Row numbers are aggregated into bitmaps map-side, which counts duplicate rows once without shuffling the ticks.
    """
    row_no = F.col("row_no")
    tick_time = from_feed_epoch("ts_ns")
    increments = (
        with_increment(raw.filter(row_no > 0).select(*ROW_KEY, "ts_ns"), marks)
        .groupBy(*FEED_KEY, "increment", word_index(row_no))
        .agg(
            bitmap_agg(row_no).alias("bits"),
            F.min(tick_time).alias("first"),
            F.max(tick_time).alias("last"),
        )
        .groupBy(*FEED_KEY, "increment")
        .agg(
            F.sum(F.bit_count("bits")).alias("rows"),
            F.min("first").alias("earliest"),
            F.max("last").alias("latest"),
        )
    )
    feed_window = Window.partitionBy(*FEED_KEY).orderBy(row_no)
    saved_marks = (
        marks.filter(row_no.isNotNull())
        .groupBy(*ROW_KEY)
        .agg(F.min("saved_at").alias("saved_at"))
        .withColumn("increment", F.row_number().over(feed_window) - 1)
        .withColumn("previous_mark", F.lag(row_no, 1, 0).over(feed_window))
    )
    return saved_marks.join(increments, [*FEED_KEY, "increment"], "left").select(
        *FEED_KEY,
        row_no.alias("mark"),
        "previous_mark",
        "saved_at",
        zero_if_null("rows").alias("row_count"),
        micros_between("latest", "saved_at").alias("min_lag_micros"),
        micros_between("earliest", "saved_at").alias("max_lag_micros"),
    )


def reconcile(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the rows that differ between redelivered and stored ticks.

    ``delivered`` must have one row per row number. Only feeds present in ``stored`` are compared, each over its
    delivered range of row numbers.
    """
    payload_cols = [name for name in RAW_FIELDS.names if name != "row_no"]
    delivered = materialize(delivered)
    stored = stored.filter(F.col("session_date").isin(collect_session_dates(delivered)))
    ranges = delivered.groupBy(*FEED_KEY).agg(
        F.min("row_no").alias("low"), F.max("row_no").alias("high")
    )
    ranges = materialize(
        ranges.join(stored.select(*FEED_KEY).distinct(), list(FEED_KEY), "left_semi")
    )

    def select_payloads(df: DataFrame, name: str) -> DataFrame:
        in_range = F.col("row_no").between(F.col("low"), F.col("high"))
        rows_in_range = lookup_join(df, ranges, FEED_KEY, salt_by=["row_no"]).filter(
            in_range
        )
        return rows_in_range.groupBy(*ROW_KEY).agg(
            F.first(F.struct(*payload_cols)).alias(name)
        )

    file_payload = F.col("file")
    table_payload = F.col("table")
    status = (
        F.when(table_payload.isNull(), "only_file")
        .when(file_payload.isNull(), "only_table")
        .otherwise("differs")
    )
    changed = changed_fields("file", "table", payload_cols)
    return (
        select_payloads(delivered, "file")
        .join(select_payloads(stored, "table"), list(ROW_KEY), "full")
        .filter(~file_payload.eqNullSafe(table_payload))
        .select(
            *ROW_KEY,
            status.alias("status"),
            F.when(status == "differs", changed).alias("changed_fields"),
        )
    )
