"""Replicate feed logs into a raw replica and a clean table, incrementally or by day."""

from collections.abc import Iterable
from datetime import date, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksentry.config import COPY_CUTOFF
from ticksentry.operators.feed_logs import get_pending_spans, filter_to_spans
from ticksentry.operators.ticks import clean_ticks
from ticksentry.operators.trading_days import (
    filter_date_range,
    select_trading_days,
    filter_until_cutoff,
    with_trading_day,
)
from ticksentry.schemas import CLEAN_TICKS, FEED_KEY, FEED_MARKS, RAW_TICKS
from ticksentry.session import run_concurrently
from ticksentry.sinks.replica import ReplicaTable
from ticksentry.sinks.tables import StoredTable
from ticksentry.workspace import Snapshot


def raw_table(spark: SparkSession, path: str) -> ReplicaTable:
    """Return the raw tick table, partitioned by session and feed."""
    return ReplicaTable(spark, path, RAW_TICKS, FEED_KEY)


def clean_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the clean tick table, partitioned by session and feed."""
    return StoredTable(spark, path, CLEAN_TICKS, FEED_KEY)


def checkpoint_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the copy job's append-only checkpoint table."""
    return StoredTable(spark, path, FEED_MARKS, partition_by=())


def _append_missing(table: StoredTable, df: DataFrame, existing_df: DataFrame) -> None:
    """Append ``df`` minus the rows an interrupted run already wrote (``existing_df``), preserving duplicate counts."""
    table.append(
        df
        if existing_df.isEmpty()
        else df.select(existing_df.columns).exceptAll(existing_df)
    )


def copy_increments(
    spark: SparkSession,
    source_path: str,
    raw_path: str,
    clean_path: str,
    checkpoint_path: str,
    since: date | None = None,
    holidays: DataFrame | None = None,
    cutoff: time | None = None,
    keep_days: int | None = None,
) -> list[date]:
    """Append each feed's rows above its high-water mark to both tables, then advance the checkpoints.

    Each increment's upper bound is fixed up front, so both tables receive the same rows even if the source grows
    during the run. After a failure at any point, the next run appends only the missing rows. Sessions before
    ``since`` are not scanned, which keeps the cost of frequent runs from growing with the source's history.

    If ``holidays`` is given, only trading days are copied. Rows timestamped after ``cutoff`` are skipped permanently.
    ``keep_days`` sets the retention: raw sessions at least that many days before the latest copied one are dropped.

    Returns the days that had new rows.
    """
    if keep_days is not None and keep_days < 1:
        raise ValueError("keep_days must be at least 1")
    source_df = filter_date_range(
        spark.read.schema(RAW_TICKS).parquet(source_path), since
    )
    raw = raw_table(spark, raw_path)
    clean = clean_table(spark, clean_path)
    checkpoints = checkpoint_table(spark, checkpoint_path)
    pending_spans_df = get_pending_spans(
        source_df, filter_date_range(checkpoints.read(), since)
    )
    if holidays is not None:
        pending_spans_df = (
            with_trading_day(pending_spans_df, holidays)
            .filter("trading_day")
            .select(pending_spans_df.columns)
        )
    with Snapshot(pending_spans_df) as spans_df:
        days, min_offset = spans_df.agg(
            F.sort_array(F.collect_set("session_date")), F.min("mark")
        ).first()

        def filter_pending(df: DataFrame) -> DataFrame:
            # Literal bounds enable partition pruning and predicate pushdown to skip already copied days and row groups.
            return filter_to_spans(
                df.filter(
                    F.col("session_date").isin(days) & (F.col("row_no") > min_offset)
                ),
                spans_df,
            )

        if days:
            increment_df = filter_until_cutoff(filter_pending(source_df), cutoff)
            raw.recover()
            run_concurrently(
                spark,
                lambda: _append_missing(
                    raw, increment_df, filter_pending(raw.read(days))
                ),
                lambda: _append_missing(
                    clean, clean_ticks(increment_df), filter_pending(clean.read(days))
                ),
            )
            if keep_days:
                raw.drop_sessions(through=days[-1] - timedelta(days=keep_days))
            new_checkpoints_df = spans_df.withColumns(
                {"row_no": F.col("new_mark"), "saved_at": F.current_timestamp()}
            )
            checkpoints.append(new_checkpoints_df, clustered=True)
    return days


def copy_days(
    source_df: DataFrame,
    holidays: DataFrame,
    replica: ReplicaTable,
    clean_path: str,
    days: Iterable[date],
    cutoff: time = COPY_CUTOFF,
) -> list[date]:
    """Run the daily copy for one day, or catch up on several at once, and return the trading days among them.

    Weekends and holidays are skipped. A trading day's rows up to ``cutoff`` overwrite that day in both tables,
    and earlier days are dropped from the raw replica. When catching up, raw rows that a later day would drop
    are never written, so the result is the same as running once per day.
    """
    trading_days = select_trading_days(days, holidays)
    if trading_days:
        ticks_df = filter_until_cutoff(
            source_df.filter(F.col("session_date").isin(trading_days)), cutoff
        )
        run_concurrently(
            replica.spark,
            lambda: clean_table(replica.spark, clean_path).replace(
                clean_ticks(ticks_df)
            ),
            lambda: replica.replace(
                ticks_df.filter(F.col("session_date") == trading_days[-1])
            ),
        )
        replica.drop_sessions(through=trading_days[-1] - timedelta(days=1))
    return trading_days
