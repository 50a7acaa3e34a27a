"""Maintenance of stored raw ticks: retention, compaction and upserts of corrections."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksentry.functions.arithmetic import zero_if_null
from ticksentry.operators.copies import distinct_rows
from ticksentry.operators.frames import (
    UPSERT_ACTIONS,
    create_literal_df,
    collect_session_dates,
    union_by_name,
    with_upsert_action,
)
from ticksentry.schemas import DATE, FEED_KEY, RAW_FIELDS, ROW_KEY, STRING, build_schema
from ticksentry.sinks.quarantine import screened
from ticksentry.sinks.replica import ReplicaTable
from ticksentry.sources.feed_lines import RAW_FORMAT, check_lines, deduplicate_raw_ticks
from ticksentry.workspace import Snapshot, materialize


class VerificationError(RuntimeError):
    """Raised when rewritten files don't contain the expected rows. The original files are kept."""


def count_rows_per_feed(ticks: DataFrame, name: str) -> DataFrame:
    """Count rows per session and feed into a column called ``name``."""
    return ticks.groupBy(*FEED_KEY).agg(F.count("*").alias(name))


def summarize_feeds(raw: DataFrame) -> DataFrame:
    """Return the row count, first and last row number, and total quantity per session and feed."""
    return raw.groupBy(*FEED_KEY).agg(
        F.count("*").alias("row_count"),
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
        zero_if_null(F.sum("qty")).alias("total_qty"),
    )


def expire(
    replica: ReplicaTable, as_of: date | None = None, keep_days: int = 1
) -> DataFrame:
    """Expire all sessions at least ``keep_days`` days before ``as_of``, which defaults to the latest session.

    Returns each feed's row count before and after. If an expired session's files could not be deleted,
    ``unfreed_folder`` is the directory that still contains them.
    """
    if keep_days < 1:
        raise ValueError("keep_days must be at least 1")
    counts_before = materialize(count_rows_per_feed(replica.read(), "rows_before"))
    as_of = as_of or max(replica.days(), default=None)
    expired_days = (
        replica.drop_sessions(through=as_of - timedelta(days=keep_days))
        if as_of
        else []
    )
    undeleted_dirs = create_literal_df(
        replica.spark,
        replica.unfreed().items(),
        build_schema(session_date=DATE, unfreed_folder=STRING),
    )
    return materialize(
        counts_before.join(
            count_rows_per_feed(replica.read(), "rows_after"), list(FEED_KEY), "left"
        )
        .select(
            *FEED_KEY,
            F.col("session_date").isin(expired_days).alias("expired"),
            "rows_before",
            "rows_after",
        )
        .fillna({"rows_after": 0})
        .join(undeleted_dirs, "session_date", "left")
    )


def _hash_rows(raw: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null flag for each column.
    null_flags = [F.col(name).isNull() for name in RAW_FIELDS.names]
    return raw.select(
        *ROW_KEY, F.xxhash64(*RAW_FIELDS.names, *null_flags).alias("digest")
    )


def _compute_checksum(digests: DataFrame) -> tuple:
    return tuple(
        digests.agg(F.count("*"), F.bit_xor(F.xxhash64(*digests.columns))).first()
    )


def compact(replica: ReplicaTable, days: Iterable[date] | None = None) -> DataFrame:
    """Compact the sessions in ``days`` (default: all) into a few large files and remove duplicate rows.

    The new files replace the originals only if their row count and checksum match those of the original
    distinct rows. Returns each feed's row count before compaction and its summary afterwards.
    """
    replica.recover()
    days = replica.days() if days is None else list(days)
    original_df = replica.read(days)
    counts_before = materialize(count_rows_per_feed(original_df, "rows_before"))

    def verify_checksum(compacted_df: DataFrame) -> None:
        if _compute_checksum(_hash_rows(compacted_df)) != _compute_checksum(
            _hash_rows(original_df).distinct()
        ):
            raise VerificationError(
                f"the compacted files of {replica.path} differ from the old ones"
            )

    replica.rewrite(
        distinct_rows(original_df, by_feed=True), verify_checksum, clustered=True
    )
    return counts_before.join(
        summarize_feeds(replica.read(days)).withColumnRenamed(
            "row_count", "rows_after"
        ),
        list(FEED_KEY),
    )


def upsert_raw_files(
    replica: ReplicaTable, lines: DataFrame, quarantine_path: str
) -> DataFrame:
    """Upsert the valid lines of landed raw files, keyed by session, feed and row number. No rows are deleted.

    Only sessions with changes are rewritten, and expired sessions are skipped. Returns the number of ``inserted``,
    ``updated`` and ``unchanged`` rows for each feed in the input.
    """
    replica.recover()
    with screened(check_lines(lines, RAW_FORMAT), quarantine_path) as valid_df:
        deduplicated = Snapshot(
            deduplicate_raw_ticks(
                valid_df.filter(~F.col("session_date").isin(list(replica.unfreed())))
            )
        )
    with deduplicated as incoming_df:
        action_counts = materialize(
            with_upsert_action(
                incoming_df, replica.read(collect_session_dates(incoming_df)), ROW_KEY
            )
            .select(*ROW_KEY, "action")
            .distinct()
            .groupBy(*FEED_KEY)
            .agg(
                *[
                    F.count_if(F.col("action") == name).alias(name)
                    for name in UPSERT_ACTIONS
                ]
            )
        )
        changed_days = collect_session_dates(
            action_counts.filter(F.col("inserted") + F.col("updated") > 0)
        )
        if changed_days:
            unmatched_df = replica.read(changed_days).join(
                incoming_df, list(ROW_KEY), "left_anti"
            )
            replica.rewrite(
                union_by_name(
                    unmatched_df,
                    incoming_df.filter(F.col("session_date").isin(changed_days)),
                )
            )
    return action_counts
