"""Incrementally aggregate bar sums from clean feed files as they grow."""

from datetime import date, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksentry.functions.arithmetic import zero_if_null
from ticksentry.functions.clock import session_time
from ticksentry.operators.bars import aggregate_bar_sums, merge_feed_sums
from ticksentry.operators.frames import collect_session_dates
from ticksentry.operators.joins import lookup_join
from ticksentry.schemas import FEED_BAR_SUMS, LONG, QUARANTINE, build_schema
from ticksentry.sinks.ledger import CompactingBatchLog
from ticksentry.sinks.quarantine import quarantine
from ticksentry.sources.feed_lines import CLEAN_FORMAT, check_lines, feed_key_columns
from ticksentry.workspace import Snapshot, materialize

_SUMS = build_schema(FEED_BAR_SUMS, reading=LONG, line_no=LONG, checksum=LONG)


def _line_checksum() -> Column:
    return F.xxhash64("line_no", "line")


def _checkpoint_aggregates() -> list[Column]:
    return [F.max("line_no").alias("line_no"), F.bit_xor("checksum").alias("checksum")]


def aggregate_lines(lines: DataFrame, minutes: int, cutoff: time | None) -> Snapshot:
    """Aggregate clean files into per-feed bar sums, each with the last ``line_no`` and a ``checksum`` of its lines.

    Lines excluded from the bars are grouped into rows with a null bucket, and each invalid line gets its own such row,
    with its details in ``unsound``. This way every line is parsed once, without caching.
    """
    event_time = F.col("event_time")
    is_invalid = F.col("reason").isNotNull()
    is_included = (
        ~is_invalid
        & event_time.isNotNull()
        & (cutoff is None or event_time <= session_time(cutoff))
    )
    derived_columns = {
        "counts": is_included,
        "checksum": _line_checksum(),
        "unsound": F.when(is_invalid, F.struct(*QUARANTINE.names)),
        "event_time": F.when(is_included, event_time).otherwise(
            F.timestamp_seconds(F.lit(0))
        ),
    }
    ticks_df = check_lines(lines, CLEAN_FORMAT).withColumns(derived_columns)
    sums_df = aggregate_bar_sums(
        ticks_df, minutes, ["feed_id", "counts", "unsound"], _checkpoint_aggregates()
    )
    return Snapshot(
        sums_df.withColumns(
            {
                key: F.when(F.col("counts"), F.col(key))
                for key in ("bucket_start", "token")
            }
        )
    )


class IncrementalFileAggregator:
    """Maintain running bar sums for one bar width and cutoff, so that only new lines need to be parsed.

    Previously processed lines are only hashed. If one has changed or been deleted, its day is reprocessed from the
    first line under a new version number, stored in ``reading``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, minutes: int, cutoff: time | None
    ):
        path = (
            f"{folder}/until-{'end' if cutoff is None else cutoff.strftime('%H%M%S%f')}"
        )
        self._ledger = CompactingBatchLog(
            spark,
            path,
            _SUMS,
            lambda df: merge_feed_sums(df, *_checkpoint_aggregates(), by=["reading"]),
        )
        self._minutes, self._cutoff = minutes, cutoff

    def update(
        self, lines: DataFrame, quarantine_path: str
    ) -> tuple[DataFrame, list[date]]:
        """Ingest all files for a set of days, quarantine new invalid lines, and return the sums and those days."""
        lines, resumed_versions = (
            self._unread(lines) if self._ledger.days() else (lines, {})
        )
        batch_id = self._ledger.next_batch()
        version_cases = [
            F.when(F.col("session_date") == day, day_version)
            for day, day_version in resumed_versions.items()
        ]
        version = F.coalesce(*version_cases, F.lit(batch_id))
        with aggregate_lines(lines, self._minutes, self._cutoff) as new_sums_df:
            # Quarantine first, because recording the sums checkpoints their lines as processed.
            quarantine(new_sums_df.select("unsound.*"), quarantine_path)
            versioned_df = new_sums_df.filter(
                F.col("session_date").isNotNull()
            ).withColumn("reading", version)
            days = sorted(
                {
                    *resumed_versions,
                    *self._ledger.record(versioned_df, batch_id, clustered=True),
                }
            )
        return self._ledger.read(days).filter(F.col("reading") == version), days

    def _unread(self, lines: DataFrame) -> tuple[DataFrame, dict[date, int]]:
        """Return the lines that need parsing and the version of each day that can resume from its checkpoint."""
        files_df = (
            lines.select("file_name")
            .distinct()
            .withColumns(feed_key_columns(CLEAN_FORMAT))
        )
        file_name = CLEAN_FORMAT.naming.name(
            F.col("session_date"), F.col("feed_id")
        ).alias("file_name")
        history_df = (
            self._ledger.read(collect_session_dates(files_df.dropna()))
            .groupBy("session_date", "reading", file_name)
            .agg(*_checkpoint_aggregates())
        )
        latest_version = F.max("reading").over(Window.partitionBy("session_date"))
        checkpoints_df = materialize(
            history_df.withColumn("latest", latest_version).filter("reading = latest")
        )

        offsets_df = checkpoints_df.selectExpr(
            "file_name", "session_date", "line_no AS mark"
        )
        joined_df = lookup_join(
            lines, offsets_df, ["file_name"], salt_by=["line_no"], how="left"
        )
        is_processed = F.col("line_no") <= zero_if_null("mark")
        checksums_df = (
            joined_df.filter(is_processed)
            .groupBy("file_name")
            .agg(F.bit_xor(_line_checksum()).alias("found"))
        )
        grouped_by_day = checkpoints_df.join(checksums_df, "file_name", "left").groupBy(
            "session_date", "reading"
        )
        checksum_results = grouped_by_day.agg(
            F.bool_and(F.col("found").eqNullSafe(F.col("checksum")))
        ).collect()
        resumed_versions = {
            day: version
            for day, version, is_unchanged in checksum_results
            if is_unchanged
        }
        return (
            joined_df.filter(
                ~(is_processed & F.col("session_date").isin(list(resumed_versions)))
            ).select(lines.columns),
            resumed_versions,
        )
