"""Streaming ingestion and replication of the raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticksentry.jobs.replication import clean_table, raw_table
from ticksentry.operators.copies import distinct_rows
from ticksentry.operators.feed_logs import (
    merge_bitmaps,
    build_row_bitmaps,
    filter_unseen_rows,
)
from ticksentry.operators.ticks import clean_ticks
from ticksentry.schemas import (
    FEED,
    FEED_KEY,
    LONG,
    QUARANTINE,
    RAW_FIELDS,
    build_schema,
)
from ticksentry.sinks.ledger import BatchLog, CompactingBatchLog
from ticksentry.sinks.tables import StoredTable
from ticksentry.sources.feed_lines import FeedFormat, check_lines
from ticksentry.streaming.live import LiveJob, append_batches, await_all


class TickIngestJob:
    """Appends raw ticks to a replica table and cleaned ticks to a clean table, both under ``folder``.

    The two queries are independent and stateless; each resumes from its own checkpoint. The tables are
    shared with the batch jobs, so compaction, merges and retention can be applied to the replica between runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.raw = raw_table(spark, f"{folder}/raw")
        self.clean = clean_table(spark, f"{folder}/clean")

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start both queries with the trigger interval ``every``, or with an ``availableNow`` trigger if omitted."""
        return [
            append_batches(stream, self.raw, f"{self.folder}/checkpoints/raw", every),
            append_batches(
                clean_ticks(stream),
                self.clean,
                f"{self.folder}/checkpoints/clean",
                every,
            ),
        ]

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Ingest all available data, stop, and return the clean table."""
        await_all(self.start(stream))
        return self.clean.read()


def start_quarantine(
    lines: DataFrame, feed_format: FeedFormat, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream's invalid lines to ``<folder>/quarantine``. Run this alongside the job that reads the valid ones.

    ``line_no`` is null for lines read directly from text files.
    """
    numbered_lines = (
        lines
        if "line_no" in lines.columns
        else lines.withColumn("line_no", F.lit(None).cast("long"))
    )
    invalid_lines = (
        check_lines(numbered_lines, feed_format)
        .filter(F.col("reason").isNotNull())
        .select(QUARANTINE.names)
    )
    quarantine_table = StoredTable(
        lines.sparkSession, f"{folder}/quarantine", QUARANTINE, partition_by=()
    )
    return append_batches(
        invalid_lines, quarantine_table, f"{folder}/checkpoints/quarantine", every
    )


class DeliveredRowTracker:
    """Tracks the row numbers each feed has delivered, using bitmaps with one bit per row."""

    def __init__(self, spark: SparkSession, path: str):
        self._bitmaps = CompactingBatchLog(
            spark, path, build_schema(FEED, word=LONG, bits=LONG), merge_bitmaps
        )

    def first(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate a batch within itself and against earlier batches, returning the new rows clustered by feed."""
        dates = self._bitmaps.record(build_row_bitmaps(batch), batch_id)
        bitmaps = self._bitmaps.read_numbered(dates)
        is_current_batch = F.col("batch_id") == batch_id
        return distinct_rows(
            filter_unseen_rows(
                batch,
                bitmaps.filter(is_current_batch),
                bitmaps.filter(~is_current_batch),
            ),
            by_feed=True,
        )


class DeduplicatedReplica(LiveJob):
    """A raw replica that stores each row exactly once, even with duplicate or arbitrarily late deliveries."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.replica = BatchLog(
            spark, f"{folder}/replica", build_schema(FEED, RAW_FIELDS), FEED_KEY
        )
        self._arrivals = DeliveredRowTracker(spark, f"{folder}/arrivals")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.replica.record(
            self._arrivals.first(batch, batch_id), batch_id, clustered=True
        )

    def result(self) -> DataFrame:
        return self.replica.read()
