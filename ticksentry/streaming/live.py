"""Shared infrastructure for streaming jobs: the file source, query helpers and the micro-batch base class.

Ticks can arrive hours late and feeds lag behind each other, so a watermark would drop rows, and Spark's
state store would grow unbounded without one. Instead, a job aggregates each micro-batch, stores the result
by batch ID (see :mod:`ticksentry.sinks.ledger`), and recomputes only the parts of its output that the batch
affects. Replaying a batch overwrites the same files, so a restart neither loses nor duplicates data.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ticksentry import filesystem
from ticksentry.config import BATCH_BYTES
from ticksentry.schemas import RAW_TICKS
from ticksentry.sinks.tables import StoredTable
from ticksentry.workspace import scratch_scope


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType = RAW_TICKS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, oldest first. A path to a single file yields one micro-batch.

    Each batch is limited to ``files_per_batch`` files or, by default, to ``BATCH_BYTES`` of input.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    reader = spark.readStream.schema(schema).options(**rate_limit)
    if filesystem.is_file(spark, path):
        # The file source only accepts directories and globs, so build a glob that matches just this file.
        parent_dir, separator, file_name = filesystem.escape_glob(path).rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


def start_query(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start a query with the trigger interval ``every``. If it is ``None``, process the available data and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def append_stream(
    stream: DataFrame, table: StoredTable, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Append a stream to a table using Spark's file sink, whose commit log provides exactly-once semantics."""
    writer = (
        stream.select(table.schema.names)
        .writeStream.format(table.file_format)
        .options(**table.options)
    )
    return start_query(
        writer.partitionBy(*table.partition_by).option("path", table.path),
        checkpoint_path,
        every,
    )


def append_batches(
    stream: DataFrame, table: StoredTable, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Append each micro-batch to a table idempotently. Batch jobs can safely rewrite the table between runs."""

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        table.append_once(
            batch, f"{query_id}/{batch_id}", clustered=not table.partition_by
        )

    return start_query(
        stream.writeStream.foreachBatch(append_batch), checkpoint_path, every
    )


def await_all(
    queries: Sequence[StreamingQuery], on_poll: Callable[[], None] = lambda: None
) -> None:
    """Wait for all queries to terminate, calling ``on_poll`` after each poll, including the last.

    A poll waits up to one second per query. If a query fails, stop the others and raise its error.
    """
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            on_poll()
        on_poll()
    finally:
        for query in queries:
            query.stop()


class LiveJob(ABC):
    """Base class for ``foreachBatch`` jobs. Tables and checkpoint share ``folder`` and must be kept together."""

    def __init__(self, folder: str):
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply row-level transformations. Only filters and projections applied here are pushed down to the scan."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of prepared rows. Must be idempotent when the latest batch is replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start processing ``stream`` from the last checkpoint; see :func:`start_query` for ``every``."""
        writer = self.prepare(stream).writeStream.foreachBatch(self._process_in_scope)
        return start_query(writer, f"{self.folder}/checkpoint", every)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _process_in_scope(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.process(batch, batch_id)
