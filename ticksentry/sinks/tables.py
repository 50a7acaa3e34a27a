"""Partitioned file-based tables with retry-safe writes.

All overwrites go through Spark's writer at the partition level; the table's root directory is never
overwritten. Each table supports one writer at a time.
"""

import secrets
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticksentry import filesystem
from ticksentry.operators.frames import create_literal_df, unique_column_name

SESSION_PARTITION_COLUMNS = ("session_date",)

# The single partition directory used by tables without partition columns.
_SNAPSHOT_PARTITION = "snapshot=current"
_STAGING_DIR = "_staging"
_VERIFIED_MARKER = "_VERIFIED"
_PUBLISHED_MARKER = "_PUBLISHED"
_APPENDS_DIR = "_appends"
# The streaming file sink's log of committed files. Spark only consults it when reading the table's root directory.
_STREAM_METADATA_DIR = "_spark_metadata"
# Ticks are distributed to write tasks in contiguous ranges of a feed's log, each about half a million positions long.
_LOG_POSITION_COLUMNS = ("row_no", "line_no")
_POSITION_RANGE_BITS = 19

# Counters, timestamps and order IDs increase steadily and rarely repeat. Using delta encoding instead of dictionary
# encoding reduces tick storage by a third.
_MONOTONIC_COLUMNS = (
    "row_no",
    "line_no",
    "seq_no",
    "ts_ns",
    "event_time",
    "ref_a",
    "ref_b",
)
_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    **{f"parquet.enable.dictionary#{name}": "false" for name in _MONOTONIC_COLUMNS},
}
_CSV_OPTIONS = {
    "escape": '"',
    "multiLine": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _rebalance(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns into tasks of roughly Spark's advisory partition size.

    Spark can't split one map task's output for a single key, so ticks are also keyed by feed and log position range.
    """
    position_col = next(
        (name for name in _LOG_POSITION_COLUMNS if name in df.columns), None
    )
    if not (partition_by and position_col and "feed_id" in df.columns):
        return df.hint("rebalance", *partition_by)
    range_col = unique_column_name("stretch", df)
    keyed_df = df.withColumn(
        range_col, F.hash("feed_id", F.shiftright(position_col, _POSITION_RANGE_BITS))
    )
    return keyed_df.hint("rebalance", *partition_by, range_col).drop(range_col)


@dataclass(frozen=True)
class StoredTable:
    """A table at ``path`` with an explicit schema. Reads return an empty DataFrame until the first write.

    Writes first rebalance rows by partition, which avoids small files and spreads a skewed partition across
    several tasks. Pass ``clustered=True`` to skip that shuffle when the data is small or was just repartitioned by the
    partition columns. Don't use it on a plain scan: each task would sort its whole split in memory, which takes many
    times its size on disk.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = SESSION_PARTITION_COLUMNS
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=_PARQUET_OPTIONS.copy)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read all rows, or those whose first partition column is in ``days``, without listing other partitions."""
        if days is not None and filesystem.exists(
            self.spark, f"{self.path}/{_STREAM_METADATA_DIR}"
        ):
            return self.read().filter(F.col(self.partition_by[0]).isin(list(days)))
        paths = (
            [self._folder(())]
            if days is None
            else [self._folder((day,)) for day in sorted(set(days))]
        )
        existing_paths = [path for path in paths if filesystem.exists(self.spark, path)]
        if not existing_paths:
            return create_literal_df(self.spark, [], self.schema)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(self.schema)
            .options(**self.options)
        )
        if self.file_format == "csv":
            # By default a quoted empty string is also read as null. With a custom nullValue, only an empty field is.
            reader = reader.option("nullValue", "\0")
        return reader.load(existing_paths, basePath=self.path).select(self.schema.names)

    def days(self) -> list[date]:
        """List the values of the first partition column, using only the directory names."""
        partition_dirs = filesystem.glob_paths(
            self.spark, self.path, f"{self.partition_by[0]}=*"
        )
        return [
            date.fromisoformat(partition_dir.rpartition("=")[2])
            for partition_dir in partition_dirs
        ]

    def append(self, df: DataFrame, clustered: bool = False) -> None:
        """Append ``df`` to the table.

        Hadoop commits all task output found under a job's attempt ID, including files left by a killed job,
        so each append uses its own random attempt ID.
        """
        self.recover()
        writer = self._writer(df, clustered).option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").save(self._folder(()))

    def append_once(
        self, df: DataFrame, idempotency_key: str, clustered: bool = False
    ) -> None:
        """Append ``df`` once per ``idempotency_key``, even if the original rows have since been rewritten or expired.

        Files are fully staged and then moved into the table. If interrupted, the next call moves the remaining files.
        """
        self.recover()
        commit_dir = f"{self.path}/{_APPENDS_DIR}/{idempotency_key}"
        if filesystem.exists(self.spark, f"{commit_dir}/{_PUBLISHED_MARKER}"):
            return
        staged_paths = [
            marker.rpartition("/")[0]
            for marker in filesystem.glob_paths(
                self.spark, commit_dir, f"*/{_VERIFIED_MARKER}"
            )
        ]
        staging_dir = (
            None
            if staged_paths
            else filesystem.OwnFolder(self.spark, commit_dir, "rows")
        )
        if staging_dir:
            replace(self, path=staging_dir.path).append(df, clustered)
            filesystem.touch(self.spark, f"{staging_dir.path}/{_VERIFIED_MARKER}")
        depth = len(self.partition_by) or 1
        for file in filesystem.glob_paths(
            self.spark,
            staging_dir.path if staging_dir else staged_paths[0],
            "*/" * depth + "part-*",
        ):
            filesystem.move(
                self.spark, file, "/".join([self.path, *file.split("/")[-depth - 1 :]])
            )
        filesystem.touch(self.spark, f"{commit_dir}/{_PUBLISHED_MARKER}")
        if staging_dir:
            staging_dir.remove()

    def replace(
        self, df: DataFrame, covering: Iterable[tuple] = (), clustered: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df`` and leave the others unchanged.

        ``covering`` lists the partitions this write is responsible for. Any that receive no rows are emptied, so a
        rerun with no output leaves no stale data. ``df`` must not be read from this table.
        """
        self.recover()
        self._overwrite(df, clustered, covering)

    def replace_days(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions for ``days`` with ``df``. The table must have one partition per day."""
        self.replace(df, covering=[(day,) for day in days])

    def rewrite(
        self,
        df: DataFrame,
        verify: Callable[[DataFrame], None] | None = None,
        covering: Iterable[tuple] = (),
        clustered: bool = False,
    ) -> None:
        """Overwrite partitions with a ``df`` derived from those same partitions, as in upserts and compaction.

        The data is first fully staged and passed to ``verify``, which may raise to leave the table unchanged.
        If the run is interrupted after that, the staged copy remains and :meth:`recover` completes the overwrite.
        Call :meth:`recover` before reading the rows to rewrite.
        """
        staging_dir = filesystem.OwnFolder(
            self.spark, f"{self.path}/{_STAGING_DIR}", "rows"
        )
        staging_table = replace(self, path=staging_dir.path)
        try:
            staging_table.append(df, clustered)
            if verify:
                verify(staging_table.read())
        except Exception:
            staging_dir.remove()
            raise
        verified_marker = filesystem.OwnFolder(
            self.spark, staging_dir.path, _VERIFIED_MARKER
        )
        self._overwrite(staging_table.read(), True, covering)
        verified_marker.remove()
        staging_dir.remove()

    def recover(self) -> None:
        """Complete any :meth:`rewrite` that an earlier run verified but didn't finish. Called before every write.

        Raises if the directory belongs to a streaming file sink, whose readers use its metadata log and would miss
        the change.
        """
        if filesystem.exists(self.spark, f"{self.path}/{_STREAM_METADATA_DIR}"):
            raise RuntimeError(
                f"{self.path} belongs to a stream's file sink; nothing else may write there"
            )
        for marker in filesystem.glob_paths(
            self.spark, self.path, f"{_STAGING_DIR}/*/{_VERIFIED_MARKER}-*"
        ):
            staging_path = marker.rpartition("/")[0]
            if not filesystem.exists(self.spark, f"{staging_path}/{_PUBLISHED_MARKER}"):
                self._overwrite(replace(self, path=staging_path).read(), clustered=True)
                filesystem.touch(self.spark, f"{staging_path}/{_PUBLISHED_MARKER}")

    def _folder(self, partition_values: tuple) -> str:
        path_parts = [
            f"{name}={value}"
            for name, value in zip(self.partition_by, partition_values)
        ]
        return (
            "/".join([self.path, *path_parts])
            if self.partition_by
            else f"{self.path}/{_SNAPSHOT_PARTITION}"
        )

    def _writer(self, df: DataFrame, clustered: bool) -> DataFrameWriter:
        df = df.select(
            [F.col(column.name).cast(column.dataType) for column in self.schema]
        )
        if not clustered:
            df = _rebalance(df, self.partition_by)
        return (
            df.write.format(self.file_format)
            .options(**self.options)
            .partitionBy(*self.partition_by)
        )

    def _overwrite(
        self, df: DataFrame, clustered: bool, covering: Iterable[tuple] = ()
    ) -> None:
        previous_files = {
            partition_dir: filesystem.glob_paths(self.spark, partition_dir, "part-*")[
                :1
            ]
            for partition_dir in map(self._folder, covering)
        }
        writer = self._writer(df, clustered).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").save(self._folder(()))
        for partition_dir, files in previous_files.items():
            if files and filesystem.exists(self.spark, files[0]):
                empty_df = self.read(days=[]).drop(*self.partition_by)
                empty_df.write.format(self.file_format).options(**self.options).mode(
                    "overwrite"
                ).save(partition_dir)


def csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header: bool,
    partition_by: Sequence[str] = SESSION_PARTITION_COLUMNS,
) -> StoredTable:
    """Return a CSV-backed table for external tools. Whitespace is preserved and timestamps are written in UTC."""
    return StoredTable(
        spark,
        path,
        schema,
        partition_by,
        "csv",
        {**_CSV_OPTIONS, "header": str(header).lower()},
    )


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = SESSION_PARTITION_COLUMNS,
    clustered: bool = False,
) -> DataFrame:
    """Write ``df`` to ``path``, overwriting the partitions it contains, and return the full table."""
    table = StoredTable(df.sparkSession, path, df.schema, partition_by)
    table.replace(df, clustered=clustered)
    return table.read()


def export_csv(
    df: DataFrame,
    path: str,
    header: bool,
    partition_by: Sequence[str] = SESSION_PARTITION_COLUMNS,
) -> None:
    """Write ``df`` to ``path`` as CSV, overwriting the partitions it contains."""
    csv_table(df.sparkSession, path, df.schema, header, partition_by).replace(df)
