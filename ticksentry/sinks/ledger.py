"""Logs partitioned by batch ID, so that retrying a batch is idempotent."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticksentry import filesystem
from ticksentry.operators.frames import create_literal_df, union_by_name
from ticksentry.schemas import LONG, build_schema
from ticksentry.sinks.tables import SESSION_PARTITION_COLUMNS, StoredTable

FOLD_RUNS = 8
_COMPLETE = "_COMPLETE"


class BatchLog:
    """An append-only output table, partitioned by day and batch ID and readable by any Parquet reader."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = SESSION_PARTITION_COLUMNS,
    ):
        self.table = StoredTable(
            spark,
            path,
            build_schema(schema, batch_id=LONG),
            (*partition_by, "batch_id"),
        )

    def record(self, df: DataFrame, batch_id: int, clustered: bool = False) -> None:
        """Write a batch, overwriting any rows left by an interrupted attempt."""
        self.table.replace(
            df.withColumn("batch_id", F.lit(batch_id)), clustered=clustered
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the rows for ``days`` (default: all days)."""
        return self.table.read(days).drop("batch_id")


class _Segment(NamedTuple):
    """A directory holding one day's rows for batches ``first`` to ``last``, compacted ``level`` times."""

    first: int
    last: int
    level: int
    path: str


class CompactingBatchLog:
    """A job's state store: a :class:`BatchLog` with tiered compaction that keeps reads cheap as batches accumulate.

    Once a day has ``FOLD_RUNS`` completed segments at one level, they are reduced with ``merge`` and written as one
    segment at the next level. Reads open only the widest segments, a few per level. The original batch directories are
    retained; a compacted segment is deleted when it is compacted again, unless an earlier process created it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        day: str = "session_date",
    ):
        self.log = BatchLog(spark, path, schema, [day])
        self._spark, self._path, self._schema, self._merge, self._day = (
            spark,
            path,
            self.log.table.schema,
            merge,
            day,
        )
        self._own: dict[tuple[date, int, int], filesystem.OwnFolder] = {}

    def record(
        self, df: DataFrame, batch_id: int, clustered: bool = False
    ) -> list[date]:
        """Write a batch and return the days it contains. Only the latest batch may be retried."""
        self.log.record(df, batch_id, clustered)
        batch_dirs = filesystem.glob_paths(
            self._spark, self._path, f"{self._day}=*/batch_id={batch_id}"
        )
        days = [
            date.fromisoformat(batch_dir.split("/")[-2].partition("=")[2])
            for batch_dir in batch_dirs
        ]
        for day in days if batch_id >= FOLD_RUNS else ():
            self._fold(
                day, [segment for segment in self._runs(day) if segment.last < batch_id]
            )
        return days

    def read(
        self, days: Iterable[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the rows for ``days`` (default: all days). Pass the latest batch ID as ``before`` to exclude that batch."""
        df = self.read_numbered(days)
        return (df if before is None else df.filter(F.col("batch_id") < before)).drop(
            "batch_id"
        )

    def read_numbered(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the rows for ``days``, with ``batch_id`` set to the last batch in each row's segment."""
        segments = [
            segment
            for day in (self.days() if days is None else set(days))
            for segment in self._runs(day)
        ]
        dfs = []
        for is_compacted, options in (
            (False, {"basePath": self._path}),
            (True, {"recursiveFileLookup": True}),
        ):
            if paths := [
                filesystem.escape_glob(segment.path)
                for segment in segments
                if (segment.level > 0) == is_compacted
            ]:
                dfs.append(
                    self._spark.read.schema(self._schema)
                    .options(**options)
                    .parquet(*paths)
                )
        return (
            union_by_name(*dfs).select(self._schema.names)
            if dfs
            else create_literal_df(self._spark, [], self._schema)
        )

    def days(self) -> list[date]:
        """List the days that have data."""
        return self.log.table.days()

    def next_batch(self) -> int:
        """Return the next unused batch ID, for jobs that don't get one from a streaming query."""
        return 1 + max(
            (segment.last for day in self.days() for segment in self._runs(day)),
            default=-1,
        )

    def _runs(self, day: date) -> list[_Segment]:
        """Return the fewest segments that cover each of a day's batches exactly once, in batch order."""
        candidates, selected = [], []
        for path in filesystem.glob_paths(
            self._spark, self._path, f"{self._day}={day}/batch_id=*"
        ):
            candidates.append(
                _Segment(batch_id := int(path.rpartition("=")[2]), batch_id, 0, path)
            )
        for marker in filesystem.glob_paths(
            self._spark, self._path, f"_folded/{day}/*/{_COMPLETE}"
        ):
            path = marker.rpartition("/")[0]
            candidates.append(
                _Segment(*map(int, path.rpartition("/")[2].split("-")[:3]), path)
            )
        for segment in sorted(
            candidates, key=lambda segment: (segment.first, -segment.last)
        ):
            if not selected or segment.first > selected[-1].last:
                selected.append(segment)
        return selected

    def _fold(self, day: date, completed_segments: list[_Segment]) -> None:
        for level, segments in groupby(
            completed_segments, key=lambda segment: segment.level
        ):
            if len(segments := list(segments)) < FOLD_RUNS:
                continue
            first, last = segments[0].first, segments[-1].last
            merged_df = self._merge(
                self.read_numbered([day]).filter(F.col("batch_id").between(first, last))
            )
            typed_columns = [
                F.col(column.name).cast(column.dataType) for column in self._schema
            ]
            segment_dir = filesystem.OwnFolder(
                self._spark,
                f"{self._path}/_folded/{day}",
                f"{first}-{last}-{level + 1}",
            )
            merged_df.withColumn("batch_id", F.lit(last)).select(
                typed_columns
            ).write.mode("append").parquet(segment_dir.path)
            filesystem.touch(self._spark, f"{segment_dir.path}/{_COMPLETE}")
            self._own[day, first, last] = segment_dir
            for segment in segments:
                if superseded_dir := self._own.pop(
                    (day, segment.first, segment.last), None
                ):
                    superseded_dir.remove()
