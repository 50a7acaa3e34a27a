"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ticksentry.filesystem import OwnFolder

_scope_folders: ContextVar[list[OwnFolder]] = ContextVar("scope_folders")


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticksentry-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within a ``with`` block or decorated call when it exits.

    Results must be written or collected before the scope exits. Folders created outside any scope are not deleted.
    """
    folders: list[OwnFolder] = []
    reset_token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(reset_token)
        for folder in folders:
            folder.remove()


def _create_work_folder(spark: SparkSession, label: str) -> OwnFolder:
    folder = OwnFolder(spark, get_shared_root(spark), label)
    _scope_folders.get([]).append(folder)
    return folder


def fresh_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared scratch storage and return its path."""
    return _create_work_folder(spark, label).path


class Snapshot:
    """A DataFrame materialized as Parquet in shared scratch storage and deleted when its ``with`` block exits.

    ``rows`` reads the data back, which truncates lineage and gives the optimizer accurate size statistics.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self._folder = _create_work_folder(spark, "snapshot")
        rows.write.mode("append").parquet(self._folder.path)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Return a snapshot of ``rows`` that remains valid until the enclosing :func:`scratch_scope` exits."""
    return Snapshot(rows).rows
