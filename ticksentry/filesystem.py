"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
import uuid
from typing import ClassVar

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match the glob ``pattern``, sorted by name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Join the paths into one string in the JVM to avoid a Py4J round trip per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (fs, source), (_, destination) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"can't move {path} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


class OwnFolder:
    """A uniquely named directory created by the current run. A run only ever deletes within these directories."""

    _made: ClassVar[dict[str, "OwnFolder"]] = {}

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._spark = spark
        self._files, self._location = _resolve_hadoop_path(spark, self.path)
        self._files.mkdirs(self._location)
        self._made[self.path] = self

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._location, True)
        self._made.pop(self.path, None)

    @classmethod
    def remove_if_own(cls, path: str) -> None:
        """Delete ``path`` only if it is inside a directory created by the current run."""
        segments = path.split("/")
        for depth in range(len(segments)):
            if (
                owner := cls._made.get("/".join(segments[:depth]))
            ) and ".." not in segments[depth:]:
                owner._files.delete(_resolve_hadoop_path(owner._spark, path)[1], True)
