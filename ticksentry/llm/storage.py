"""Path helpers for files that tasks open directly on storage shared by all executors."""

from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with Spark's default scheme and working directory, so it resolves identically on every node."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style mounted, HDFS, S3, GCS or Azure path to an Arrow filesystem and the path within it."""
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path.removeprefix("file://").removeprefix("file:")
    return fs.FileSystem.from_uri(
        path.replace("s3a:", "s3:", 1) if scheme == "s3a" else path
    )
