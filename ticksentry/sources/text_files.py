"""Readers for landed text files, which are read in parallel splits regardless of size.

A *file* is either a plain file or a directory of ordered part files, as written by the clean export. Such a directory
is named after the file, with an optional ``file_name=`` prefix.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksentry import filesystem
from ticksentry.config import BATCH_BYTES
from ticksentry.operators.frames import create_literal_df
from ticksentry.operators.joins import lookup_join
from ticksentry.schemas import FEED_KEY, LINES
from ticksentry.sinks.quarantine import quarantine
from ticksentry.sources.feed_lines import FeedFormat, check_lines, select_valid_rows
from ticksentry.workspace import materialize

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_FOLDER_PREFIX = "file_name="


def file_name() -> Column:
    """Return the logical source file name for each row of a text scan."""
    parent_dir = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    base_name = F.col("_metadata.file_name")
    encoded = F.when(
        base_name.startswith("part-"), F.substring_index(parent_dir, _FOLDER_PREFIX, -1)
    ).otherwise(base_name)
    # Spark reports paths as URIs, where a plus sign is literal and must not be decoded as a space.
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded).alias("file_name")


def part_sort_key() -> Column:
    """Return a sort key for part files. Name length comes first because part numbers can exceed their zero padding."""
    return F.struct(
        F.length("_metadata.file_name").alias("length"),
        F.col("_metadata.file_name").alias("name"),
    )


def list_matching_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the non-hidden files in ``folder`` that match ``pattern``, as glob-escaped paths for a Spark reader."""
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(folder)
    paths = {
        *filesystem.glob_paths(spark, folder, pattern),
        *filesystem.glob_paths(spark, folder, _FOLDER_PREFIX + pattern),
    }
    return sorted(
        filesystem.escape_glob(path)
        for path in paths
        if path.rpartition("/")[2][0] not in "_."
    )


def read_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the files in ``folder`` that match ``pattern`` as ``file_name``, ``line_no`` and ``line``.

    Lines are numbered within each split and then offset by the line count of the preceding splits, so no file has to
    go through a single task. The splits are materialized first, which also snapshots files that are still growing.
    """
    paths = list_matching_files(spark, folder, pattern)
    if not paths:
        return create_literal_df(spark, [], LINES)
    split_key = F.struct(part_sort_key(), "_metadata.file_block_start").alias("split")
    position = F.monotonically_increasing_id().alias("position")
    text_df = materialize(
        spark.read.text(paths, **_TEXT_OPTIONS).select(
            file_name(), split_key, position, "value"
        )
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - F.col("lines")
    offsets_df = (
        text_df.groupBy("file_name", "split")
        .agg(F.count("*").alias("lines"), F.min("position").alias("first"))
        .select(
            "file_name", "split", (lines_before + 1 - F.col("first")).alias("shift")
        )
    )
    joined_df = lookup_join(
        text_df, offsets_df, ["file_name", "split"], salt_by=["position"]
    )
    line_no = F.col("position") + F.col("shift")
    return joined_df.select(
        "file_name", line_no.alias("line_no"), F.col("value").alias("line")
    )


def _parse_ticks(lines: DataFrame, feed_format: FeedFormat) -> DataFrame:
    parse_error = F.raise_error(F.concat_ws(": ", "file_name", "reason", "line"))
    valid_or_raise = F.when(F.col("reason").isNull(), True).otherwise(
        parse_error.cast("boolean")
    )
    feed_lines = lines.filter(feed_format.naming.day(F.col("file_name")).isNotNull())
    return (
        check_lines(feed_lines, feed_format)
        .filter(valid_or_raise)
        .select(*feed_format.fields.names, *FEED_KEY)
    )


def parse_valid_ticks(lines: DataFrame, feed_format: FeedFormat) -> DataFrame:
    """Parse valid lines into ticks. The caller is responsible for quarantining invalid lines."""
    return select_valid_rows(check_lines(lines, feed_format)).select(
        *feed_format.fields.names, *FEED_KEY
    )


def read_feed_files(
    spark: SparkSession,
    folder: str,
    feed_format: FeedFormat,
    day: date | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read and parse ticks from the feed files in ``folder``, optionally for a single ``day``.

    Invalid lines and misnamed feed files are quarantined at ``quarantine_path``. If it is omitted, this is a single
    scan that skips unrecognized files and fails on an invalid line.
    """
    paths = list_matching_files(spark, folder, feed_format.naming.glob(day))
    if not paths:
        return _parse_ticks(create_literal_df(spark, [], LINES), feed_format)
    if quarantine_path:
        lines = read_lines(spark, folder, feed_format.naming.glob(day))
        quarantine(check_lines(lines, feed_format), quarantine_path)
        return parse_valid_ticks(lines, feed_format)
    return _parse_ticks(
        spark.read.text(paths, **_TEXT_OPTIONS).select(
            file_name(), F.col("value").alias("line")
        ),
        feed_format,
    )


def stream_lines(
    spark: SparkSession, folder: str, feed_format: FeedFormat
) -> DataFrame:
    """Stream the feed files that land in ``folder`` as ``file_name`` and ``line``.

    Spark reads each file only once, so every increment must land as a new file in its own subdirectory.
    """
    path_glob = "{" + feed_format.naming.glob() + ",part-*}"
    reader = spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
    text_df = reader.text(folder, pathGlobFilter=path_glob, **_TEXT_OPTIONS)
    return text_df.select(file_name(), F.col("value").alias("line"))
