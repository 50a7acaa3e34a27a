"""Load landed feed files into a tick table and export ticks as clean feed files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksentry import filesystem
from ticksentry.functions.clock import format_feed_time
from ticksentry.functions.csv_text import join_fields, quote_if_needed
from ticksentry.functions.file_names import CLEAN_FILES
from ticksentry.operators.frames import create_literal_df
from ticksentry.operators.joins import lookup_join
from ticksentry.operators.ticks import drop_modifies, with_event_time
from ticksentry.schemas import FEED_KEY, LINES, LOADED_TICKS
from ticksentry.sinks.quarantine import screened
from ticksentry.sinks.tables import StoredTable
from ticksentry.sources.feed_lines import CLEAN_FORMAT, RAW_FORMAT, check_lines
from ticksentry.sources.text_files import file_name, list_matching_files, part_sort_key
from ticksentry.workspace import materialize

PART_LINES = 250_000
# Matches one CSV record, up to the first unquoted line break.
_RECORD = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def _write_and_reload(ticks: DataFrame, path: str) -> DataFrame:
    table = StoredTable(ticks.sparkSession, path, LOADED_TICKS, FEED_KEY)
    table.replace(ticks)
    return table.read()


def load_raw(lines: DataFrame, ticks_path: str, quarantine_path: str) -> DataFrame:
    """Clean and load complete raw feed files, quarantine invalid lines, and return the tick table.

    Each file overwrites one partition of the table, so reloading it is idempotent.
    """
    with screened(check_lines(lines, RAW_FORMAT), quarantine_path) as raw:
        return _write_and_reload(with_event_time(drop_modifies(raw)), ticks_path)


def load_clean(lines: DataFrame, ticks_path: str, quarantine_path: str) -> DataFrame:
    """Load already cleaned files like :func:`load_raw`, but keep every valid line."""
    with screened(check_lines(lines, CLEAN_FORMAT), quarantine_path) as ticks:
        return _write_and_reload(ticks, ticks_path)


def _file_name() -> Column:
    return CLEAN_FILES.name(F.col("session_date"), F.col("feed_id")).alias("file_name")


def _format_clean_line() -> Column:
    text_fields = [
        quote_if_needed(F.col(name)) for name in ("msg_type", "ref_a", "ref_b", "ref_c")
    ]
    return join_fields(
        F.col("seq_no"),
        *text_fields,
        F.col("price"),
        F.col("qty"),
        format_feed_time("ts_ns"),
    ).alias("line")


def export_clean(raw: DataFrame, folder: str) -> None:
    """Write cleaned ticks as headerless CSV in log order, with nanosecond timestamps, using one shuffle.

    Each session and feed is written to a directory named after its feed file. The part files, in numeric order, make up
    that file; a high-volume feed has many, written in parallel. Duplicate rows produce identical lines in any order, so
    the input partition ID is used as a salt to spread them across part files.

    The new files replace all existing files for their sessions, including those of feeds that are no longer present.
    Replaced files are archived in ``_superseded``, which readers ignore.
    """
    spark = raw.sparkSession
    staging_dir = filesystem.OwnFolder(spark, f"{folder}/_staging", "export")
    (
        drop_modifies(raw)
        .select("*", F.spark_partition_id().alias("split"))
        .repartitionByRange(*FEED_KEY, "row_no", "split")
        .select(_file_name(), "row_no", _format_clean_line())
        .sortWithinPartitions("file_name", "row_no")
        .drop("row_no")
        .write.partitionBy("file_name")
        .option("maxRecordsPerFile", PART_LINES)
        .mode("append")
        .text(staging_dir.path)
    )
    staged_paths = {
        path.rpartition("=")[2]: path
        for path in filesystem.glob_paths(spark, staging_dir.path, "file_name=*")
    }
    archive_path = f"{folder}/_superseded/{staging_dir.path.rpartition('/')[2]}"
    for session in {name.partition(CLEAN_FILES.infix)[0] for name in staged_paths}:
        for path in filesystem.glob_paths(
            spark, folder, f"{session}{CLEAN_FILES.infix}*{CLEAN_FILES.suffix}"
        ):
            filesystem.move(spark, path, f"{archive_path}/{path.rpartition('/')[2]}")
    for name, path in staged_paths.items():
        filesystem.move(spark, path, f"{folder}/{name}")
    staging_dir.remove()


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`export_clean` as ``file_name``, ``line_no`` and ``line``.

    Quoted line breaks do not end a line. Part files are scanned twice, once to count their lines and once to number
    them, which avoids shuffling the lines.
    """
    paths = list_matching_files(spark, folder, CLEAN_FILES.glob())
    if not paths:
        return create_literal_df(spark, [], LINES)
    text_df = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
    parts_df = text_df.select(file_name(), part_sort_key().alias("part"), "value")
    lines = F.regexp_extract_all("value", F.lit(_RECORD))
    line_counts_df = materialize(
        parts_df.select("file_name", "part", F.size(lines).alias("lines"))
    )
    line_offset = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("part")
    ) - F.col("lines")
    joined_df = lookup_join(
        parts_df,
        line_counts_df.withColumn("before", line_offset),
        ["file_name", "part"],
        ["part"],
        sized_as=line_counts_df,
    )
    exploded_df = joined_df.select(
        "file_name", "before", F.posexplode(lines).alias("place", "line")
    )
    return exploded_df.selectExpr("file_name", "before + place + 1 AS line_no", "line")
