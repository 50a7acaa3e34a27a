"""Parsing and validation of landed feed files, which have no header and no quoting."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticksentry import schemas
from ticksentry.functions.csv_text import strip_line_end
from ticksentry.functions.fields import parse_event_time, parse_integer, parse_text
from ticksentry.functions.file_names import CLEAN_FILES, RAW_FILES, FileNamePattern
from ticksentry.operators.frames import with_columns_no_pushdown

_PARSERS = {
    schemas.STRING: parse_text,
    schemas.LONG: parse_integer,
    schemas.TIMESTAMP: parse_event_time,
}


@dataclass(frozen=True)
class FeedFormat:
    """A feed file format: its file name pattern, schema and required fields."""

    naming: FileNamePattern
    fields: StructType
    required: tuple[str, ...] = ()


RAW_FORMAT = FeedFormat(RAW_FILES, schemas.RAW_FIELDS, required=("row_no",))
CLEAN_FORMAT = FeedFormat(CLEAN_FILES, schemas.CLEAN_FIELDS)


def filter_lines_by_day(
    lines: DataFrame, form: FeedFormat, day: date | None
) -> DataFrame:
    """Filter to the files named for ``day`` using a pushdown predicate. Return all lines if ``day`` is None."""
    return (
        lines.filter(F.col("file_name").startswith(form.naming.day_prefix(day)))
        if day
        else lines
    )


def feed_key_columns(form: FeedFormat) -> dict[str, Column]:
    """Extract ``session_date`` and ``feed_id`` from ``file_name``. Unrecognized files get a null session date."""
    file_name = F.col("file_name")
    return {
        "session_date": form.naming.day(file_name),
        "feed_id": form.naming.number(file_name),
    }


def check_lines(lines: DataFrame, form: FeedFormat) -> DataFrame:
    """Parse each line into its session, feed and typed fields, and set a rejection ``reason`` on invalid lines.

    The reason is the first that applies of ``stray_file``, ``blank``, ``field_count``, ``no_<required field>`` and
    ``bad_integer`` or ``bad_time``. For the last two, ``bad_field`` names the first field that failed to parse.
    """
    cells = F.col("cells")
    raw_values = {
        name: F.get(cells, position) for position, name in enumerate(form.fields.names)
    }
    typed_columns = {
        field.name: _PARSERS[field.dataType](raw_values[field.name])
        for field in form.fields
    }

    structure_error = (
        F.when(F.col("session_date").isNull(), "stray_file")
        .when(F.col("line").isin("", "\r"), "blank")
        .when(F.size(cells) != len(form.fields), "field_count")
    )
    for name in form.required:
        structure_error = structure_error.when(raw_values[name] == "", f"no_{name}")
    non_string_fields = [
        field.name for field in form.fields if field.dataType != schemas.STRING
    ]
    bad_field = F.coalesce(
        *[
            F.when(F.col(name).isNull() & (raw_values[name] != ""), name)
            for name in non_string_fields
        ]
    )
    field_error = F.when(bad_field == "event_time", "bad_time").when(
        bad_field.isNotNull(), "bad_integer"
    )

    split_df = with_columns_no_pushdown(
        lines,
        cells=F.split(strip_line_end(F.col("line")), ","),
        **feed_key_columns(form),
    )
    return with_columns_no_pushdown(
        with_columns_no_pushdown(split_df, **typed_columns),
        reason=F.coalesce(structure_error, field_error),
        bad_field=F.when(structure_error.isNull(), bad_field),
    ).drop("cells")


def select_valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the parsed columns of the lines that passed validation."""
    return checked_df.filter(F.col("reason").isNull()).drop(
        "file_name", "line", "reason", "bad_field"
    )


def deduplicate_raw_ticks(valid_raw_df: DataFrame) -> DataFrame:
    """Deduplicate raw ticks by file and row number, keeping the last line because it corrects earlier ones."""
    value_columns = [name for name in schemas.RAW_FIELDS.names if name != "row_no"]
    latest_df = valid_raw_df.groupBy(*schemas.ROW_KEY).agg(
        F.max_by(F.struct(*value_columns), "line_no").alias("latest")
    )
    return latest_df.select(*schemas.ROW_KEY, "latest.*")


def build_file_catalog(lines: DataFrame, form: FeedFormat) -> DataFrame:
    """Return each file's session, feed, and total and valid line counts. Unrecognized files get only the total."""
    file_stats_df = (
        check_lines(lines, form)
        .groupBy("file_name", *schemas.FEED_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("reason").isNull()).alias("sound_lines"),
        )
    )
    is_feed_file = F.col("session_date").isNotNull()
    return file_stats_df.select(
        "file_name",
        is_feed_file.alias("is_feed_file"),
        "session_date",
        F.when(is_feed_file, F.col("feed_id")).alias("feed_id"),
        "line_count",
        F.when(is_feed_file, F.col("sound_lines")).alias("sound_lines"),
    )
