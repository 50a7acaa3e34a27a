"""Parsing and validation of dated update files, whose columns are matched by header name."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticksentry import schemas
from ticksentry.functions.csv_text import split_quoted, strip_line_end
from ticksentry.functions.fields import parse_figure, parse_text, parse_token
from ticksentry.functions.file_names import (
    BASELINE_FILES,
    INSTRUMENT_FILES,
    FileNamePattern,
)
from ticksentry.operators.frames import with_columns_no_pushdown
from ticksentry.operators.joins import lookup_join

_PARSERS = {
    schemas.STRING: parse_text,
    schemas.LONG: parse_token,
    schemas.DOUBLE: parse_figure,
}

# Sort order for updates to the same key; the last one takes precedence.
UPDATE_ORDER = ("updated_on", "file_no", "line_no")


@dataclass(frozen=True)
class ListFormat:
    """An update file format: its file name pattern, and the schema and CSV headers of the list it updates."""

    naming: FileNamePattern
    fields: StructType
    headers: Mapping[str, str]

    @property
    def key(self) -> str:
        """The list's primary key column."""
        return self.fields.names[0]

    @property
    def values(self) -> list[str]:
        """The non-key columns that an update overwrites."""
        return self.fields.names[1:]


INSTRUMENT_UPDATES = ListFormat(
    INSTRUMENT_FILES, schemas.INSTRUMENTS, schemas.INSTRUMENT_HEADERS
)
BASELINE_UPDATES = ListFormat(
    BASELINE_FILES, schemas.BASELINES, schemas.BASELINE_HEADERS
)


def _split_csv_line() -> Column:
    return split_quoted(strip_line_end(F.col("line")))


def _column_positions(lines: DataFrame, list_format: ListFormat) -> DataFrame:
    """Return the header ``width`` and column ``positions`` of each file that has every required column exactly once."""

    def find_position(header: str) -> Column:
        occurs_once = F.size("cells") - F.size(F.array_remove("cells", header)) == 1
        return F.when(occurs_once, F.array_position("cells", header) - 1).cast("int")

    headers_df = with_columns_no_pushdown(
        lines.filter(F.col("line_no") == 1), cells=_split_csv_line()
    )
    positions = F.array(
        *[find_position(list_format.headers[name]) for name in list_format.fields.names]
    )
    positions_df = headers_df.select(
        "file_name", F.size("cells").alias("width"), positions.alias("positions")
    )
    return positions_df.filter(
        F.forall("positions", lambda position: position.isNotNull())
    )


def validate_updates(lines: DataFrame, list_format: ListFormat) -> DataFrame:
    """Parse one list's update files into typed columns and set a rejection ``reason`` on invalid lines.

    The reason is the first that applies of ``stray_file``, ``bad_header``, ``blank``, ``bad_quoting``, ``field_count``
    and ``bad_value``; for the last, ``bad_field`` names the column. The first two reject the entire file,
    including its header. Only fields of type double may be empty.
    """
    file_name = F.col("file_name")
    cells = F.col("cells")
    list_lines = lines.filter(file_name.startswith(list_format.naming.prefix))
    joined_df = lookup_join(
        list_lines,
        _column_positions(list_lines, list_format),
        ["file_name"],
        salt_by=["line_no"],
        how="left",
    )
    split_df = with_columns_no_pushdown(
        joined_df,
        cells=_split_csv_line(),
        updated_on=list_format.naming.day(file_name),
        file_no=list_format.naming.number(file_name),
    )

    typed_columns, field_errors = {}, []
    for index, field in enumerate(list_format.fields):
        raw_value = F.get(cells, F.get("positions", index))
        typed_columns[field.name] = _PARSERS[field.dataType](raw_value)
        null_allowed = (
            (raw_value == "") if field.dataType == schemas.DOUBLE else F.lit(False)
        )
        field_errors.append(
            F.when(F.col(field.name).isNull() & ~null_allowed, field.name)
        )

    file_error = F.when(F.col("updated_on").isNull(), "stray_file").when(
        F.col("width").isNull(), "bad_header"
    )
    reason = (
        file_error.when(F.col("line").isin("", "\r"), "blank")
        .when(cells.isNull(), "bad_quoting")
        .when(F.size(cells) != F.col("width"), "field_count")
        .when(F.coalesce(*field_errors).isNotNull(), "bad_value")
    )
    parsed_df = with_columns_no_pushdown(
        split_df.filter((F.col("line_no") > 1) | file_error.isNotNull()),
        **typed_columns
    )
    return (
        with_columns_no_pushdown(parsed_df, reason=reason)
        .withColumn(
            "bad_field",
            F.when(F.col("reason") == "bad_value", F.coalesce(*field_errors)),
        )
        .drop("cells", "width", "positions")
    )


def get_unrecognized_updates(lines: DataFrame) -> DataFrame:
    """Return the lines of files that match neither list's prefix, with ``reason`` set to ``stray_file``."""
    file_name = F.col("file_name")
    unrecognized_df = lines.filter(
        ~file_name.startswith(INSTRUMENT_FILES.prefix)
        & ~file_name.startswith(BASELINE_FILES.prefix)
    )
    return unrecognized_df.withColumns(
        {"reason": F.lit("stray_file"), "bad_field": F.lit(None).cast("string")}
    )
