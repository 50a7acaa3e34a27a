"""Column expressions for splitting and joining the fields of a CSV line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either double-quoted, with inner quotes doubled, or has no leading quote and no comma.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def strip_line_end(line: Column) -> Column:
    """Strip the single trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_quoted(line: Column) -> Column:
    """Split a line into any number of unquoted fields; return null if a quoted field isn't closed properly."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.transform(fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def quote_if_needed(text: Column) -> Column:
    """Format text as a CSV field, quoting it only if it contains a comma, a double quote or a line break."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quoting = (
        text.contains(",")
        | text.contains('"')
        | text.contains("\n")
        | text.contains("\r")
    )
    return F.when(needs_quoting, quoted).otherwise(text)


def join_fields(*fields: Column) -> Column:
    """Join fields with commas, writing nulls as empty strings."""
    return F.concat_ws(
        ",", *[F.coalesce(field.cast("string"), F.lit("")) for field in fields]
    )
