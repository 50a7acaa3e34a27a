"""Quarantine table for input lines that failed validation."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksentry.operators.frames import cached
from ticksentry.schemas import LINES, QUARANTINE
from ticksentry.sinks.tables import StoredTable
from ticksentry.sources.feed_lines import select_valid_rows


def quarantine(checked: DataFrame, path: str) -> DataFrame:
    """Append lines with a rejection ``reason`` verbatim to the quarantine table at ``path`` and return the table.

    Lines that are already quarantined are skipped.
    """
    table = StoredTable(checked.sparkSession, path, QUARANTINE, partition_by=())
    invalid_df = checked.filter(F.col("reason").isNotNull())
    table.append(invalid_df.join(table.read(), LINES.names, "left_anti"))
    return table.read()


@contextmanager
def screened(checked: DataFrame, path: str) -> Iterator[DataFrame]:
    """Quarantine invalid lines at ``path`` and yield the valid rows, caching so that each line is parsed once."""
    is_invalid = F.col("reason").isNotNull()
    with cached(
        checked.withColumns(
            {name: F.when(is_invalid, F.col(name)) for name in ("file_name", "line")}
        )
    ) as parsed_df:
        quarantine(parsed_df, path)
        yield select_valid_rows(parsed_df)
