"""Maintain the instrument and baseline reference tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksentry.operators.frames import union_by_name
from ticksentry.operators.lists import apply_updates
from ticksentry.operators.signals import require_unique
from ticksentry.schemas import BASELINE_HEADERS, DATE, LONG, build_schema
from ticksentry.sinks.quarantine import screened
from ticksentry.sinks.tables import StoredTable, export_csv
from ticksentry.sources.list_updates import (
    UPDATE_ORDER,
    ListFormat,
    validate_updates,
    get_unrecognized_updates,
)
from ticksentry.workspace import materialize

_PLAIN_DECIMAL_FORMAT = "0." + "#" * 20


class StoredList:
    """An instrument or baseline table at ``path`` that tracks the date, file and line of each row's last update."""

    def __init__(self, spark: SparkSession, path: str, list_format: ListFormat):
        self.form = list_format
        schema = build_schema(
            list_format.fields, updated_on=DATE, file_no=LONG, line_no=LONG
        )
        self.table = StoredTable(spark, path, schema, partition_by=())

    def start_from(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.table.replace(df.withColumns(dict.fromkeys(UPDATE_ORDER, F.lit(None))))

    def upsert(self, lines: DataFrame, quarantine_path: str) -> DataFrame:
        """Upsert valid lines from update files and quarantine the rest, including entire rejected files.

        Replayed or late-arriving files never revert newer updates. The table is overwritten only if its keys
        are unique. Returns the updated table with this run's ``existed`` and ``changed`` flags.
        """
        self.table.recover()
        with screened(
            union_by_name(
                validate_updates(lines, self.form), get_unrecognized_updates(lines)
            ),
            quarantine_path,
        ) as updates_df:
            merged_df = materialize(
                apply_updates(self.table.read(), updates_df, self.form)
            )
        self.table.rewrite(
            merged_df, verify=lambda df: require_unique(**{self.form.key: df})
        )
        return merged_df


def export_baselines(baselines: DataFrame, path: str) -> None:
    """Write baselines as the CSV that the monitor reads, formatting numbers as plain decimals."""
    formatted_columns = {
        name: F.call_function(
            "format_number", F.col(name), F.lit(_PLAIN_DECIMAL_FORMAT)
        )
        for name in ("daily_qty", "daily_trades")
    }
    export_df = (
        baselines.withColumns(formatted_columns)
        .select(*BASELINE_HEADERS)
        .withColumnsRenamed(BASELINE_HEADERS)
    )
    export_csv(export_df, path, header=True, partition_by=())
