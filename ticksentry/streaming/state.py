"""Hourly partitioned output tables for streaming jobs."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticksentry.functions.clock import hour_of_day
from ticksentry.schemas import INT, build_schema
from ticksentry.sinks.tables import StoredTable

Hour = tuple[date, int]


def get_distinct_dates(hours: Iterable[Hour]) -> set[date]:
    """Return the distinct dates in ``hours``."""
    return {day for day, _ in hours}


class HourlyTable:
    """A table partitioned by date and hour, so that a batch can overwrite single hours instead of a whole day.

    ``day`` names the date column, and ``moment`` names the timestamp column from which the hour is derived.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day: str = "session_date",
        moment: str = "bucket_start",
    ):
        self._table = StoredTable(
            spark, path, build_schema(schema, hour=INT), (day, "hour")
        )
        self._day = day
        self._moment = moment

    def with_hour(self, df: DataFrame) -> DataFrame:
        """Add the ``hour`` column. When it is stored with the data, :meth:`among` can use it for file skipping."""
        return df.withColumn("hour", hour_of_day(self._moment))

    def hours_of(self, df: DataFrame) -> set[Hour]:
        """Collect the distinct (date, hour) pairs in ``df``, at most 24 per date."""
        return {
            tuple(row)
            for row in self.with_hour(df).select(self._day, "hour").distinct().collect()
        }

    def among(self, hours: set[Hour]) -> Column:
        """Return a predicate that matches rows whose date and ``hour`` are in ``hours``."""
        epoch_hours = [(day - date(1970, 1, 1)).days * 24 + hour for day, hour in hours]
        hour_filter = F.col("hour").isin({hour for _, hour in hours})
        return hour_filter & (F.unix_date(self._day) * 24 + F.col("hour")).isin(
            epoch_hours
        )

    def read_hours(self, hours: set[Hour]) -> DataFrame:
        """Read the partitions for ``hours``."""
        return (
            self._table.read(get_distinct_dates(hours))
            .filter(self.among(hours))
            .drop("hour")
        )

    def restate(self, df: DataFrame, hours: set[Hour]) -> None:
        """Overwrite the partitions for ``hours`` with ``df``, clearing any for which it has no rows."""
        self._table.replace(self.with_hour(df), covering=hours)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the partitions for ``days``, or the whole table by default."""
        return self._table.read(days).drop("hour")
