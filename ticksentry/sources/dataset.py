"""A directory of Parquet tables, where each ``<name>.parquet`` is a single file or a directory of files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticksentry import schemas
from ticksentry.functions.arithmetic import finite_or_null


@dataclass(frozen=True)
class Dataset:
    """The input tables, read with explicit schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    @property
    def raw_ticks(self) -> DataFrame:
        """Raw feed logs. Rows with the same session, feed and row number are duplicates."""
        return self._read("raw_ticks", schemas.RAW_TICKS)

    @property
    def feed_marks(self) -> DataFrame:
        """The copy job's progress log."""
        return self._read("feed_marks", schemas.FEED_MARKS)

    @property
    def raw_lines(self) -> DataFrame:
        """Landed raw feed files, one row per line."""
        return self._read("raw_lines", schemas.LINES)

    @property
    def clean_lines(self) -> DataFrame:
        """Landed clean feed files, one row per line."""
        return self._read("clean_lines", schemas.LINES)

    @property
    def master_lines(self) -> DataFrame:
        """Dated update files for the instruments and baselines, one row per line."""
        return self._read("master_lines", schemas.LINES)

    @property
    def instruments(self) -> DataFrame:
        """Token-to-symbol mapping for all listed instruments."""
        return self._read("instruments", schemas.INSTRUMENTS)

    @property
    def baselines(self) -> DataFrame:
        """Baseline daily volume and trade count per symbol. Non-finite values are replaced with null."""
        baselines_df = self._read("baselines", schemas.BASELINES)
        return baselines_df.withColumns(
            {name: finite_or_null(name) for name in ("daily_qty", "daily_trades")}
        )

    @property
    def holidays(self) -> DataFrame:
        """The manually maintained list of exchange holidays."""
        return self._read("holidays", schemas.HOLIDAYS)
