"""Readers for the instrument, baseline and holiday lists, stored as CSV with a header or as Parquet.

CSV columns are matched by name, in any order. An unparseable value fails the load, so that an
instrument is never silently dropped from monitoring.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ticksentry import filesystem, schemas
from ticksentry.functions.fields import parse_token


def _cast_field(field: StructField, header: str) -> Column:
    raw_value = F.col(header)
    parsed_value = (
        parse_token(raw_value)
        if field.dataType == schemas.LONG
        else raw_value.try_cast(field.dataType)
    )
    parse_error = F.raise_error(F.concat(F.lit(f"unreadable {header}: "), raw_value))
    return (
        F.when(parsed_value.isNull() & raw_value.isNotNull(), parse_error)
        .otherwise(parsed_value)
        .alias(field.name)
    )


def _contains_parquet(spark: SparkSession, path: str) -> bool:
    if filesystem.is_file(spark, path):
        return path.endswith(".parquet")
    return any(
        filesystem.glob_paths(spark, path, pattern)
        for pattern in ("*.parquet", "*/*.parquet")
    )


def _read_list(
    spark: SparkSession, path: str, schema: StructType, headers: Mapping[str, str]
) -> DataFrame:
    if _contains_parquet(spark, path):
        return spark.read.schema(schema).parquet(path).select(schema.names)
    raw_df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    return raw_df.select([_cast_field(field, headers[field.name]) for field in schema])


def read_instruments(spark: SparkSession, path: str) -> DataFrame:
    """Read the instrument list as ``token`` and ``symbol``."""
    return _read_list(spark, path, schemas.INSTRUMENTS, schemas.INSTRUMENT_HEADERS)


def read_baselines(spark: SparkSession, path: str) -> DataFrame:
    """Read the baseline list as ``symbol``, ``daily_qty`` and ``daily_trades``."""
    return _read_list(spark, path, schemas.BASELINES, schemas.BASELINE_HEADERS)


def read_holidays(spark: SparkSession, path: str) -> DataFrame:
    """Read the holiday list as an unparsed ``holiday`` column."""
    return _read_list(spark, path, schemas.HOLIDAYS, schemas.HOLIDAY_HEADERS)
