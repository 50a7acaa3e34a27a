"""General-purpose DataFrame helpers."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

UPSERT_ACTIONS = ("inserted", "updated", "unchanged")


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small or empty DataFrame that is embedded in the query plan and needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def literal_array(values: Sequence[int | str], element_type: str) -> Column:
    """Build a constant array of numbers or comma-free strings, sent to the JVM as one literal regardless of length."""
    string_array = (
        F.split(F.lit(",".join(map(str, values))), ",") if values else F.array()
    )
    return string_array.cast(f"array<{element_type}>")


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that none of ``dfs`` uses, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data across all cores; based on size alone, Spark would use only a few."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(num_partitions, *keys)


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated once per row, however often later steps filter on them.

    Catalyst inlines a column's expression into every filter that it pushes down, which would repeat the
    parsing. It doesn't inline generator output, so the columns come from a single-row generator.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(values)))


def with_upsert_action(
    rows: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the ``action`` that upserting each row into ``target`` would perform. Value comparison is null-safe."""
    values = F.struct(*[name for name in rows.columns if name not in keys])
    action = (
        F.when(F.col("_old").isNull(), "inserted")
        .when(F.col("_old") == values, "unchanged")
        .otherwise("updated")
    )
    existing = target.select(*keys, values.alias("_old"))
    return rows.join(existing, list(keys), "left").select(
        *rows.columns, action.alias("action")
    )


def changed_fields(old_col: str, new_col: str, field_names: Sequence[str]) -> Column:
    """Return the comma-separated ``field_names`` that differ between two struct columns. Comparison is null-safe."""
    changed_names = [
        F.when(~F.col(old_col)[name].eqNullSafe(F.col(new_col)[name]), name)
        for name in field_names
    ]
    return F.concat_ws(",", *changed_names).alias("changed_fields")


def collect_session_dates(rows: DataFrame) -> list[date]:
    """Collect the distinct session dates in ascending order. One entry per day is small enough for the driver."""
    return sorted(
        row.session_date for row in rows.select("session_date").distinct().collect()
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
