"""Shared helpers for reading a corpus, building document keys and filtering rows by key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksentry.operators.frames import unique_column_name
from ticksentry.operators.joins import lookup_join

DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
# Each row represents a whole text or passage, so joins start salting duplicate groups at a low row count.
LANE_ROWS = 200


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as the replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def doc_key() -> Column:
    """Return the ``doc`` column, a join key that distinguishes documents even if their ids are null or duplicated."""
    return F.struct(doc_id(), F.xxhash64("text").alias("text_hash")).alias("doc")


def filter_by_doc_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Return the unmodified rows of ``docs`` whose key is (``left_semi``) or isn't (``left_anti``) in ``doc_keys``."""
    key_col = unique_column_name("doc", docs)
    keys = doc_keys.select(F.col("doc").alias(key_col))
    # Only duplicate rows share a key and only their location distinguishes them, so salt by partition id.
    return lookup_join(
        docs.withColumn(key_col, doc_key()),
        keys,
        [key_col],
        [F.spark_partition_id()],
        how,
    ).drop(key_col)
