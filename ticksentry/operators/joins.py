"""Skew-resistant joins for data in which one key holds a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksentry.operators.frames import literal_array, unique_column_name

# Maximum row count to broadcast. At a few numeric columns per row, this is some tens of megabytes.
BROADCAST_ROWS = 1_000_000
LANE_ROWS = 100_000
_MIN_KEY_BUCKETS = 1024


def fits_broadcast(narrow_df: DataFrame) -> bool:
    """Count the rows of a narrow table and return whether it is small enough to broadcast."""
    return narrow_df.count() <= BROADCAST_ROWS


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    sized_as: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a narrow lookup table that is usually small, such as one with a row per feed.

    The lookup table is counted first. If it fits, it is broadcast to avoid shuffling ``df``; otherwise this falls back
    to :func:`salted_join`. For a table of arrays, ``sized_as`` has one row per element and is counted instead.
    """
    if fits_broadcast(lookup if sized_as is None else sized_as):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, salt_by, how)


def _compute_salt_counts(
    df: DataFrame, keys: Sequence[str], lane_rows: int
) -> tuple[Column, list[int]]:
    """Return the hash bucket expression and each bucket's salt count: 1, unless it exceeds ``lane_rows`` and twice the mean."""
    num_buckets = max(
        _MIN_KEY_BUCKETS,
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    rows_per_salt = max(lane_rows, 2 * sum(bucket_sizes.values()) / num_buckets)
    return bucket, [
        math.ceil(bucket_sizes.get(bucket_id, 1) / rows_per_salt)
        for bucket_id in range(num_buckets)
    ]


def in_hot_bucket(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows whose key's hash bucket is too large for one task, or None if no bucket is."""
    bucket, salt_counts = _compute_salt_counts(df, keys, LANE_ROWS)
    hot_buckets = [
        bucket_id for bucket_id, num_salts in enumerate(salt_counts) if num_salts > 1
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    lane_rows: int | None = None,
    keyed_as: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``left``.

    Keys are first counted in a fixed number of hash buckets, a few per shuffle partition, so neither that count nor
    the list of salt counts grows with the data. ``keyed_as`` is a cheaper table with the same keys to count
    instead. A row's salt is a hash of ``salt_by``, so it is deterministic across task retries, and the matching rows of
    ``right`` are replicated for every salt value. Without a hot key, this is a plain join.
    """
    keys = list(keys)
    bucket, salt_counts = _compute_salt_counts(
        left if keyed_as is None else keyed_as, keys, lane_rows or LANE_ROWS
    )
    if max(salt_counts) == 1:
        return left.join(right, keys, how)

    salt_col = unique_column_name("lane", left, right)
    num_salts = literal_array(salt_counts, "long")[bucket]
    salted = left.withColumn(salt_col, F.pmod(F.xxhash64(*salt_by), num_salts))
    replicated = right.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)
