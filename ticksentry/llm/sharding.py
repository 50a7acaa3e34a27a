"""Size-balanced sharding by histogram sort (Kalé and Krishnan, 1993), using only native Spark expressions.

Rows are range-partitioned by a sort key. Each pass computes the exact bytes, across all partitions, between candidate
boundaries called *probes*. If no probe is close enough to a target byte offset, the next pass refines that key range.
Passes read only a snapshot of the keys and sizes; the full rows are shuffled once, after all splitters are final.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ticksentry.operators.frames import literal_array, unique_column_name
from ticksentry.workspace import Snapshot

ROW_OVERHEAD_BYTES = 16
_MIN_INT64 = -(1 << 63)
_PROBES_PER_SPLITTER = 64
_PROBES_PER_PASS = 100_000
# Sorts after every hexadecimal key.
_MAX_KEY_SENTINEL = "~"


@dataclass(frozen=True)
class Splitter:
    """A partition boundary: the partition's lowest key and the number of rows with a lower key."""

    key: str
    rows_before: int


def document_size() -> Column:
    """Return the size of a row's text in UTF-8 bytes (0 for null), plus a fixed per-row overhead."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    )


def _sort_key(keys: Sequence[Column]) -> Column:
    """Encode integer columns as a single order-preserving hexadecimal string, with nulls first."""
    unsigned = [
        F.coalesce(key.cast("long").bitwiseXOR(F.lit(_MIN_INT64)), F.lit(0))
        for key in keys
    ]
    return F.concat(*[F.lpad(F.hex(key), 16, "0") for key in unsigned])


def _bin_index(key: Column, edges: Sequence[str]) -> Column:
    """Count the sorted ``edges`` that are less than or equal to ``key``, using binary search."""
    edge_array = literal_array(edges, "string")
    steps = literal_array(
        [1 << power for power in reversed(range(len(edges).bit_length()))], "int"
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(edge_array, acc + step - 1) <= key, acc + step
        ).otherwise(acc),
    )


def _compute_histogram(sizes: DataFrame, edges: Sequence[str]) -> list[Row]:
    """Return the non-empty bins between ``edges`` in order, each with its min and max key, bytes and row count."""
    aggregations = (
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.sum("size").alias("bytes"),
    )
    bins = sizes.select("*", _bin_index(F.col("key"), edges).alias("bin")).groupBy(
        "bin"
    )
    return sorted(bins.agg(*aggregations, F.count("*").alias("rows")).collect())


def _generate_probe_keys(low: str, high: str, count: int) -> set[str]:
    """Return up to ``count`` evenly spaced keys from ``low`` to ``high``, ending at ``high``."""
    start = int(low, 16)
    span = int(high, 16) - int(low, 16)
    return {
        f"{start + span * step // count:0{len(low)}X}" for step in range(1, count + 1)
    }


def _refine_splitters(
    sizes: DataFrame, bins: list[Row], num_partitions: int, tolerance: float
) -> list[Splitter]:
    """Return a splitter for every partition after the first. Each pass subdivides the bins that are still too coarse."""
    while bins:
        bytes_before = [0, *accumulate(row.bytes for row in bins)]
        rows_before = [0, *accumulate(row.rows for row in bins)]
        lower_bounds, mean_bytes = [
            *(row.low for row in bins),
            _MAX_KEY_SENTINEL,
        ], bytes_before[-1] / num_partitions
        splitters = []
        edges = set()
        coarse_bins = Counter()
        for target in (
            partition * mean_bytes for partition in range(1, num_partitions)
        ):
            bin_idx = min(bisect_right(bytes_before, target), len(bins)) - 1
            error, nearest = min(
                (abs(bytes_before[edge] - target), edge)
                for edge in (bin_idx, bin_idx + 1)
            )
            splitters.append(Splitter(lower_bounds[nearest], rows_before[nearest]))
            edges |= {lower_bounds[bin_idx], lower_bounds[bin_idx + 1]}
            if (
                error > tolerance * mean_bytes / 2
                and bins[bin_idx].low != bins[bin_idx].high
            ):
                coarse_bins[bin_idx] += 1
        if not coarse_bins:
            return splitters
        fan_out = max(
            2, min(_PROBES_PER_SPLITTER, _PROBES_PER_PASS // coarse_bins.total())
        )
        for bin_idx, num_targets in coarse_bins.items():
            edges |= _generate_probe_keys(
                lower_bounds[bin_idx], bins[bin_idx].high, num_targets * fan_out
            )
        bins = _compute_histogram(sizes, sorted(edges))
    return [Splitter(_MAX_KEY_SENTINEL, 0)] * (num_partitions - 1)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    keys: Sequence[Column] | None = None,
    size: Column | None = None,
    tolerance: float = 0.001,
    part_bytes: int = 2 << 30,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the row's gapless zero-based position in its shard by ``keys``.

    Args:
        keys: Integer columns to sort by. The default, a hash of id and text, shuffles the corpus deterministically.
        size: Row size in bytes. Defaults to :func:`document_size`. Null and negative sizes count as 0.
        tolerance: Maximum relative deviation of a shard's size from the mean.
        part_bytes: Larger shards are split into several partitions, each sorted and numbered by its own task.

    Rows with identical keys stay in the same shard, ordered by hash. If such a group, or one very long text, straddles
    a boundary, the boundary moves to its nearer end; only then can the tolerance be exceeded or a shard be left empty.
    Null keys sort first and empty input gives an empty result. Existing ``shard`` and ``slot`` columns are replaced,
    and all other columns are preserved.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    key = _sort_key([F.xxhash64("doc_id", "text")] if keys is None else keys)
    size = F.greatest(
        (document_size() if size is None else size).cast("long"), F.lit(0)
    )
    with Snapshot(docs.select(key.alias("key"), size.alias("size"))) as sizes:
        initial_bins = _compute_histogram(sizes, [])
        partitions_per_shard = max(
            1,
            math.ceil(sum(row.bytes for row in initial_bins) / num_shards / part_bytes),
        )
        splitters = _refine_splitters(
            sizes, initial_bins, num_shards * partitions_per_shard, tolerance
        )

    rows_before = [0, *(splitter.rows_before for splitter in splitters)]
    slot_offsets = [
        rows - rows_before[partition - partition % partitions_per_shard]
        for partition, rows in enumerate(rows_before)
    ]
    key_col, tiebreak_col, partition_col = (
        unique_column_name(prefix, docs) for prefix in ("key", "tie", "part")
    )
    keyed = docs.withColumns({key_col: key, tiebreak_col: F.xxhash64("doc_id", "text")})
    assigned = keyed.withColumn(
        partition_col,
        _bin_index(F.col(key_col), [splitter.key for splitter in splitters]),
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy(partition_col).orderBy(key_col, tiebreak_col)
        )
        - 1
    )
    shard_columns = {
        "shard": F.floor(F.col(partition_col) / partitions_per_shard).cast("int"),
        "slot": literal_array(slot_offsets, "long")[F.col(partition_col)] + row_index,
    }
    return (
        assigned.repartitionById(len(rows_before), partition_col)
        .withColumns(shard_columns)
        .drop(key_col, tiebreak_col, partition_col)
    )


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write :func:`assign_shards` output to a new directory, partitioned by shard and sorted by slot, and read it back."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(output_dir)
