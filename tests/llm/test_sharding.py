import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    edge_case_rows,
    assert_subset_and_count,
)
from ticksentry.llm import queries
from ticksentry.llm.corpus import read_table
from ticksentry.llm.sharding import assign_shards


def assert_contiguous_slots(rows) -> None:
    counts = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, n) for shard in counts for n in range(counts[shard])
    }


def shard_bytes(rows, num_shards: int) -> list[int]:
    return [
        sum(row.size for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]


@pytest.mark.parametrize("part_bytes", [10**9, 20_000])
def test_skewed_keys_produce_sorted_balanced_shards_with_one_shuffle(spark, part_bytes):
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id * id * id * id ELSE -id END AS lead"
    )
    content_exprs = "repeat('é', id % 17) AS text", "16 + id % 17 * 2 AS size"
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", *content_exprs, key_expr)
    sharded_df = assign_shards(
        docs_df,
        7,
        [F.col("lead"), F.col("doc_id")],
        tolerance=0.005,
        part_bytes=part_bytes,
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert [(row.lead, row.doc_id) for row in rows] == sorted(
        (row.lead, row.doc_id) for row in docs_df.collect()
    )
    assert shard_bytes(rows, 7) == pytest.approx(
        [sum(row.size for row in rows) / 7] * 7, rel=0.005
    )
    assert_contiguous_slots(rows)


@pytest.mark.parametrize("shards", [1, 40])
def test_edge_case_shard_assignment_is_independent_of_partitioning(spark, shards):
    docs_df = create_corpus_df(spark, edge_case_rows())
    stale_df = docs_df.withColumns({"shard": F.lit("stale"), "SLOT": F.lit(-1)})
    sharded_df, resharded_df = (
        assign_shards(df, shards, [F.col("doc_id")])
        for df in (docs_df, stale_df.repartition(5))
    )
    assert assert_subset_and_count(
        sharded_df.drop("shard", "slot"), docs_df
    ) == to_multiset(edge_case_rows())
    assert to_multiset(sharded_df) == to_multiset(resharded_df)
    assert_contiguous_slots(sharded_df.collect())
    assert all(0 <= row.shard < shards for row in sharded_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_corpus_df(spark, []), 4).count() == 0


def test_sample_shards_are_balanced_within_one_document(spark, data_dir):
    rows = queries.balanced_shards(spark, data_dir).collect()
    texts = [
        (row.doc_id, row.text.encode())
        for row in read_table(spark, data_dir, "documents").collect()
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (id_, len(text) + 16, zlib.crc32(text)) for id_, text in texts
    )
    sizes = [row.size for row in rows]
    assert shard_bytes(rows, 40) == pytest.approx(
        [sum(sizes) / 40] * 40, abs=max(sizes)
    )
    assert_contiguous_slots(rows)
