import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    edge_case_rows,
    random_text,
    replace_words,
    assert_subset_and_count,
)
from ticksentry.llm import queries
from ticksentry.llm.corpus import read_table
from ticksentry.llm.gray_index import find_hamming_edges, with_gray_rank
from ticksentry.llm.simhash import drop_near_duplicates, find_simhash_components
from ticksentry.operators.components import compute_star_edges


def reference_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints: list[int], max_distance: int) -> list[int]:
    """Return the lowest index in each fingerprint's connected component, using an all-pairs comparison."""
    values = np.array(fingerprints, np.uint64)
    labels = np.arange(len(fingerprints))
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def sort_by_id(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))


def test_gray_rank_inverts_gray_code(spark):
    ranks = [0, 1, 2, 77, 2**40 + 5, 2**63, 2**64 - 1]
    codes_df = spark.createDataFrame(
        pa.table({"fingerprint": [signed(rank ^ rank >> 1) for rank in ranks]})
    )
    assert [row["rank"] + 2**63 for row in with_gray_rank(codes_df).collect()] == ranks


@pytest.mark.parametrize("distance, page_size", [(4, 1 << 15), (4, 3), (7, 5), (0, 8)])
def test_hamming_edge_components_match_brute_force(spark, distance, page_size):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(60)] + [
        rng.getrandbits(24) << 40 for _ in range(200)
    ]
    for _ in range(250):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            )
        )
    fingerprints = sorted(set(fingerprints), key=signed)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": list(map(signed, fingerprints))})
    )
    edges = find_hamming_edges(fingerprints_df, distance, page_size).toArrow()
    roots = dict(zip(*compute_star_edges(edges["a"].to_numpy(), edges["b"].to_numpy())))
    expected_roots = [
        fingerprints[root_index]
        for root_index in brute_force_components(fingerprints, distance)
    ]
    assert roots == {
        signed(value): signed(root)
        for value, root in zip(fingerprints, expected_roots)
        if root != value
    }


def test_dense_cluster_edge_count_is_bounded(spark):
    cluster_df = spark.range(2048).toDF("fingerprint")
    assert find_hamming_edges(cluster_df, 4).count() <= 10 * 2048


def test_deduplicates_edge_case_rows_and_near_duplicates(spark, either_scale):
    near_duplicates = [
        (100 + i, replace_words(random_text("base", 900), i, 500 + i))
        for i in range(40)
    ]
    rows = sort_by_id(
        edge_case_rows()
        + near_duplicates
        + [(200, "One  TWO\tthree"), (201, "one two three"), (202, "É"), (203, "é")]
    )
    fingerprints = [reference_simhash(text) for _, text in rows]
    root_indices = brute_force_components(fingerprints, 4)
    docs_df = create_corpus_df(spark, rows[::-1])
    expected = [
        (row[0], signed(value), rows[root_index][0])
        for row, value, root_index in zip(rows, fingerprints, root_indices)
    ]
    assert to_multiset(find_simhash_components(docs_df)) == to_multiset(expected)
    assert assert_subset_and_count(
        drop_near_duplicates(docs_df), docs_df
    ) == to_multiset(rows[root_index] for root_index in set(root_indices))
    assert len(set(root_indices)) < len(rows) - 30


def test_empty_input_returns_no_rows(spark):
    assert find_simhash_components(create_corpus_df(spark, [])).count() == 0


def test_sample_near_duplicate_groups_match_brute_force(spark, data_dir):
    rows = sort_by_id(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    fingerprints = [reference_simhash(text) for _, text in rows]
    expected = [
        (row[0], f"{value:016x}", rows[root_index][0])
        for row, value, root_index in zip(
            rows, fingerprints, brute_force_components(fingerprints, 4)
        )
    ]
    assert to_multiset(queries.near_duplicate_groups(spark, data_dir)) == to_multiset(
        expected
    )
