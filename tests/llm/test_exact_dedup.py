import hashlib
import re
from collections import defaultdict

import duckdb
import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import to_multiset, create_corpus_df, edge_case_rows, random_text
from ticksentry.llm import golomb, queries
from ticksentry.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    find_exact_duplicates,
    find_duplicate_candidates,
)


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for id_, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(id_)
    return [
        (id_, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, id_ in enumerate(ids)
    ]


@given(st.sets(st.integers(0, 2**62 - 1) | st.integers(0, 40), min_size=1))
def test_golomb_encoding_round_trips(values):
    assert golomb.decode(golomb.encode(np.array(sorted(values)))).tolist() == sorted(
        values
    )


def test_golomb_encoded_size_is_near_entropy_for_uniform_values():
    values = np.unique(np.random.default_rng(0).integers(0, 2**30, 2**14))
    assert 8 * len(golomb.encode(values)) / len(values) < 30 - 14 + 1.7


def test_handles_edge_case_rows_and_large_duplicate_group(spark, either_scale):
    whitespace_variants = [
        (20, "a b"),
        (21, "a \t\n b"),
        (22, " a b"),
        (23, "a b "),
        (24, "a\xa0b"),
        (25, "A b"),
        (26, "\x0b"),
    ]
    rows = (
        edge_case_rows()
        + whitespace_variants
        + [(500 - i, "copy" if i % 2 else str(i)) for i in range(200)]
    )
    assert to_multiset(
        find_exact_duplicates(create_corpus_df(spark, rows))
    ) == to_multiset(brute_force_dedup(rows))


def test_fingerprint_collisions_are_resolved_by_content(spark):
    rows = [(i, random_text(i % 250, 5)) for i in range(300)]
    assert to_multiset(
        find_exact_duplicates(create_corpus_df(spark, rows), false_alarms=4)
    ) == to_multiset(brute_force_dedup(rows))


def test_duplicate_candidates_have_few_false_positives(spark):
    candidates_df = find_duplicate_candidates(
        create_corpus_df(spark, [(i, random_text(i % 990, 5)) for i in range(1000)])
    )
    assert 20 <= candidates_df.filter("suspect IS NOT NULL").count() <= 26


def test_no_false_negatives_when_partitioning_changes_between_scans(
    spark, tmp_path, configure
):
    create_corpus_df(
        spark, [(i, random_text(i % 150, 5)) for i in range(200)]
    ).write.parquet(str(tmp_path / "docs"))
    candidates_df = find_duplicate_candidates(
        spark.read.parquet(str(tmp_path / "docs"))
    )
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    assert {
        row.doc_id for row in candidates_df.filter("suspect IS NULL").collect()
    } <= set(range(50, 150))


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_corpus_df(spark, [])).count() == 0


def test_sample_documents_match_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(EXACT_DUPLICATES_SQL).fetchall()
    assert to_multiset(queries.exact_duplicate_groups(spark, data_dir)) == to_multiset(
        expected
    )
