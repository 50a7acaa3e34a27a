import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    edge_case_rows,
    random_text,
    replace_words,
    assert_subset_and_count,
)
from ticksentry.llm import qgrams, queries
from ticksentry.llm.corpus import read_table
from ticksentry.llm.decontamination import (
    contamination_report,
    decontaminate,
    find_leaks,
)
from ticksentry.llm.qgrams import MatchRule, QGramIndex

BENCHMARK_ITEMS = {item_id: random_text(("item", item_id), 45) for item_id in range(6)}


def create_benchmark_df(spark, items):
    return create_corpus_df(spark, list(items)).withColumnRenamed("doc_id", "item_id")


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, using the full DP matrix."""
    codes = np.array([ord(char) for char in text])
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for prefix_len, char in enumerate(pattern, 1):
        row = np.concatenate(
            [[prefix_len], np.minimum(row[:-1] + (codes != ord(char)), row[1:] + 1)]
        )
        row = np.minimum.accumulate(row - columns) + columns
    return row.min()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    delete_lengths, insertions = rng.choice(
        [([0], ["d"]), ([1], [""]), ([0, 1], ["", "a", "b"])]
    )
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(insertions)
            + text[pos + rng.choice(delete_lengths) :]
        )
    return text


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(30, 0.2, 4, 12), MatchRule(20, 0, 5, 10)]
)
def test_qgram_filter_and_banded_alignment_match_brute_force(rule, monkeypatch):
    monkeypatch.setattr(qgrams, "_HITS_PER_STEP", 200)
    rng = random.Random(rule.window)

    def random_letters(length: int) -> str:
        return "".join(rng.choices("abcd", k=length))

    items = [
        random_letters(length)
        for length in (
            rule.min_chars,
            rule.window - 3,
            rule.window,
            2 * rule.window + 7,
        )
    ]
    index = QGramIndex(pa.array(items), rule)
    max_edits = rule.edit_budget(rule.window)
    texts = [
        random_letters(rng.choice([0, 40]))
        + apply_random_edits(rng, rng.choice(items), rng.randint(0, max_edits + 3))
        + random_letters(i % 3)
        for i in range(80)
    ]
    starts = [
        [
            *range(0, len(item) - rule.window, 2 * max_edits + 1),
            max(0, len(item) - rule.window),
        ]
        for item in items
    ]
    windows = [
        item[start : start + rule.window]
        for item, item_starts in zip(items, starts)
        for start in item_starts
    ]
    distances = {
        (w, t): substring_edit_distance(window, text)
        for w, window in enumerate(windows)
        for t, text in enumerate(texts)
    }
    expected = {
        pair: edits
        for pair, edits in distances.items()
        if edits <= rule.edit_budget(len(windows[pair[0]]))
    }

    text_buffer = index.strip_of(pa.array(texts))
    actual = {}
    for window, end, edits in sorted(
        index.search(text_buffer.codes).T.tolist(), key=lambda match: -match[2]
    ):
        actual[window, np.searchsorted(text_buffer.starts, end) - 1] = edits
    assert actual == expected and len(expected) > 20


def test_qgram_filter_yields_no_candidates_for_unrelated_text():
    index = QGramIndex(pa.array(BENCHMARK_ITEMS.values()), MatchRule())
    assert (
        sum(
            len(window)
            for window, _ in index.candidates(
                index.strip_of(pa.array([random_text(0, 9000)])).codes
            )
        )
        == 0
    )


@pytest.mark.parametrize("block_chars", [10**6, 700])
def test_locates_exact_partial_reformatted_and_edited_passages(spark, block_chars):
    leaked_passages = {
        0: BENCHMARK_ITEMS[0],
        1: " ".join(BENCHMARK_ITEMS[1].split()[9:26]),
        2: BENCHMARK_ITEMS[2].upper().replace(" ", ",\n  "),
        3: replace_words(BENCHMARK_ITEMS[3], 6, 22, 38),
    }
    prefix = "😀  " + random_text("lead", 30) + ". "
    rows = [
        (id_, f"{prefix}{text} {random_text(id_, 30)}")
        for id_, text in leaked_passages.items()
    ]
    rows += [
        (4, prefix + BENCHMARK_ITEMS[4][:60]),
        (5, BENCHMARK_ITEMS[4][60:120]),
        (6, " ".join(sorted(BENCHMARK_ITEMS[5].split()))),
    ]
    docs = create_corpus_df(spark, rows, 1)
    items = create_benchmark_df(spark, BENCHMARK_ITEMS.items())
    assert assert_subset_and_count(
        decontaminate(docs, items, block_chars=block_chars), docs
    ) == to_multiset(rows[len(leaked_passages) :])
    leaks = find_leaks(docs, items, block_chars=block_chars).collect()
    assert {(leak.doc.doc_id, leak.item_id) for leak in leaks} == {
        (id_, id_) for id_ in leaked_passages
    }
    (exact_match,) = [leak for leak in leaks if leak.item_id == 0]
    assert (exact_match.edits, exact_match.item_share) == (0, 1)
    assert (exact_match.start, exact_match.end) == pytest.approx(
        (len(prefix), len(prefix) + len(BENCHMARK_ITEMS[0])), abs=8
    )


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    short_items = [(2, None), (3, ""), (4, "Word"), (5, "?")]
    items = create_benchmark_df(
        spark,
        [
            (0, BENCHMARK_ITEMS[0]),
            (0, BENCHMARK_ITEMS[0]),
            (None, BENCHMARK_ITEMS[1]),
            *short_items,
        ],
    )
    contaminated_rows = [
        (None, BENCHMARK_ITEMS[0]),
        (5, BENCHMARK_ITEMS[1]),
        (5, BENCHMARK_ITEMS[1]),
        (
            30,
            f"{random_text('long', 100_000)} {BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[1]}",
        ),
    ]
    docs = create_corpus_df(spark, edge_case_rows() + contaminated_rows)
    expected = [(id_, False, 0) for id_, _ in edge_case_rows()] + [
        (None, True, 1),
        (5, True, 1),
        (5, True, 1),
        (30, True, 2),
    ]
    assert to_multiset(
        contamination_report(docs, items).drop("passages")
    ) == to_multiset(expected)
    assert assert_subset_and_count(decontaminate(docs, items), docs) == to_multiset(
        edge_case_rows()
    )


def test_overlapping_matches_in_repetitive_text_merge_into_one_passage(spark):
    (leak,) = find_leaks(
        create_corpus_df(spark, [(1, "ha " * 2000)]),
        create_benchmark_df(spark, [(1, "ha " * 60)]),
    ).collect()
    assert (leak.start, leak.end) == (0, 6000)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        contamination_report(
            create_corpus_df(spark, []),
            create_benchmark_df(spark, BENCHMARK_ITEMS.items()),
        ).count()
        == 0
    )
    assert (
        decontaminate(
            create_corpus_df(spark, [(1, BENCHMARK_ITEMS[0])]),
            create_benchmark_df(spark, []),
        ).count()
        == 1
    )


def test_reports_exactly_the_sample_documents_containing_benchmark_items(
    spark, data_dir
):
    def load_normalized_texts(table: str) -> dict[int, str]:
        rows = read_table(spark, data_dir, table).collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in rows}

    items = load_normalized_texts("benchmark").values()
    expected_ids = {
        id_
        for id_, text in load_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    assert {
        row.doc_id
        for row in queries.benchmark_leaks(spark, data_dir)
        .filter("contaminated")
        .collect()
    } == expected_ids
    assert expected_ids
