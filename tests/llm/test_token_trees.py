import json
import random

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.llm.corpora import to_multiset, create_corpus_df, edge_case_rows, random_text
from tests.llm.test_token_files import FRAGMENTS, encode_whole
from ticksentry.llm.token_trees import EDITS_SCHEMA, apply_edits, build_token_trees


def edits_by_id(edits: dict[int, list[tuple]]) -> Column:
    edit_records = {
        id_: [dict(zip(("start", "length", "replacement"), edit)) for edit in doc_edits]
        for id_, doc_edits in edits.items()
    }
    return F.from_json(F.lit(json.dumps(edit_records)), f"map<string, {EDITS_SCHEMA}>")[
        F.col("doc_id").cast("string")
    ]


def assert_valid_token_tree(row) -> None:
    for tree, total in (
        (np.array(row.char_tree), len(row.text)),
        (np.array(row.token_tree), len(encode_whole(row.text))),
    ):
        assert (
            tree[1] == total
            and (tree[1 : len(tree) // 2] == tree[2::2] + tree[3::2]).all()
        )
    assert row.n_tokens == row.token_tree[1]


def test_counts_tokens_and_applies_edits_to_edge_case_rows(spark):
    trees_df = build_token_trees(create_corpus_df(spark, edge_case_rows()))
    edited_rows = apply_edits(
        trees_df,
        F.expr("array(named_struct('start', 2, 'length', 3, 'replacement', ' é'))"),
    ).collect()
    expected = [
        (id_, len(encode_whole(text)), f"{(text or '')[:2]} é{(text or '')[5:]}")
        for id_, text in edge_case_rows()
    ]
    assert to_multiset(
        (row.doc_id, row.n_tokens_before, row.text) for row in edited_rows
    ) == to_multiset(expected)
    for row in edited_rows:
        assert_valid_token_tree(row)


def test_token_counts_stay_exact_after_multiple_rounds_of_random_edits(spark):
    rng = random.Random(5)

    def generate_text(max_fragments: int) -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = {id_: generate_text(rng.choice([3, 900])) for id_ in range(150)}
    trees_df = build_token_trees(create_corpus_df(spark, list(texts.items())))
    for _ in range(3):
        edits = {}
        for id_, text in texts.items():
            boundaries = sorted(
                rng.sample(range(len(text) + 20), 2 * rng.randint(0, 8))
            )
            lengths = [
                min(stop - start, rng.choice([0, 1, 999]))
                for start, stop in zip(boundaries[::2], boundaries[1::2])
            ]
            edits[id_] = [
                (start, length, generate_text(rng.choice([0, 2, 600])))
                for start, length in zip(boundaries[::2], lengths)
            ]
            for start, length, replacement in reversed(edits[id_]):
                start, stop = min(start, len(text)), min(start + length, len(text))
                texts[id_] = texts[id_][:start] + replacement + texts[id_][stop:]
        trees_df = apply_edits(trees_df, edits_by_id(edits))
    for row in trees_df.collect():
        assert row.text == texts[row.doc_id]
        assert_valid_token_tree(row)


def test_reencodes_only_text_near_an_edit(spark):
    trees_df = build_token_trees(
        create_corpus_df(spark, [(1, random_text(1, 20_000)), (2, random_text(2, 500))])
    )
    edited_row, unchanged_row = (
        apply_edits(trees_df, edits_by_id({1: [(50_000, 4, "new words")]}))
        .orderBy("doc_id")
        .collect()
    )
    assert 0 < edited_row.reencoded_chars < 300 and unchanged_row.reencoded_chars == 0
    assert_valid_token_tree(edited_row)


def test_handles_overlapping_incomplete_and_out_of_range_edits(spark):
    edits = {
        1: [(4, 4, "Y"), (2, 4, "X")],
        2: [(None, 3, "lost"), (1, None, "+"), (3, 2, None), (8, -5, "-")],
        3: [(-3, 5, "<"), (99, 5, ">")],
        4: [(0, 10, "")],
    }
    trees_df = build_token_trees(
        create_corpus_df(spark, [(id_, "0123456789") for id_ in edits])
    )
    edited_df = apply_edits(trees_df, edits_by_id(edits)).select("doc_id", "text")
    assert dict(edited_df.collect()) == {
        1: "01XY89",
        2: "0+12567-89",
        3: "<23456789>",
        4: "",
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_edits(
            build_token_trees(create_corpus_df(spark, [])), edits_by_id({})
        ).count()
        == 0
    )
