import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    edge_case_rows,
    random_text,
    assert_subset_and_count,
)
from ticksentry.llm import queries
from ticksentry.llm.arrays import lengths_to_offsets
from ticksentry.llm.corpus import read_table
from ticksentry.llm.segments import ChanceSegments, find_maximal_segments
from ticksentry.llm.toxicity import (
    DEFAULT_THRESHOLD,
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

# Made-up words that stand in for real insults.
TOXIC_WORDS = ["zorglub", "vexwit", "quazzle"]
VOCABULARY = random_text("vocabulary", 400).split()


def generate_comment(
    seed: object, num_clean_words: int, num_toxic_words: int = 0
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        rng.sample(
            rng.choices(VOCABULARY, k=num_clean_words)
            + rng.choices(TOXIC_WORDS, k=num_toxic_words),
            num_clean_words + num_toxic_words,
        )
    )


def create_labels_df(spark, rows):
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (id_, generate_comment(id_, 60, 3 * (id_ % 5 == 0))) for id_ in range(100, 500)
    ]
    rows += [
        (id_, f"{generate_comment('copied', 60, 3)} harmless")
        for id_ in range(500, 700, 5)
    ] + edge_case_rows()
    labels = [(id_, int(id_ % 5 == 0)) for id_ in range(100, 700)]
    labels += [(None, 1), (1, 1), (2, 0), (3, None), (5, 0), (5, 0), (8, 0), (100, 0)]
    return fit_toxicity(create_corpus_df(spark, rows), create_labels_df(spark, labels))


def reference_maximal_segments(
    scores: list[int], offset: int = 0
) -> list[tuple[int, int, int]]:
    """Find the highest-scoring segment with no zero-sum prefix or suffix, then recurse on its left and right."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for b in range(len(scores) + 1)
        for a in range(b)
    ]
    total, _, start, end = max(spans, default=(0,) * 4)
    if total <= 0:
        return []
    left = reference_maximal_segments(scores[:start], offset)
    right = reference_maximal_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end, total), *right]


@given(st.lists(st.lists(st.integers(-6, 6), max_size=25), min_size=1, max_size=4))
def test_maximal_segments_match_brute_force(scores_by_doc):
    offsets = lengths_to_offsets([len(scores) for scores in scores_by_doc])
    actual = list(
        zip(*find_maximal_segments(np.array(sum(scores_by_doc, []), float), offsets))
    )
    assert actual == [
        (doc_index, *segment)
        for doc_index, scores in enumerate(scores_by_doc)
        for segment in reference_maximal_segments(scores, offsets[doc_index])
    ]


def test_fitted_null_distribution_predicts_false_positive_rate():
    rng = np.random.default_rng(1)
    lengths = rng.choice([100, 3000], 2000)
    scores = np.where(
        rng.random(lengths.sum()) < 0.01, rng.exponential(2, lengths.sum()), -0.5
    )
    doc_indices, _, _, totals = find_maximal_segments(
        scores, lengths_to_offsets(lengths)
    )
    null_model = ChanceSegments.fit(lengths.sum(), len(totals), totals.sum())
    is_flagged = np.isin(
        np.arange(2000),
        doc_indices[
            null_model.p_value(null_model.surprise(totals, lengths[doc_indices]))
            <= 0.05
        ],
    )
    assert [
        is_flagged[lengths == length].mean() for length in (100, 3000)
    ] == pytest.approx([0.05, 0.05], abs=0.02)


def test_locates_every_toxic_passage_in_long_text(spark, model):
    text = f"😀 {generate_comment(1, 3000)}. Zorglub, {VOCABULARY[0]} VEXWIT! {generate_comment(2, 3000)} quazzle vexwit {generate_comment(3, 900)}"
    (row,) = (
        score_toxicity(create_corpus_df(spark, [(0, "é é"), (1, text)], 1), model)
        .filter("doc_id = 1")
        .collect()
    )
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        f"Zorglub, {VOCABULARY[0]} VEXWIT",
        "quazzle vexwit",
    ]
    assert row.score > DEFAULT_THRESHOLD


def test_flags_unseen_inflections_but_not_benign_words_from_duplicated_training_text(
    spark, model
):
    docs_df = create_corpus_df(
        spark,
        [
            (1, f"zorglubs vexwitted quazzling {generate_comment(1, 20)}"),
            (2, "harmless " * 5),
        ],
    )
    assert [row.doc_id for row in drop_toxic(docs_df, model).collect()] == [2]


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    toxic_rows = [
        (None, generate_comment(1, 50, 4)),
        (5, generate_comment(2, 50, 4)),
        (5, generate_comment(2, 50, 4)),
    ]
    docs_df = create_corpus_df(spark, edge_case_rows() + toxic_rows)
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == len(edge_case_rows() + toxic_rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert assert_subset_and_count(drop_toxic(docs_df, model), docs_df) == to_multiset(
        edge_case_rows()
    )
    assert score_toxicity(create_corpus_df(spark, []), model).count() == 0


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)]])
def test_drops_nothing_when_trained_without_toxic_examples(spark, marks):
    docs_df = create_corpus_df(
        spark, [(1, generate_comment(1, 30)), (2, generate_comment(2, 30, 5))]
    )
    assert (
        drop_toxic(
            docs_df,
            fit_toxicity(
                docs_df, create_labels_df(spark, marks), TrainingConfig(max_examples=1)
            ),
        ).count()
        == 2
    )


@pytest.mark.parametrize("scale, least_f1", [("sf0.01", 0.75), ("sf0.1", 0.93)])
def test_meets_minimum_f1_on_held_out_sample_documents(
    spark, data_dir, scale, least_f1
):
    scale_dir = str(Path(data_dir).with_name(scale))
    labels_df = read_table(spark, scale_dir, "labels")
    scores_df = queries.toxicity_scores(spark, scale_dir)
    confusion_matrix = to_multiset(
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .select("toxic", "predicted")
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        >= least_f1
    )


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, data_dir, tmp_path
):
    labels_df = read_table(spark, data_dir, "labels")
    scores_df = queries.toxicity_scores(spark, data_dir)
    flipped_labels_df = labels_df.withColumn(
        "toxic",
        F.when(queries.held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, data_dir, "documents").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert to_multiset(
        queries.toxicity_scores(spark, str(tmp_path)).drop("passages")
    ) == to_multiset(scores_df.drop("passages"))
