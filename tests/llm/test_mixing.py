import math
from collections import Counter

import numpy as np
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
from ticksentry.llm.mixing import (
    MixConfig,
    mix_sources,
    solve_exponent,
    approx_token_count,
)

ADDED_COLUMNS = ("epoch", "block", "position", "weight", "exponent")
SOURCE_SIZES = np.array([10**6, 10**4, 10**4, 10**3])


def expected_weights(config: MixConfig) -> np.ndarray:
    raw_weights = SOURCE_SIZES ** solve_exponent(Counter(SOURCE_SIZES.tolist()), config)
    return raw_weights / raw_weights.sum()


def create_skewed_corpus(spark):
    source_expr = "CASE WHEN id % 40 = 0 THEN NULL WHEN id % 40 < 6 THEN '' ELSE 'web' END AS source"
    return spark.range(6000).selectExpr(
        "id AS doc_id",
        "repeat('word ', id % 23) AS text",
        source_expr,
        "id % 23 + 1 AS n",
    )


def test_exponent_reaches_target_entropy_unless_capped_by_max_epochs():
    uncapped_weights = expected_weights(MixConfig(1, 0.8, max_epochs=1000))
    assert -(uncapped_weights * np.log(uncapped_weights)).sum() == pytest.approx(
        0.8 * math.log(4)
    )
    assert (
        expected_weights(MixConfig(1, 0.8, max_epochs=3))
        * SOURCE_SIZES.sum()
        / SOURCE_SIZES
    ).max() == pytest.approx(3)
    assert expected_weights(MixConfig(1, 1, max_epochs=1000)) == pytest.approx(
        [0.25] * 4, rel=1e-5
    )
    assert expected_weights(MixConfig(1, 0.01)) == pytest.approx(
        SOURCE_SIZES / SOURCE_SIZES.sum()
    )


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError):
        MixConfig(budget_share=3, max_epochs=2)


def test_each_source_fills_its_token_budget_evenly_across_epochs(spark, either_scale):
    docs = create_skewed_corpus(spark)
    input_rows = docs.collect()
    mixed_rows = mix_sources(
        docs, MixConfig(1.2, 0.9, max_epochs=4.5, blocks=32)
    ).collect()
    for source in (None, "", "web"):
        source_rows, sampled_rows = (
            [row for row in rows if row.source == source]
            for rows in (input_rows, mixed_rows)
        )
        budget = sampled_rows[0].weight * 1.2 * sum(row.n for row in input_rows)
        assert budget - 24 < sum(row.n for row in sampled_rows) <= budget + 0.5
        sample_counts = Counter(row.doc_id for row in sampled_rows)
        assert (
            max(sample_counts.values())
            - min(sample_counts[row.doc_id] for row in source_rows)
            <= 1
        )
        assert {(row.doc_id, row.epoch) for row in sampled_rows} == {
            (id_, n) for id_ in sample_counts for n in range(sample_counts[id_])
        }
        assert sum(
            row.n for row in sampled_rows if row.position < 0.5
        ) == pytest.approx(budget / 2, rel=0.1)
        if source is None:
            assert budget == pytest.approx(4.5 * sum(row.n for row in source_rows))
            block_order = sorted(
                {(row.position, row.epoch, row.block) for row in sampled_rows}
            )
            assert (
                len(
                    {
                        tuple(block for _, epoch, block in block_order if epoch == n)
                        for n in range(4)
                    }
                )
                == 4
            )


def test_mix_is_independent_of_partitioning_and_does_not_shuffle_text(spark):
    mixed_df = mix_sources(create_skewed_corpus(spark))
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert "partitioning" not in plan and "Python" not in plan and "Arrow" not in plan
    assert to_multiset(mixed_df) == to_multiset(
        mix_sources(create_skewed_corpus(spark).repartition(7))
    )


def test_proportional_mix_samples_each_edge_case_row_once(spark):
    docs = create_corpus_df(
        spark,
        [(*row, [None, "a", "b"][i % 3]) for i, row in enumerate(edge_case_rows())],
    )
    mixed_df = mix_sources(
        docs.withColumn("Epoch", F.lit("stale")),
        MixConfig(budget_share=1, target_entropy=0),
    )
    assert assert_subset_and_count(mixed_df.drop(*ADDED_COLUMNS), docs) == to_multiset(
        edge_case_rows()
    )
    assert to_multiset(mixed_df.select("epoch").distinct()) == to_multiset([(0,)])


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(create_corpus_df(spark, [])).count() == 0


def test_mix_of_sample_documents_fills_token_budget(spark, data_dir):
    dfs = read_table(spark, data_dir, "documents"), queries.temperature_mix(
        spark, data_dir
    )
    total_tokens, sampled_tokens = (
        df.agg(F.sum(approx_token_count())).first()[0] for df in dfs
    )
    assert 0.85 < sampled_tokens / total_tokens <= MixConfig().budget_share
