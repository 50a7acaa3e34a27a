import pytest

import corpus_pipeline
from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    edge_case_rows,
    random_text,
    replace_words,
    assert_subset_and_count,
)
from tests.llm.test_decontamination import BENCHMARK_ITEMS, create_benchmark_df
from tests.llm.test_sharding import assert_contiguous_slots
from tests.llm.test_toxicity import generate_comment, create_labels_df
from ticksentry.llm.corpus import read_table
from ticksentry.workspace import materialize

TOXIC_DOCS = [(id_, generate_comment(id_, 60, 4)) for id_ in range(100, 160)] + [
    (None, generate_comment(0, 60, 4))
]
CLEAN_DOCS = [(id_, generate_comment(id_, 60)) for id_ in range(200, 440)] + [
    (500, random_text("original", 3000))
]
DUPLICATE_DOCS = [
    (501, random_text("original", 3000)),
    (502, replace_words(random_text("original", 3000), 7)),
]
CONTAMINATED_DOCS = [
    (600, f"{random_text(1, 80)} {BENCHMARK_ITEMS[2]} {random_text(2, 80)}")
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("tables")
    create_labels_df(
        spark, [(id_, int(id_ < 200)) for id_ in range(110, 430)]
    ).write.parquet(f"{tables_dir}/labels.parquet")
    create_benchmark_df(spark, BENCHMARK_ITEMS.items()).write.parquet(
        f"{tables_dir}/benchmark.parquet"
    )
    return str(tables_dir)


def test_each_stage_drops_expected_rows_and_preserves_edge_cases_and_extra_columns(
    spark, folder
):
    rows = [
        (*row, "web" if row in CLEAN_DOCS else None)
        for row in TOXIC_DOCS
        + CLEAN_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + edge_case_rows()
    ]
    docs = materialize(create_corpus_df(spark, rows))
    removed = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, folder))
        removed[name], docs = (
            to_multiset(docs.select("doc_id", "text"))
            - assert_subset_and_count(filtered_df, docs),
            filtered_df,
        )

    edge_case_duplicates = [
        (2, ""),
        (3, " \t\r\n "),
        (None, None),
        (None, random_text("no id", 70)),
        (5, random_text("twice", 60)),
    ]
    assert removed["toxicity"] == to_multiset(TOXIC_DOCS)
    assert removed["near_dedup"] == to_multiset(DUPLICATE_DOCS + edge_case_duplicates)
    assert removed["decontamination"] == to_multiset(CONTAMINATED_DOCS)
    assert removed["mixing"] and not removed["mixing"] & to_multiset(CLEAN_DOCS)
    sharded_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(docs)
    assert_contiguous_slots(sharded_df.collect())


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_no_rows(spark, folder, stage):
    assert stage(spark, materialize(create_corpus_df(spark, [])), folder).count() == 0


def test_pipeline_writes_deduplicated_and_decontaminated_shards(
    spark, data_dir, tmp_path
):
    corpus_pipeline.main(["--data", data_dir, "--out", f"{tmp_path}/shards"], spark)
    rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    items = [item.text for item in read_table(spark, data_dir, "benchmark").collect()]
    assert (
        len({row.text for row in rows})
        == len(rows)
        > read_table(spark, data_dir, "documents").count() / 2
    )
    assert not any(item in row.text for item in items for row in rows)
    assert {row.shard for row in rows} == set(range(40))
    assert_contiguous_slots(rows)
