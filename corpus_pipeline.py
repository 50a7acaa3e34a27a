"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All but the last preserve
the schema of ``docs`` and only filter rows. Every stage treats null text as empty, processes texts of any length
without truncation, accepts null or duplicate ids, and returns an empty result for empty input.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksentry.llm.corpus import read_table
from ticksentry.llm.decontamination import decontaminate
from ticksentry.llm.mixing import MixConfig, mix_sources
from ticksentry.llm.queries import NUM_SHARDS, train_toxicity_model
from ticksentry.llm.sharding import assign_shards, write_shards
from ticksentry.llm.simhash import drop_near_duplicates
from ticksentry.llm.toxicity import drop_toxic
from ticksentry.session import build_session
from ticksentry.workspace import Snapshot, scratch_scope

# Mixing runs after deduplication, so avoid upsampling: balance the sources by downsampling the large ones.
RECIPE = MixConfig(budget_share=0.8, max_epochs=1)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table. Without labels, drop nothing."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. All empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources with temperature sampling. A null source is treated as a separate source."""
    packed_df = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    return mix_sources(packed_df, RECIPE).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows into shards of equal byte size, adding or replacing the ``shard`` and ``slot`` columns."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", balance_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in shared scratch storage and deleted once the next one is written.
    """
    (_, first_stage), *remaining_stages = STAGES
    snapshot = Snapshot(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in remaining_stages:
        with snapshot as docs:
            snapshot = Snapshot(stage(spark, docs, sf_dir))
    return snapshot.rows


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline from the command line, write the shards, and clean up the scratch directories."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("--out", required=True, help="new folder for the shards")
    args = parser.parse_args(argv)
    with scratch_scope():
        write_shards(run(spark or build_session(), args.data), args.out)


if __name__ == "__main__":
    main()
