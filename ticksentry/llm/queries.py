"""Queries that run each operator with its standard settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksentry.llm.corpus import read_table
from ticksentry.llm.decontamination import contamination_report
from ticksentry.llm.exact_dedup import find_exact_duplicates
from ticksentry.llm.mixing import mix_sources, approx_token_count
from ticksentry.llm.sharding import assign_shards, document_size, write_shards
from ticksentry.llm.simhash import find_simhash_components
from ticksentry.llm.substring_dedup import remove_repeated_passages
from ticksentry.llm.token_files import read_token_files, write_token_files
from ticksentry.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from ticksentry.workspace import fresh_folder

NUM_SHARDS = 40


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    output_dir = fresh_folder(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark passages, and where."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def held_out() -> Column:
    """Return a predicate for the 25% holdout split used to evaluate the toxicity model."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` with the labels in ``data_dir``, excluding the holdout split."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and include the passages that support the score."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    scores = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "passages"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash of four-word shingles differs in at most four bits."""
    groups = find_simhash_components(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of fifty or more words that are near duplicates of text in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to size-balanced shards, then read back each document's location and checksum.

    Identical texts are stored contiguously and are split across shards only when balancing requires it.
    """
    text = F.coalesce("text", F.lit(""))
    sharded = assign_shards(
        read_table(spark, data_dir, "documents"),
        NUM_SHARDS,
        [F.xxhash64(text), F.col("doc_id")],
    )
    return write_shards(sharded, f"{fresh_folder(spark, 'shards')}/documents").select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mix that upweights small sources, with at most two epochs per source."""
    return mix_sources(read_table(spark, data_dir, "documents")).withColumn(
        "n_tokens", approx_token_count()
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalisation, and flag the one to keep in each group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))
