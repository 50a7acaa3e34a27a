"""Queries that replicate, load, export and maintain ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksentry.jobs import archive, feed_files, replication
from ticksentry.operators.copies import distinct_rows, each_message_once
from ticksentry.operators.frames import UPSERT_ACTIONS, collect_session_dates
from ticksentry.operators.ticks import clean_ticks, to_typed_ticks
from ticksentry.operators.trading_days import (
    filter_to_trading_days,
    filter_until_cutoff,
)
from ticksentry.schemas import FEED_KEY
from ticksentry.sinks.quarantine import quarantine
from ticksentry.sinks.tables import overwrite_partitions
from ticksentry.sources.dataset import Dataset
from ticksentry.sources.feed_lines import CLEAN_FORMAT, RAW_FORMAT, check_lines
from ticksentry.workspace import fresh_folder, materialize


def replicate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate each feed's rows after its saved checkpoint, and return the newly added clean rows."""
    data = Dataset(spark, data_dir)
    out_dir = fresh_folder(spark, "replica")
    replication.checkpoint_table(spark, f"{out_dir}/marks").append(
        data.feed_marks, clustered=True
    )
    replication.copy_increments(
        spark,
        data.path("raw_ticks"),
        f"{out_dir}/raw",
        f"{out_dir}/clean",
        f"{out_dir}/marks",
    )
    return replication.clean_table(spark, f"{out_dir}/clean").read().drop("row_no")


def daily_replication_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily replication for each session, and return the source, raw and clean row counts per feed."""
    data = Dataset(spark, data_dir)
    clean_path = fresh_folder(spark, "clean")
    replica = replication.raw_table(spark, fresh_folder(spark, "replica"))
    source_counts = materialize(
        archive.count_rows_per_feed(data.raw_ticks, "source_rows")
    )
    copied_days = []
    for day in collect_session_dates(source_counts):
        copied_days += replication.copy_days(
            data.raw_ticks, data.holidays, replica, clean_path, [day]
        )
    raw_counts = archive.count_rows_per_feed(replica.read(), "raw_rows")
    clean_counts = archive.count_rows_per_feed(
        replication.clean_table(spark, clean_path).read(), "clean_rows"
    )
    return (
        source_counts.select(
            *FEED_KEY,
            F.col("session_date").isin(copied_days).alias("trading_day"),
            "source_rows",
        )
        .join(raw_counts, list(FEED_KEY), "left")
        .join(clean_counts, list(FEED_KEY), "left")
        .fillna(0)
    )


def expire_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ticks to a replica, retain only its latest day, and report what was deleted."""
    replica = replication.raw_table(spark, fresh_folder(spark, "replica"))
    replica.replace(Dataset(spark, data_dir).raw_ticks)
    return archive.expire(replica, keep_days=1).drop("unfreed_folder")


def merge_landed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated ticks, upsert the landed raw files into them, and report changes and totals per feed."""
    data = Dataset(spark, data_dir)
    out_dir = fresh_folder(spark, "merge")
    table = replication.raw_table(spark, f"{out_dir}/raw")
    table.replace(distinct_rows(data.raw_ticks, by_feed=True), clustered=True)
    upsert_counts = archive.upsert_raw_files(
        table, data.raw_lines, f"{out_dir}/quarantine"
    )
    report = (
        archive.summarize_feeds(table.read())
        .join(upsert_counts, list(FEED_KEY), "left")
        .fillna(0)
    )
    return report.select(*FEED_KEY, *UPSERT_ACTIONS, "row_count", "total_qty")


def load_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed raw feed files into a clean tick table."""
    out_dir = fresh_folder(spark, "load")
    return feed_files.load_raw(
        Dataset(spark, data_dir).raw_lines, f"{out_dir}/ticks", f"{out_dir}/quarantine"
    )


def load_clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived clean feed files into a tick table."""
    out_dir = fresh_folder(spark, "load")
    return feed_files.load_clean(
        Dataset(spark, data_dir).clean_lines,
        f"{out_dir}/ticks",
        f"{out_dir}/quarantine",
    )


def quarantine_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the landed raw lines that fail validation, with the rejection reason."""
    validated_lines = check_lines(Dataset(spark, data_dir).raw_lines, RAW_FORMAT)
    return quarantine(validated_lines, fresh_folder(spark, "quarantine"))


def quarantine_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the invalid clean-file lines that the monitors skip, with the rejection reason."""
    validated_lines = check_lines(Dataset(spark, data_dir).clean_lines, CLEAN_FORMAT)
    return quarantine(validated_lines, fresh_folder(spark, "quarantine"))


def export_clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ticks as clean feed files, and return the exported lines with their line numbers."""
    out_dir = fresh_folder(spark, "export")
    feed_files.export_clean(Dataset(spark, data_dir).raw_ticks, out_dir)
    return feed_files.read_export(spark, out_dir)


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned ticks with typed token, side and order ID columns."""
    return to_typed_ticks(Dataset(spark, data_dir).raw_ticks)


def dedupe_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated exchange messages, with the number of copies received for each."""
    messages = each_message_once(Dataset(spark, data_dir).raw_ticks, by_feed=True)
    return overwrite_partitions(
        messages, fresh_folder(spark, "messages"), FEED_KEY, clustered=True
    )


def trading_day_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned ticks for regular trading days, up to the daily cutoff."""
    data = Dataset(spark, data_dir)
    return clean_ticks(
        filter_until_cutoff(filter_to_trading_days(data.raw_ticks, data.holidays))
    )
