"""Queries for feed health and traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksentry.analytics import audits, feed_health, traffic
from ticksentry.operators.feed_logs import (
    get_latest_rows,
    get_pending_spans,
    filter_to_spans,
)
from ticksentry.operators.frames import union_by_name
from ticksentry.sinks.tables import overwrite_partitions
from ticksentry.sources.dataset import Dataset
from ticksentry.sources.feed_lines import (
    CLEAN_FORMAT,
    RAW_FORMAT,
    check_lines,
    build_file_catalog,
    deduplicate_raw_ticks,
    select_valid_rows,
)
from ticksentry.workspace import fresh_folder, materialize


def feed_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's progress and the number of rows pending replication."""
    data = Dataset(spark, data_dir)
    return feed_health.feed_progress(data.raw_ticks, data.feed_marks)


def latest_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full latest row of each feed's log. Its row number is the next replication checkpoint."""
    return get_latest_rows(Dataset(spark, data_dir).raw_ticks)


def pending_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmodified raw rows that the next replication run would copy, as a dry run."""
    data = Dataset(spark, data_dir)
    return filter_to_spans(
        data.raw_ticks, materialize(get_pending_spans(data.raw_ticks, data.feed_marks))
    )


def feed_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all landed raw and clean files, including unrecognized ones, with session, feed and valid line count."""
    data = Dataset(spark, data_dir)
    return union_by_name(
        build_file_catalog(data.raw_lines, RAW_FORMAT).select(
            F.lit("raw").alias("source"), "*"
        ),
        build_file_catalog(data.clean_lines, CLEAN_FORMAT).select(
            F.lit("clean").alias("source"), "*"
        ),
    )


def reconcile_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between the redelivered raw files and the stored ticks."""
    data = Dataset(spark, data_dir)
    delivered_ticks = deduplicate_raw_ticks(
        select_valid_rows(check_lines(data.raw_lines, RAW_FORMAT))
    )
    return feed_health.reconcile(data.raw_ticks, delivered_ticks)


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, missing and invalid rows per session and feed."""
    return feed_health.quality_report(Dataset(spark, data_dir).raw_ticks)


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing rows and messages that need retransmission."""
    return feed_health.sequence_gaps(Dataset(spark, data_dir).raw_ticks)


def resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that were resent with different content, and the fields that differ."""
    return audits.resend_conflicts(Dataset(spark, data_dir).raw_ticks)


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instruments that traded on multiple feeds in one day, which per-feed monitoring undercounts."""
    return audits.split_tokens(Dataset(spark, data_dir).raw_ticks)


def unplaced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders referenced by trades that have no matching new-order message, per session and feed."""
    return audits.unplaced_orders(Dataset(spark, data_dir).raw_ticks)


def late_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late ticks each feed would drop from one-minute windows at watermark delays of 0 to 30 minutes."""
    return feed_health.late_ticks(Dataset(spark, data_dir).raw_ticks)


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every interval longer than one minute in which a feed sent no messages during trading hours."""
    return feed_health.feed_silences(Dataset(spark, data_dir).raw_ticks)


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and lag of each replicated increment."""
    data = Dataset(spark, data_dir)
    return feed_health.replication_lag(data.raw_ticks, data.feed_marks)


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate messages, instruments and peak rates by session, feed and message kind, with all subtotals."""
    return traffic.activity_rollup(Dataset(spark, data_dir).raw_ticks)


def approx_busy_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instruments that dominate each session's traffic (heavy hitters)."""
    return traffic.busy_tokens(Dataset(spark, data_dir).raw_ticks)


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches per session and feed, and use them to estimate distinct order and instrument counts."""
    sketches = traffic.order_sketches(Dataset(spark, data_dir).raw_ticks)
    return traffic.distinct_estimates(
        overwrite_partitions(sketches, fresh_folder(spark, "sketches"))
    )
