"""Tests for scans and shuffles in query plans, and for skew handling when one key holds a third of all rows."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import (
    write_landing_batch,
    make_order,
    raw_ticks,
    list_data_files,
    make_trade,
)
from tests.comparing import values
from ticksentry.analytics import order_book
from ticksentry.analytics.order_book import closing_depth
from ticksentry.analytics.prices import most_active
from ticksentry.operators import joins
from ticksentry.operators.bars import build_partial_bars
from ticksentry.operators.copies import distinct_rows, each_message_once
from ticksentry.operators.signals import build_spike_log
from ticksentry.plans import ingestion
from ticksentry.plans.monitoring import load_bars
from ticksentry.sources.dataset import Dataset
from ticksentry.streaming.ingest import TickIngestJob
from ticksentry.streaming.live import read_parquet_stream

LOG_ROWS = 20_000


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, flags=re.MULTILINE))


def rows_per_write_task(table_dir: Path) -> list[int]:
    row_counts = Counter()
    for file in list_data_files(table_dir):
        row_counts[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    return list(row_counts.values())


@pytest.fixture
def data(spark, data_dir):
    return Dataset(spark, data_dir)


@pytest.fixture
def long_log(spark, tmp_path, configure):
    """Return a dataset with one feed's session log in a single unsplittable file with enough rows for several tasks."""
    configure(
        {
            "spark.sql.shuffle.partitions": 50,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    rows = [
        make_trade("09:15", row_no=500 * seq_no, seq_no=seq_no)
        for seq_no in range(1, LOG_ROWS + 1)
    ]
    write_landing_batch(tmp_path / "source" / "raw_ticks.parquet", rows)
    return Dataset(spark, str(tmp_path / "source"))


def test_bars_use_one_pruned_tick_scan_and_one_shuffle(data, capsys):
    plan = get_query_plan(load_bars(data), capsys)
    assert (plan.count("raw_ticks.parquet"), count_plan_nodes(plan, "Exchange")) == (
        1,
        1,
    )
    assert re.search(r"PushedFilters: .*In\(msg_type, \[N,T\]\)", plan)
    assert plan.count("RLIKE") == 1
    assert not re.search("hdr_|ref_a|row_no|Python|SortAggregate", plan)


def test_spike_log_does_not_broadcast_large_reference_tables(data, capsys, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert "Broadcast" not in get_query_plan(
        build_spike_log(load_bars(data), data.baselines), capsys
    )


@pytest.mark.parametrize("by_feed", [False, True])
@pytest.mark.parametrize("fold", [each_message_once, distinct_rows])
def test_deduplication_uses_one_scan_and_one_shuffle_at_any_scale(
    data, capsys, either_scale, fold, by_feed
):
    plan = get_query_plan(fold(data.raw_ticks, by_feed), capsys)
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        plan.count("raw_ticks.parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, 1, 1)


def test_trades_are_assigned_to_increments_without_sorting(data, capsys):
    plan = get_query_plan(build_partial_bars(data.raw_ticks, data.feed_marks), capsys)
    assert not re.search(r"row_no#\d+L ASC|hashpartitioning\(.*row_no", plan)


def test_fills_with_placeholder_order_id_are_salted(spark, capsys, monkeypatch):
    monkeypatch.setattr(joins, "LANE_ROWS", 10)
    depth_df = closing_depth(
        raw_ticks(
            spark,
            [
                make_order("09:15", "B", ref_a="0", qty=500),
                *[make_trade("09:15:01")] * 200,
            ],
        )
    )
    plan = get_query_plan(depth_df, capsys)
    assert re.search(r"Left keys.*order_id.*_lane", plan) and not re.search(
        r"windowspecdefinition\(order_id", plan
    )
    assert values(depth_df, "open_qty") == [(300,)]


def test_top_n_limit_is_applied_before_shuffle(data, capsys):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(most_active(data.raw_ticks, data.instruments), capsys),
    )


def test_lookup_above_broadcast_limit_uses_salted_sort_merge_join(
    spark, capsys, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    configure({"spark.sql.shuffle.partitions": 20})
    skewed_df = spark.range(300_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    )
    lookup_df = spark.range(5000).toDF("key")
    assert (
        count_plan_nodes(
            get_query_plan(
                joins.lookup_join(skewed_df, lookup_df, ["key"], salt_by=["id"]), capsys
            ),
            "Exchange",
        )
        == 0
    )

    monkeypatch.setattr(joins, "BROADCAST_ROWS", 4999)
    monkeypatch.setattr(joins, "LANE_ROWS", 1000)
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], salt_by=["id"])
    task_row_counts = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert count_plan_nodes(get_query_plan(joined_df, capsys), "SortMergeJoin") == 1
    assert sum(task_row_counts) == 300_000
    assert max(task_row_counts) < 2 * 300_000 / 20


def test_replica_write_splits_large_input_file_across_tasks(
    spark, long_log, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        ingestion, "fresh_folder", lambda spark, label: str(tmp_path / label)
    )
    report_df = ingestion.expire_sessions(spark, long_log.folder)
    assert values(report_df, "expired", "rows_before", "rows_after") == [
        (False, LOG_ROWS, LOG_ROWS)
    ]
    assert max(rows_per_write_task(tmp_path / "replica")) < LOG_ROWS / 4


def test_streaming_ingest_splits_large_increment_across_tasks(
    spark, long_log, tmp_path
):
    TickIngestJob(spark, str(tmp_path / "ingest")).catch_up(
        read_parquet_stream(spark, long_log.path("raw_ticks"))
    )
    for table_name in ("raw", "clean"):
        task_row_counts = rows_per_write_task(tmp_path / "ingest" / table_name)
        assert sum(task_row_counts) == LOG_ROWS
        assert max(task_row_counts) < LOG_ROWS / 4


def test_deduplication_by_feed_uses_one_sort_and_no_hash_aggregate(spark, capsys):
    ticks = [make_trade("09:15", row_no=1, seq_no=None)] * 3 + [
        make_trade("09:15", row_no=1, seq_no=None, qty=7)
    ]
    deduplicated_df = distinct_rows(
        raw_ticks(spark, [*ticks, make_trade("09:15", row_no=2, qty=7)]), by_feed=True
    )
    plan = get_query_plan(deduplicated_df, capsys)
    assert (
        count_plan_nodes(plan, "Sort"),
        count_plan_nodes(plan, "HashAggregate"),
    ) == (1, 0)
    assert values(deduplicated_df, "row_no", "qty") == [(1, 1), (1, 7), (2, 7)]


def test_order_states_and_fills_are_combined_in_one_shuffle(spark, capsys, monkeypatch):
    plans = []
    original_materialize = order_book.materialize
    monkeypatch.setattr(
        order_book,
        "materialize",
        lambda df: plans.append(get_query_plan(df, capsys)) or original_materialize(df),
    )
    ticks_df = raw_ticks(
        spark, [make_order("09:15", "B", qty=5), make_trade("09:16", ref_a="1", qty=2)]
    )
    assert values(order_book.best_quotes(ticks_df), "best_bid", "bid_qty") == [(100, 3)]
    assert "".join(plans).count("hashpartitioning(order_id") == 1
    assert (
        get_query_plan(closing_depth(ticks_df), capsys).count(
            "hashpartitioning(order_id"
        )
        == 1
    )


def test_quotes_match_with_and_without_hot_order_preaggregation(spark, either_scale):
    ticks = [make_trade("09:14")] * 3 + [
        make_trade("09:15"),
        make_order("09:15", "B", ref_a="0", qty=50),
        *[make_trade("09:15")] * 4,
    ]
    ticks += [make_trade("09:16")] * 6 + [
        make_order("09:16:30", "S", price=103, qty=4),
        make_trade("09:17", ref_b="1"),
    ]
    ticks += [
        make_order("09:17:01", "B", msg_type="M", ref_a="0", price=101, qty=9),
        *[make_trade("09:17:02")] * 2,
    ]
    ticks += [make_order("09:18", "B", msg_type="X", ref_a="0"), make_trade("09:18:01")]
    quotes_df = order_book.best_quotes(raw_ticks(spark, ticks))
    assert [
        row[1:]
        for row in values(quotes_df, "bucket_start", "best_bid", "bid_qty", "ask_qty")
    ] == [
        (None, None, None),
        (100, 46, None),
        (100, 40, 4),
        (101, 7, 3),
        (None, None, 3),
    ]
