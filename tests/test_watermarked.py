"""Tests for the low-latency monitor, which is restarted from its checkpoints for each incremental load."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    FRIDAY,
    THURSDAY,
    make_timestamp,
    make_bar_ticks,
    baselines,
    instruments,
    write_landing_batch,
    assign_row_numbers,
    make_order,
    make_tick,
    make_trade,
)
from tests.comparing import values
from ticksentry import MonitorRules
from ticksentry.streaming.live import read_parquet_stream
from ticksentry.streaming.watermarked import WatermarkedMonitor, split_by_feed


def test_open_bars_survive_restarts_and_late_ticks_are_reported(spark, tmp_path):
    monitor = WatermarkedMonitor(str(tmp_path), instruments(spark), baselines(spark))
    closed_bars = [(make_timestamp("09:15"), 2, 101)]
    steps = [
        ([make_trade("09:15:01"), make_order("09:15:02", "B")], [], 0),
        (
            [
                make_trade("09:15:59", price=102),
                make_order("09:15:59", "S"),
                make_order("09:16", "B", msg_type="X"),
            ],
            closed_bars,
            0,
        ),
        ([make_tick("Z", "09:17")], closed_bars, 0),
        ([make_trade("09:15:30")], closed_bars, 1),
    ]
    for ticks, expected_bars, expected_dropped in steps:
        monitor.catch_up_bars(
            [
                read_parquet_stream(
                    spark,
                    write_landing_batch(
                        tmp_path / "landing", assign_row_numbers(ticks)
                    ),
                )
            ]
        )
        assert (
            values(monitor.bars.read([THURSDAY]), "bucket_start", "trade_count", "vwap")
            == expected_bars
        )
        assert (
            sum(row_count for _, row_count in values(monitor.dropped.read()))
            == expected_dropped
        )


def test_lagging_feed_is_not_dropped_and_unknown_feed_raises(spark, tmp_path):
    monitor = WatermarkedMonitor(str(tmp_path), instruments(spark), baselines(spark))

    def process_batch(ticks: list[dict]) -> list[tuple]:
        stream = read_parquet_stream(
            spark,
            write_landing_batch(tmp_path / "landing", assign_row_numbers(ticks)),
            files_per_batch=1,
        )
        return values(
            monitor.catch_up_bars(split_by_feed(stream, [1, 2])),
            "bucket_start",
            "token",
        )

    assert process_batch(make_bar_ticks("09:15") + make_bar_ticks("11:00")) == []
    lagging_ticks = [
        *make_bar_ticks("09:15", token=25, feed_id=2),
        make_tick("Z", "10:00", feed_id=2),
    ]
    assert process_batch(lagging_ticks) == [
        (make_timestamp("09:15"), 22),
        (make_timestamp("09:15"), 25),
    ]
    with pytest.raises(StreamingQueryException, match="feed 3"):
        process_batch(make_bar_ticks("11:02", feed_id=3))


def test_watermark_follows_slowest_feed(spark, tmp_path):
    monitor = WatermarkedMonitor(str(tmp_path), instruments(spark), baselines(spark))
    ticks_by_feed = {
        "fast": make_bar_ticks("09:15")
        + make_bar_ticks("09:16")
        + make_bar_ticks("11:00"),
        "slow": [make_trade("09:16:30", feed_id=2)],
    }
    feeds = [
        read_parquet_stream(
            spark, write_landing_batch(tmp_path / name, assign_row_numbers(ticks))
        )
        for name, ticks in ticks_by_feed.items()
    ]
    monitor.start_bars(feeds).awaitTermination()
    assert values(monitor.bars.read(), "bucket_start") == [(make_timestamp("09:15"),)]


def test_repeat_counts_persist_across_restarts_and_reset_daily(spark, tmp_path):
    def make_spike_ticks(*times: str, **fields) -> list[dict]:
        return [
            tick
            for time_of_day in times
            for tick in make_bar_ticks(time_of_day, trades=20, **fields)
        ]

    for ticks in (
        make_spike_ticks("10:00", "10:05", "10:10"),
        make_spike_ticks("10:15") + make_spike_ticks("09:15", "09:20", day=FRIDAY),
    ):
        monitor = WatermarkedMonitor(
            str(tmp_path), instruments(spark), baselines(spark)
        )
        alerts = monitor.catch_up(
            [
                read_parquet_stream(
                    spark,
                    write_landing_batch(
                        tmp_path / "landing", assign_row_numbers(ticks)
                    ),
                )
            ]
        )
    assert values(alerts, "bucket_start", "repeat_count", "qty_ratio") == [
        (make_timestamp("10:15"), 4, 20)
    ]


def test_all_stages_run_concurrently_from_empty_source(spark, tmp_path):
    monitor = WatermarkedMonitor(
        str(tmp_path), instruments(spark), baselines(spark), MonitorRules(min_repeat=1)
    )
    queries = monitor.start(
        [read_parquet_stream(spark, write_landing_batch(tmp_path / "landing", []))],
        "5 seconds",
        "100 milliseconds",
    )
    try:
        write_landing_batch(
            tmp_path / "landing",
            assign_row_numbers(
                [*make_bar_ticks("10:00", trades=20), make_tick("Z", "10:01:05")]
            ),
        )
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert values(monitor.alerts.read(), "session_date", "bucket_start") == [
        (THURSDAY, make_timestamp("10:00"))
    ]
