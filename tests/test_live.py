"""Tests that streaming jobs produce the same result regardless of micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import hostile
from tests.building import (
    FRIDAY,
    SATURDAY,
    make_timestamp,
    make_bar_ticks,
    baselines,
    instruments,
    write_landing_batch,
    assign_row_numbers,
    list_data_files,
    make_tick,
    make_trade,
)
from tests.comparing import collect_records, values
from tests.conftest import run_ahead
from ticksentry import schemas
from ticksentry.plans.live import stream_stall_alarms
from ticksentry.sinks import ledger
from ticksentry.sources.dataset import Dataset
from ticksentry.streaming.fills import OrderFills
from ticksentry.streaming.ingest import TickIngestJob, DeduplicatedReplica
from ticksentry.streaming.live import await_all, read_parquet_stream, start_query
from ticksentry.streaming.monitor import LiveBars, LiveMonitor, SpikeBoard
from ticksentry.streaming.stalls import StallAlarms
from ticksentry.streaming.timely_bars import FeedWatermarkBars
from ticksentry.streaming.trades import LastTrades, SlidingSpikes, TradeBursts

JOBS = {
    "stream_monitor": lambda dataset, output_dir: LiveMonitor(
        output_dir, dataset.instruments, dataset.baselines
    ),
    "stream_spike_board": lambda dataset, output_dir: SpikeBoard(
        output_dir, dataset.instruments, dataset.baselines
    ),
    "stream_timely_bars": lambda dataset, output_dir: FeedWatermarkBars(
        output_dir, dataset.instruments
    ),
    "stream_order_fills": lambda dataset, output_dir: OrderFills(
        dataset.spark, output_dir
    ),
    "stream_bars": lambda dataset, output_dir: LiveBars(
        output_dir, dataset.instruments
    ),
    "stream_dedupe": lambda dataset, output_dir: DeduplicatedReplica(
        dataset.spark, output_dir
    ),
    "stream_sliding_spikes": lambda dataset, output_dir: SlidingSpikes(
        output_dir, dataset.instruments, dataset.baselines
    ),
    "stream_stall_alarms": lambda dataset, output_dir: StallAlarms(
        dataset.spark, output_dir
    ),
    "stream_trade_bursts": lambda dataset, output_dir: TradeBursts(
        dataset.spark, output_dir
    ),
    "stream_last_trade": lambda dataset, output_dir: LastTrades(
        dataset.spark, output_dir
    ),
    "stream_ingest": lambda dataset, output_dir: TickIngestJob(
        dataset.spark, output_dir
    ),
}


def split_into_increments(rows: list[dict], in_log_order: bool) -> list[list[dict]]:
    """Split rows into three increments, with each feed and day advancing at a different rate.

    Unless `in_log_order` is set, about 10% of rows go to a random increment to simulate out-of-order arrival.
    """
    rng, increments = random.Random(3), [[], [], []]
    for row in rows:
        offset = row.get("row_no") or row["line_no"]
        log_key = row.get("file_name") or f"{row['session_date']} {row['feed_id']}"
        increment_index = sum(
            offset > boundary
            for boundary in random.Random(log_key).sample(range(0, 4000, 250), 2)
        )
        increments[
            increment_index if in_log_order or rng.random() < 0.9 else rng.randrange(3)
        ].append(row)
    return increments


def delete_last_commits(root_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after a batch's writes, forcing a replay."""
    for commits_dir in root_dir.rglob("commits"):
        last_commit = max(commits_dir.glob("[0-9]*"))
        for file in commits_dir.glob(f"*{last_commit.name}*"):
            file.unlink()


@pytest.fixture(scope="class")
def final_results(request, spark, hostile_dir, tmp_path_factory):
    dataset = Dataset(spark, hostile_dir)
    tables = hostile.generate_tables(seed=1)
    root_dir = tmp_path_factory.mktemp("live")

    def run_incrementally(name: str) -> list[dict]:
        table, schema = (
            ("clean_lines", schemas.LINES)
            if "board" in name
            else ("raw_ticks", schemas.RAW_TICKS)
        )
        for increment_index, increment in enumerate(
            split_into_increments(tables[table], in_log_order="timely" in name)
        ):
            stream_df = read_parquet_stream(
                spark,
                write_landing_batch(root_dir / name / "landing", increment, schema),
                schema,
            )
            result_df = JOBS[name](dataset, str(root_dir / name / "job")).catch_up(
                stream_df
            )
            if increment_index == 1:
                delete_last_commits(root_dir / name)
        return collect_records(
            result_df.drop("row_no") if name == "stream_ingest" else result_df
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ledger, "FOLD_RUNS", 2)
        with run_ahead(request, run_incrementally) as futures:
            yield futures


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends ticks to the landing directory and returns a stream over it."""
    all_ticks = []

    def append_ticks(ticks: list[dict]):
        all_ticks.extend(ticks)
        return read_parquet_stream(
            spark,
            write_landing_batch(
                tmp_path / "landing",
                assign_row_numbers(all_ticks)[len(all_ticks) - len(ticks) :],
            ),
        )

    return append_ticks


def test_late_trade_recomputes_spike_and_subsequent_alerts(spark, tmp_path, deliver):
    monitor = LiveMonitor(str(tmp_path), instruments(spark), baselines(spark))
    spike_ticks = [
        tick
        for time_str in ("10:00", "11:00", "11:59")
        for tick in make_bar_ticks(time_str, trades=20)
    ]
    assert monitor.catch_up(
        deliver(make_bar_ticks("09:30", trades=3) + spike_ticks)
    ).isEmpty()
    assert monitor.bars.read().count() == 3

    alerts_df = monitor.catch_up(
        deliver([make_trade("09:30:30"), make_tick("Z", "13:00")])
    )
    assert values(alerts_df, "bucket_start", "repeat_count") == [
        (make_timestamp("11:59"), 4)
    ]
    assert (monitor.clean.read().count(), monitor.spikes.read().count()) == (73, 4)


def test_watermarked_bar_is_written_once_and_late_ticks_are_counted_as_dropped(
    spark, tmp_path, deliver
):
    job = FeedWatermarkBars(str(tmp_path), instruments(spark), wait_seconds=10)
    assert job.catch_up(
        deliver(
            [
                *make_bar_ticks("09:15"),
                make_tick("Z", "09:16:09.999999"),
                make_tick("Z", "12:00", feed_id=2),
            ]
        )
    ).isEmpty()
    job.catch_up(
        deliver(
            [make_trade("09:15:01"), make_tick("Z", "09:16:10"), make_trade("09:15:02")]
        )
    )
    files_before = list_data_files(Path(job.folder, "bars"))
    assert values(job.catch_up(deliver([make_trade("09:15:03")])), "trade_count") == [
        (2,)
    ]
    assert list_data_files(Path(job.folder, "bars")) == files_before
    assert values(job.dropped(), "feed_id", "dropped_ticks") == [(1, 2), (2, 0)]


def test_late_trade_merges_two_bursts(spark, tmp_path, deliver):
    job = TradeBursts(spark, str(tmp_path), min_trades=2)
    initial_trades = [
        make_trade(time_str)
        for time_str in (
            "09:59:40",
            "09:59:50",
            "10:00:10",
            "10:00:20",
            "10:00:30.000001",
        )
    ]
    assert values(job.catch_up(deliver(initial_trades)), "trades") == [(2,), (2,)]
    assert values(
        job.catch_up(deliver([make_trade("13:00"), make_trade("13:00")])), "trades"
    ) == [(2,), (2,), (2,)]
    merged_bursts = values(
        job.catch_up(deliver([make_trade("10:00:00")])),
        "burst_start",
        "burst_end",
        "trades",
    )
    assert merged_bursts == [
        (make_timestamp("09:59:40"), make_timestamp("10:00:20"), 5),
        (make_timestamp("13:00"), make_timestamp("13:00"), 2),
    ]


def make_heartbeats(feed_id: int, *times: str, **fields) -> list[dict]:
    return [make_tick("Z", time_str, feed_id=feed_id, **fields) for time_str in times]


def test_stall_alarm_is_raised_for_idle_feed_and_retracted_by_late_ticks(
    spark, tmp_path, deliver
):
    job = StallAlarms(spark, str(tmp_path), pace_multiple=0)
    columns = ("feed_id", "alarm_at", "resumed_at", "severity")
    stalled_df = job.catch_up(
        deliver(
            make_heartbeats(1, *["10:00"] * 30)
            + make_heartbeats(2, "10:00", "10:01", "10:01:30")
        )
    )
    assert values(stalled_df, *columns) == [
        (1, make_timestamp("10:01"), None, "critical")
    ]
    resumed_df = job.catch_up(deliver(make_heartbeats(1, "10:02")))
    assert values(resumed_df, *columns) == [
        (1, make_timestamp("10:01"), make_timestamp("10:02"), "critical")
    ]
    assert job.catch_up(deliver(make_heartbeats(1, "10:01"))).isEmpty()
    job.clock = lambda: make_timestamp("10:02:45")
    assert values(job.check_clock(), "feed_id", "silent_seconds", "severity") == [
        (2, 75.0, "warning")
    ]


def test_feed_with_no_ticks_in_session_raises_alarm(spark, tmp_path, deliver):
    ticks = (
        make_heartbeats(1, "10:00")
        + make_heartbeats(2, "10:00")
        + make_heartbeats(2, "09:15", "09:16", "09:17", day=FRIDAY)
    )
    alarms_df = StallAlarms(spark, str(tmp_path)).catch_up(deliver(ticks))
    assert values(alarms_df, "feed_id", "silent_since", "severity") == [
        (1, make_timestamp("09:15", FRIDAY), "critical")
    ]


def test_wall_clock_check_persists_total_outage_alarms_only_on_trading_days(
    spark, tmp_path, deliver
):
    now = make_timestamp("09:20:30")
    job = StallAlarms(spark, str(tmp_path), clock=lambda: now)
    assert job.catch_up(deliver(make_heartbeats(1, *["09:20"] * 30))).isEmpty()
    for now in (
        make_timestamp("09:25"),
        make_timestamp("09:17", FRIDAY),
        make_timestamp("12:00", SATURDAY),
    ):
        assert job.check_clock().isEmpty() == (now.date() == SATURDAY)
    assert values(job.result().filter("severity = 'critical'"), "alarm_at") == [
        (make_timestamp("09:21"),),
        (make_timestamp("09:16", FRIDAY),),
    ]


def test_slow_feed_gets_longer_stall_threshold(spark, tmp_path, deliver):
    slow_feed_ticks = make_heartbeats(
        1, *[f"10:0{minute}" for minute in range(7)], "10:09", "10:30"
    )
    assert values(
        StallAlarms(spark, str(tmp_path)).catch_up(deliver(slow_feed_ticks)),
        "silent_since",
    ) == [(make_timestamp("10:09"),)]


def test_alerts_are_logged_once_when_raised_and_when_withdrawn(
    spark, tmp_path, deliver
):
    notified_counts = []

    def create_monitor(daily_trades: int) -> LiveMonitor:
        baselines_df = baselines(spark).replace(375, daily_trades, "daily_trades")
        return LiveMonitor(
            str(tmp_path),
            instruments(spark),
            baselines_df,
            notify=lambda df: notified_counts.append(df.count()),
        )

    create_monitor(375).catch_up(
        deliver(
            [
                tick
                for minute in range(5)
                for tick in make_bar_ticks(f"10:0{minute}", trades=20)
            ]
        )
    )
    delete_last_commits(tmp_path)
    create_monitor(375).catch_up(deliver([make_tick("Z", "10:05")]))
    assert create_monitor(37_500).catch_up(deliver([make_tick("Z", "10:06")])).isEmpty()
    assert values(
        create_monitor(375).changes(), "changed_in", "change", "bucket_start"
    ) == [
        (0, "raised", make_timestamp("10:03")),
        (1, "raised", make_timestamp("10:04")),
        (2, "withdrawn", make_timestamp("10:03")),
        (2, "withdrawn", make_timestamp("10:04")),
    ]
    assert notified_counts == [1, 1, 1, 2]


def test_batch_log_compaction_bounds_files_read_across_restarts_and_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "FOLD_RUNS", 3)
    batch_df = spark.range(1).selectExpr(
        "DATE '2024-01-25' AS session_date", "1L AS ticks"
    )

    def sum_ticks(df):
        return df.groupBy("session_date").sum("ticks").toDF(*batch_df.columns)

    def open_batch_log() -> ledger.CompactingBatchLog:
        return ledger.CompactingBatchLog(
            spark, str(tmp_path), batch_df.schema, sum_ticks
        )

    batch_log = open_batch_log()
    for batch_id in range(30):
        batch_log.record(batch_df, batch_id)
        if batch_id % 9 == 3:
            batch_log = open_batch_log()
            batch_log.record(batch_df, batch_id)
        assert len(batch_log.read().inputFiles()) <= 8
    assert [
        sum(tick_count for _, tick_count in values(batch_log.read(before=before)))
        for before in (None, 29)
    ] == [30, 29]


def test_await_all_stops_all_queries_when_one_fails(tmp_path, deliver):
    stream_df = deliver([make_trade("09:15")])
    outputs = {"sound": stream_df, "failing": stream_df.selectExpr("qty div 0")}
    queries = [
        start_query(
            df.writeStream.format("noop"), str(tmp_path / name), every="1 second"
        )
        for name, df in outputs.items()
    ]
    with pytest.raises(StreamingQueryException):
        await_all(queries)
    assert not any(query.isActive for query in queries)
