"""Tests for rerunning the batch monitors, backfill and bar store as their input grows or changes."""

from datetime import time
from pathlib import Path

import pytest

from tests.building import (
    FRIDAY,
    MONDAY,
    SATURDAY,
    THURSDAY,
    SimulatedCrash,
    make_timestamp,
    make_bar_ticks,
    baselines,
    build_feed_files,
    create_df,
    instruments,
    interrupt,
    create_lines_df,
    assign_row_numbers,
    make_order,
    raw_ticks,
    list_data_files,
    make_trade,
)
from tests.comparing import assert_same_rows, values
from ticksentry import MonitorRules, schemas
from ticksentry.jobs import file_sums
from ticksentry.jobs.bar_store import BarStore
from ticksentry.jobs.monitors import BasicMonitor, FullMonitor, backfill
from ticksentry.operators.bars import build_bars
from ticksentry.operators.signals import DuplicateKeyError
from ticksentry.sinks import ledger
from ticksentry.sinks.tables import StoredTable


def make_spike_ticks(num_buckets: int, **fields) -> list[dict]:
    """Build ticks for a 20-trade bar every five minutes from 10:00, each a spike at both bar intervals."""
    return [
        tick
        for i in range(num_buckets)
        for tick in make_bar_ticks(f"10:{i * 5:02}", trades=20, **fields)
    ]


def run(spark, monitor, ticks: list[dict], **options):
    return monitor.run(
        create_lines_df(spark, build_feed_files(ticks, clean=True)),
        instruments(spark),
        baselines(spark),
        **options,
    )


def test_rejects_unsupported_bar_interval():
    with pytest.raises(ValueError, match="1 or 5"):
        MonitorRules(minutes=2)


def test_full_monitor_processes_growing_files_without_duplicates(spark, tmp_path):
    monitor = FullMonitor(spark, str(tmp_path))
    assert run(
        spark, monitor, make_spike_ticks(4) + make_spike_ticks(2, day=FRIDAY)
    ).isEmpty()
    alerts_df = run(
        spark,
        monitor,
        make_spike_ticks(6) + make_spike_ticks(6, day=FRIDAY),
        day=THURSDAY,
    )
    assert values(alerts_df, "bucket_start", "repeat_count") == [
        (make_timestamp("10:15"), 4),
        (make_timestamp("10:20"), 5),
    ]
    assert (monitor.bars.read().count(), monitor.spikes.read().count()) == (6, 6)
    assert values(monitor.reports.read(), "session_date", "day_spikes") == [
        (THURSDAY, 5)
    ] * 5 + [(FRIDAY, 1)]

    assert run(spark, monitor, make_spike_ticks(6), cutoff=time(10, 15)).isEmpty()
    assert monitor.alerts.read().isEmpty()


def test_full_monitor_writes_nothing_on_duplicate_reference_keys(spark, tmp_path):
    duplicated_df = instruments(spark).union(instruments(spark))
    with pytest.raises(DuplicateKeyError):
        FullMonitor(spark, str(tmp_path)).run(
            create_lines_df(spark, build_feed_files(make_spike_ticks(2), True)),
            duplicated_df,
            baselines(spark),
        )
    assert not list_data_files(tmp_path)


def test_basic_monitor_reprocesses_only_files_that_have_grown(spark, tmp_path):
    other_feed_ticks = make_spike_ticks(2, feed_id=2)
    run(
        spark,
        BasicMonitor(spark, str(tmp_path)),
        make_spike_ticks(2) + other_feed_ticks,
    )
    initial_files = list_data_files(tmp_path)
    run(
        spark,
        BasicMonitor(spark, str(tmp_path)),
        make_spike_ticks(2) + other_feed_ticks,
    )
    assert list_data_files(tmp_path) == initial_files

    monitor = BasicMonitor(spark, str(tmp_path))
    flagged_df = run(
        spark,
        monitor,
        make_spike_ticks(2)
        + make_bar_ticks("10:10", trades=10)
        + make_bar_ticks("10:15")
        + other_feed_ticks,
    )
    assert values(flagged_df, "feed_id", "bucket_start") == [
        (1, make_timestamp("10:00")),
        (1, make_timestamp("10:05")),
        (2, make_timestamp("10:00")),
    ]
    assert monitor.bars.read().count() == 4
    assert {
        file for file in initial_files if file.parent.name == "feed_id=2"
    } < list_data_files(tmp_path)


def test_backfill_overwrites_only_sessions_in_date_range(spark, tmp_path):
    raw_df = raw_ticks(
        spark,
        [
            tick
            for day in (THURSDAY, FRIDAY, SATURDAY, MONDAY)
            for tick in make_spike_ticks(4, day=day)
        ],
    )

    def backfill_and_read(holidays: list[str], **date_range) -> list[tuple]:
        holidays_df = create_df(spark, schemas.HOLIDAYS, zip(holidays))
        backfill(
            raw_df,
            instruments(spark),
            baselines(spark),
            holidays_df,
            str(tmp_path),
            **date_range,
        )
        return values(spark.read.parquet(str(tmp_path)), "session_date", "minutes")

    assert backfill_and_read([]) == [
        (day, minutes) for day in (THURSDAY, FRIDAY, MONDAY) for minutes in (1, 5)
    ]
    thursday_files = list_data_files(Path(tmp_path, f"session_date={THURSDAY}"))
    corrected_rows = backfill_and_read(
        [str(THURSDAY), str(FRIDAY)], first_day=FRIDAY, last_day=SATURDAY
    )
    assert corrected_rows == [
        (day, minutes) for day in (THURSDAY, MONDAY) for minutes in (1, 5)
    ]
    assert thursday_files < list_data_files(tmp_path)


@pytest.mark.parametrize("failing", ["bars", "sums"])
def test_bar_store_completes_bars_across_increments_and_crashes(
    spark, tmp_path, monkeypatch, failing
):
    first_batch = [
        *make_bar_ticks("09:15"),
        *make_bar_ticks("09:16"),
        make_trade("09:16", price=101, qty=2),
        make_trade("09:17"),
        make_order("09:17", "B"),
    ]
    ticks = assign_row_numbers(
        [*first_batch, make_trade("09:16", price=102), make_order("09:17", "S")]
    )
    store = BarStore(str(tmp_path), instruments(spark))
    original_overwrite = StoredTable._overwrite
    store.apply(raw_ticks(spark, ticks[: len(first_batch)]))

    def overwrite_or_crash(table, *args, **kwargs):
        (interrupt if table.path.endswith(failing) else original_overwrite)(
            table, *args, **kwargs
        )

    remaining_df = raw_ticks(spark, ticks[len(first_batch) :])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "_overwrite", overwrite_or_crash)
        store.apply(remaining_df)
    store.apply(remaining_df)
    assert store.apply(remaining_df).isEmpty()
    assert_same_rows(
        store.bars.read(), build_bars(raw_ticks(spark, ticks), instruments(spark))
    )


def test_bar_store_upserts_only_affected_bars_when_gap_is_filled(spark, tmp_path):
    ticks = assign_row_numbers(make_spike_ticks(5))
    store = BarStore(str(tmp_path), instruments(spark))
    store.apply(raw_ticks(spark, ticks[:20] + ticks[50:]))
    changes = values(
        store.apply(raw_ticks(spark, ticks[15:70])), "bucket_start", "action"
    )
    assert changes == [
        (make_timestamp("10:00"), "updated"),
        (make_timestamp("10:05"), "inserted"),
        (make_timestamp("10:10"), "inserted"),
    ]
    assert_same_rows(
        store.bars.read(), build_bars(raw_ticks(spark, ticks), instruments(spark))
    )


def test_basic_monitor_reprocesses_file_when_cutoff_changes(spark, tmp_path):
    monitor = BasicMonitor(spark, str(tmp_path))
    cutoffs = (time(10, 10), None, time(10, 10))
    assert [
        run(spark, monitor, make_spike_ticks(6), cutoff=cutoff).count()
        for cutoff in cutoffs
    ] == [2, 5, 2]


def test_full_monitor_parses_only_new_lines_unless_existing_lines_change(
    spark, tmp_path, monkeypatch
):
    monitor = FullMonitor(spark, str(tmp_path))
    parsed_counts = []
    original_check_lines = file_sums.check_lines
    monkeypatch.setattr(
        file_sums,
        "check_lines",
        lambda df, feed_format: parsed_counts.append(df.count())
        or original_check_lines(df, feed_format),
    )
    monkeypatch.setattr(ledger, "FOLD_RUNS", 2)
    all_ticks = [*make_spike_ticks(6), make_trade(None)]
    versions = [
        all_ticks[:80],
        all_ticks,
        all_ticks,
        make_spike_ticks(5, qty=2),
        make_spike_ticks(6, qty=2),
    ]
    alert_quantities = [
        [qty for (qty,) in values(run(spark, monitor, ticks), "traded_qty")]
        for ticks in versions
    ]
    assert alert_quantities == [[], [20, 20], [20, 20], [40], [40, 40]]
    assert parsed_counts == [80, 53, 0, 110, 22]


@pytest.mark.parametrize("kind", [FullMonitor, BasicMonitor])
def test_monitor_quarantines_malformed_line_and_excludes_it_from_bars(
    spark, tmp_path, kind
):
    # The first line is intentionally malformed.
    monitor = kind(spark, str(tmp_path))
    ticks = [make_trade("10:00", qty="many"), *make_spike_ticks(2)]
    run(spark, monitor, ticks, cutoff=time(11))
    assert values(
        spark.read.parquet(monitor.quarantine_path), "line_no", "bad_field"
    ) == [(1, "qty")]
    assert values(monitor.bars.read(), "trade_count") == [(20,)]
