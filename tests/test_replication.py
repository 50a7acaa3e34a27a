"""Tests for feed replication and replica maintenance, including crash recovery at each step."""

from datetime import time
from pathlib import Path

import pytest

from tests.building import (
    FRIDAY,
    MONDAY,
    SATURDAY,
    THURSDAY,
    SimulatedCrash,
    build_feed_files,
    create_df,
    interrupt,
    write_landing_batch,
    create_lines_df,
    assign_row_numbers,
    make_order,
    raw_ticks,
    list_data_files,
    make_trade,
)
from tests.comparing import assert_same_rows, values
from tests.test_live import delete_last_commits
from ticksentry import filesystem, schemas
from ticksentry.jobs import archive, replication
from ticksentry.operators.ticks import clean_ticks
from ticksentry.sinks.tables import StoredTable
from ticksentry.streaming.ingest import TickIngestJob
from ticksentry.streaming.live import append_batches, append_stream, read_parquet_stream
from ticksentry.workspace import fresh_folder

SOURCE_TICKS = assign_row_numbers(
    [
        make_trade("09:15"),
        make_order("09:16", "B", msg_type="M"),
        make_trade(None, feed_id=2),
        make_trade("09:17"),
    ]
)
MULTI_DAY_TICKS = [
    make_trade(time_of_day, day=day)
    for day in (THURSDAY, FRIDAY, SATURDAY, MONDAY)
    for time_of_day in ("15:31:00", "15:31:01")
]


class ReplicationHarness:
    """Runs incremental replication with the source and all tables under one directory."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.source = base_dir / "source"
        self.raw = replication.raw_table(spark, str(base_dir / "raw"))
        self.clean = replication.clean_table(spark, str(base_dir / "clean"))
        self.marks = replication.checkpoint_table(spark, str(base_dir / "marks"))

    def run(self, new_rows: list[dict], **options) -> list:
        paths = (
            write_landing_batch(self.source, new_rows),
            self.raw.path,
            self.clean.path,
            self.marks.path,
        )
        return replication.copy_increments(self.spark, *paths, **options)

    def assert_holds(self, expected_rows: list[dict]) -> None:
        assert_same_rows(self.raw.read(), raw_ticks(self.spark, expected_rows))
        assert_same_rows(
            self.clean.read(), clean_ticks(raw_ticks(self.spark, expected_rows))
        )


@pytest.fixture
def replica(spark):
    return replication.raw_table(spark, fresh_folder(spark, "replica"))


def test_increments_are_disjoint_and_complete(spark, tmp_path):
    harness = ReplicationHarness(spark, tmp_path)
    assert [harness.run(rows) for rows in (SOURCE_TICKS[:2], SOURCE_TICKS[2:], [])] == [
        [THURSDAY],
        [THURSDAY],
        [],
    ]
    assert harness.run([{**SOURCE_TICKS[0], "row_no": 9}], since=FRIDAY) == []
    harness.assert_holds(SOURCE_TICKS)
    assert values(harness.marks.read(), "feed_id", "row_no") == [(1, 2), (1, 3), (2, 1)]


@pytest.mark.parametrize("failing", ["raw", "clean", "marks"])
def test_crash_at_any_write_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, failing
):
    harness = ReplicationHarness(spark, tmp_path)
    original_append = StoredTable.append

    def append_or_crash(table, *args, **kwargs):
        (interrupt if table.path.endswith(failing) else original_append)(
            table, *args, **kwargs
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "append", append_or_crash)
        harness.run([SOURCE_TICKS[0], *SOURCE_TICKS[:3]])
    assert harness.marks.read().isEmpty()
    harness.run(SOURCE_TICKS[3:])
    harness.assert_holds([SOURCE_TICKS[0], *SOURCE_TICKS])


def test_daily_runs_skip_non_trading_days_and_retain_one_raw_day(
    spark, tmp_path, replica
):
    source_df = raw_ticks(spark, MULTI_DAY_TICKS)
    holidays_df = create_df(spark, schemas.HOLIDAYS, [("01/26/2024",)])
    for day, retained_day in zip(
        (THURSDAY, FRIDAY, SATURDAY, MONDAY, MONDAY), [THURSDAY] * 3 + [MONDAY] * 2
    ):
        replication.copy_days(source_df, holidays_df, replica, str(tmp_path), [day])
        assert values(replica.read(), "session_date", "row_no") == [(retained_day, 1)]
    clean_table = replication.clean_table(spark, str(tmp_path))
    assert values(clean_table.read(), "session_date", "row_no") == [
        (THURSDAY, 1),
        (MONDAY, 1),
    ]

    replication.copy_days(
        source_df, holidays_df, replica, str(tmp_path), [MONDAY], cutoff=time(23, 31)
    )
    assert (replica.read().count(), clean_table.read().count()) == (2, 3)


def test_retention_deletes_only_expired_partitions(spark, replica):
    replica.replace(raw_ticks(spark, MULTI_DAY_TICKS))
    table_dir = replica.path.removeprefix("file:")
    retained_files = {
        file
        for day in (SATURDAY, MONDAY)
        for file in list_data_files(Path(table_dir, f"session_date={day}"))
    }
    report_df = archive.expire(replica, as_of=MONDAY, keep_days=3)
    assert values(report_df, "session_date", "expired", "rows_after") == [
        (THURSDAY, True, 0),
        (FRIDAY, True, 0),
        (SATURDAY, False, 2),
        (MONDAY, False, 2),
    ]
    assert (
        archive.expire(replica, as_of=MONDAY, keep_days=3).filter("expired").isEmpty()
    )
    assert list_data_files(table_dir) == retained_files
    with pytest.raises(ValueError, match="at least 1"):
        archive.expire(replica, as_of=MONDAY, keep_days=0)


@pytest.fixture
def fragmented(spark, tmp_path):
    table = replication.raw_table(spark, str(tmp_path / "raw"))
    for increment in (
        SOURCE_TICKS[:2],
        SOURCE_TICKS[1:],
        [make_trade("09:15", day=FRIDAY)],
    ):
        table.append(raw_ticks(spark, increment))
    return table


def test_compaction_deduplicates_and_writes_one_file_per_feed(spark, fragmented):
    friday_files = list_data_files(Path(fragmented.path, f"session_date={FRIDAY}"))
    for rows_before in (4, 3):
        report_df = archive.compact(fragmented, [THURSDAY])
        assert values(report_df, "feed_id", "rows_before", "rows_after") == [
            (1, rows_before, 3),
            (2, 1, 1),
        ]
    assert_same_rows(fragmented.read([THURSDAY]), raw_ticks(spark, SOURCE_TICKS))
    assert len(list_data_files(fragmented.path) - friday_files) == 2


def test_compaction_keeps_original_files_if_verification_fails(fragmented, monkeypatch):
    files_before = list_data_files(fragmented.path)
    monkeypatch.setattr(
        archive,
        "distinct_rows",
        lambda df, by_feed: df.distinct().withColumn("qty", df.qty + 1),
    )
    with pytest.raises(archive.VerificationError):
        archive.compact(fragmented)
    assert list_data_files(fragmented.path) == files_before


def test_upsert_fills_gaps_and_updates_rows_idempotently(spark, tmp_path):
    table = replication.raw_table(spark, str(tmp_path / "raw"))
    table.append(
        raw_ticks(
            spark, [SOURCE_TICKS[0], SOURCE_TICKS[3], make_trade("09:15", day=FRIDAY)]
        )
    )
    friday_files = list_data_files(Path(table.path, f"session_date={FRIDAY}"))
    # The last line is intentionally malformed.
    incoming_ticks = [
        *SOURCE_TICKS[:2],
        {**SOURCE_TICKS[3], "qty": 8},
        {**SOURCE_TICKS[3], "qty": 9},
        {**SOURCE_TICKS[3], "qty": "many"},
    ]

    def run_upsert() -> list[tuple]:
        report_df = archive.upsert_raw_files(
            table,
            create_lines_df(spark, build_feed_files(incoming_ticks)),
            str(tmp_path / "quarantine"),
        )
        return values(report_df, "inserted", "updated", "unchanged")

    assert run_upsert() == [(1, 1, 1)]
    files_after_upsert = list_data_files(table.path)
    assert run_upsert() == [(0, 0, 3)]
    assert friday_files < files_after_upsert == list_data_files(table.path)
    assert values(table.read([THURSDAY]), "row_no", "qty") == [(1, 1), (2, 1), (3, 9)]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1


def test_catch_up_run_matches_daily_runs(spark, tmp_path):
    source_df = raw_ticks(spark, MULTI_DAY_TICKS)
    holidays_df = create_df(spark, schemas.HOLIDAYS, [])
    days = (THURSDAY, FRIDAY, SATURDAY, MONDAY)
    results = []
    for name, runs in {"daily": [[day] for day in days], "at once": [days]}.items():
        replica = replication.raw_table(spark, f"{tmp_path}/{name}/raw")
        clean_path = f"{tmp_path}/{name}/clean"
        for run_days in runs:
            replication.copy_days(source_df, holidays_df, replica, clean_path, run_days)
        results.append(
            (
                values(replica.read()),
                values(replication.clean_table(spark, clean_path).read()),
            )
        )
    assert results[0] == results[1]


def test_incremental_copy_respects_holidays_cutoff_and_retention(spark, tmp_path):
    harness = ReplicationHarness(spark, tmp_path)
    holidays_df = create_df(spark, schemas.HOLIDAYS, [("01/26/2024",)])
    assert harness.run(
        assign_row_numbers(MULTI_DAY_TICKS),
        holidays=holidays_df,
        cutoff=time(15, 31),
        keep_days=1,
    ) == [THURSDAY, MONDAY]
    assert values(harness.raw.read(), "session_date", "row_no") == [(MONDAY, 1)]
    assert values(harness.clean.read(), "session_date", "row_no") == [
        (THURSDAY, 1),
        (MONDAY, 1),
    ]


def test_files_not_owned_by_run_expire_but_are_not_deleted_or_reported_as_freed(
    fragmented,
):
    files_before = list_data_files(fragmented.path)
    thursday_path = f"file:{fragmented.path}/session_date={THURSDAY}"
    report_df = (
        archive.expire(fragmented)
        .filter("feed_id = 1")
        .select("session_date", "rows_after", "unfreed_folder")
    )
    assert values(report_df) == [(THURSDAY, 0, thursday_path), (FRIDAY, 1, None)]
    assert values(archive.expire(fragmented), "session_date", "expired") == [
        (FRIDAY, False)
    ]
    assert list_data_files(fragmented.path) == files_before


def test_replica_supports_ingest_compaction_upsert_and_expiry(spark, tmp_path):
    ingest_job = TickIngestJob(spark, str(tmp_path))
    friday_ticks = assign_row_numbers([make_trade("09:15", day=FRIDAY)])

    def assert_raw_rows(expected_rows: list[dict]) -> None:
        assert_same_rows(ingest_job.raw.read(), raw_ticks(spark, expected_rows))

    ingest_job.catch_up(
        read_parquet_stream(
            spark,
            write_landing_batch(
                tmp_path / "landing",
                [SOURCE_TICKS[0], SOURCE_TICKS[0], SOURCE_TICKS[2]],
            ),
        )
    )
    assert_raw_rows([SOURCE_TICKS[0], SOURCE_TICKS[0], SOURCE_TICKS[2]])
    archive.compact(ingest_job.raw)
    assert_raw_rows([SOURCE_TICKS[0], SOURCE_TICKS[2]])
    delete_last_commits(tmp_path)
    ingest_job.catch_up(
        read_parquet_stream(
            spark,
            write_landing_batch(tmp_path / "landing", [SOURCE_TICKS[3], *friday_ticks]),
        )
    )
    assert_raw_rows([SOURCE_TICKS[0], *SOURCE_TICKS[2:], *friday_ticks])
    archive.upsert_raw_files(
        ingest_job.raw,
        create_lines_df(spark, build_feed_files(SOURCE_TICKS[:2])),
        str(tmp_path / "quarantine"),
    )
    assert_raw_rows(SOURCE_TICKS + friday_ticks)
    archive.expire(ingest_job.raw)
    assert_raw_rows(friday_ticks)
    assert archive.upsert_raw_files(
        ingest_job.raw,
        create_lines_df(spark, build_feed_files(SOURCE_TICKS)),
        str(tmp_path / "quarantine"),
    ).isEmpty()


def test_partially_written_batch_is_completed_without_duplicates(
    spark, replica, monkeypatch
):
    move_side_effects = iter([filesystem.move, interrupt])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            filesystem, "move", lambda *paths: next(move_side_effects)(*paths)
        )
        replica.append_once(raw_ticks(spark, SOURCE_TICKS), "batch")
    for _ in range(2):
        replica.append_once(raw_ticks(spark, SOURCE_TICKS), "batch")
        assert_same_rows(replica.read(), raw_ticks(spark, SOURCE_TICKS))


def test_batches_from_new_checkpoint_are_not_skipped_as_replays(
    spark, tmp_path, replica
):
    for name in ("first", "second"):
        stream_df = read_parquet_stream(
            spark, write_landing_batch(tmp_path / name / "landing", SOURCE_TICKS)
        )
        append_batches(
            stream_df, replica, str(tmp_path / name / "checkpoint"), None
        ).awaitTermination()
    assert_same_rows(replica.read(), raw_ticks(spark, SOURCE_TICKS + SOURCE_TICKS))


def test_compaction_rejects_spark_file_sink_directory(spark, tmp_path, replica):
    stream_df = read_parquet_stream(
        spark, write_landing_batch(tmp_path / "landing", SOURCE_TICKS)
    )
    append_stream(
        stream_df, replica, str(tmp_path / "checkpoint"), None
    ).awaitTermination()
    with pytest.raises(RuntimeError, match="file sink"):
        archive.compact(replica)
