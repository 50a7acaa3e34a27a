"""Tests for stored tables and the scratch workspace across reruns, failures and restarts."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.building import (
    FRIDAY,
    MONDAY,
    THURSDAY,
    SimulatedCrash,
    make_timestamp,
    create_df,
    interrupt,
    list_data_files,
)
from tests.comparing import assert_same_rows, values
from ticksentry import schemas
from ticksentry.session import run_concurrently
from ticksentry.sinks.tables import StoredTable, csv_table
from ticksentry.workspace import (
    fresh_folder,
    materialize,
    scratch_scope,
    get_shared_root,
)

SCHEMA = schemas.build_schema(session_date=schemas.DATE, value=schemas.LONG)
INITIAL_ROWS = [(THURSDAY, 1), (FRIDAY, 2), (MONDAY, 3)]


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "a table"), SCHEMA)
    assert stored_table.read().isEmpty()
    stored_table.append(create_df(spark, SCHEMA, INITIAL_ROWS))
    return stored_table


def double_thursday_values(table: StoredTable):
    return table.read([THURSDAY]).selectExpr("session_date", "value * 2 AS value")


def test_replace_preserves_other_partitions(spark, table):
    monday_files = list_data_files(Path(table.path, f"session_date={MONDAY}"))
    table.replace(create_df(spark, SCHEMA, [(THURSDAY, 7), (THURSDAY, 8)]))
    assert values(table.read()) == [(THURSDAY, 7), (THURSDAY, 8), *INITIAL_ROWS[1:]]
    assert monday_files < list_data_files(table.path)


def test_append_does_not_commit_stale_task_output_from_killed_job(spark, table):
    stale_task_path = (
        f"{table.path}/_temporary/0/task_1_0001_m_000000/session_date={THURSDAY}"
    )
    create_df(spark, "value long", [(99,)]).write.parquet(stale_task_path)
    table.append(create_df(spark, SCHEMA, [(THURSDAY, 7)]))
    assert values(table.read([THURSDAY])) == [(THURSDAY, 1), (THURSDAY, 7)]


def test_replace_days_clears_requested_day_with_no_new_rows(spark, table):
    table.replace_days(create_df(spark, SCHEMA, [(THURSDAY, 7)]), [THURSDAY, FRIDAY])
    assert values(table.read()) == [(THURSDAY, 7), (MONDAY, 3)]


def test_replace_preserves_unrelated_files_in_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    table = StoredTable(spark, str(tmp_path), SCHEMA, partition_by=())
    for row in INITIAL_ROWS[:2]:
        table.replace(create_df(spark, SCHEMA, [row]))
    assert values(table.read()) == [INITIAL_ROWS[1]]
    assert (tmp_path / "notes.txt").exists()


def test_rewrite_can_read_the_partition_it_overwrites(table):
    table.rewrite(double_thursday_values(table))
    assert values(table.read()) == [(THURSDAY, 2), *INITIAL_ROWS[1:]]
    assert len(list_data_files(table.path)) == len(INITIAL_ROWS)


def test_rewrite_is_not_committed_if_verification_fails(table):
    with pytest.raises(SimulatedCrash):
        table.rewrite(double_thursday_values(table), verify=interrupt)
    table.recover()
    assert values(table.read()) == INITIAL_ROWS
    assert len(list_data_files(table.path)) == len(INITIAL_ROWS)


def test_rewrite_interrupted_during_swap_is_completed_exactly_once(
    spark, table, monkeypatch
):
    def delete_old_files_and_crash(*args, **kwargs):
        for file in list_data_files(Path(table.path, f"session_date={THURSDAY}")):
            file.unlink()
        interrupt()

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "_overwrite", delete_old_files_and_crash)
        table.rewrite(double_thursday_values(table))
    table.append(create_df(spark, SCHEMA, [(THURSDAY, 9)]))
    table.recover()
    assert values(table.read([THURSDAY])) == [(THURSDAY, 2), (THURSDAY, 9)]


@pytest.mark.parametrize("header", [True, False])
def test_bars_round_trip_through_csv(spark, tmp_path, header):
    symbols = [" A,A ", 'B"B', "Ç\nC", "", None]
    bars_df = create_df(
        spark,
        schemas.BARS,
        [
            (THURSDAY, make_timestamp("09:15"), 22, symbol, 1, 0, None, 1, 1)
            for symbol in symbols
        ],
    )
    table = csv_table(spark, str(tmp_path), schemas.BARS, header)
    table.replace(bars_df)
    assert_same_rows(table.read(), bars_df)
    (file,) = list_data_files(tmp_path)
    assert file.read_text().startswith(
        "bucket_start,token" if header else "2024-01-25 09:15:00,22"
    )


def test_scratch_scope_deletes_only_directories_created_within_it(spark):
    outer_df = materialize(spark.range(3))
    dirs_before = set(Path(get_shared_root(spark)).iterdir())
    with scratch_scope():
        run_concurrently(
            spark, lambda: materialize(outer_df), lambda: fresh_folder(spark, "test")
        )
        assert len(set(Path(get_shared_root(spark)).iterdir()) - dirs_before) == 2
    assert set(Path(get_shared_root(spark)).iterdir()) == dirs_before
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(SimulatedCrash):
        run_concurrently(
            spark, interrupt, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
