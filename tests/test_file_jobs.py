"""Tests for feed file loads and exports, and for reference table upserts. Malformed lines are synthetic."""

from pathlib import Path

import pytest

from tests.building import (
    FRIDAY,
    THURSDAY,
    build_feed_files,
    create_df,
    instruments,
    create_lines_df,
    make_order,
    raw_ticks,
    list_data_files,
    make_trade,
)
from tests.comparing import assert_same_rows, run_named_sql, values
from ticksentry import schemas
from ticksentry.jobs import feed_files as jobs
from ticksentry.jobs.lists import StoredList, export_baselines
from ticksentry.operators.signals import DuplicateKeyError
from ticksentry.operators.ticks import clean_ticks
from ticksentry.sources.dataset import Dataset
from ticksentry.sources.feed_lines import CLEAN_FORMAT
from ticksentry.sources.list_files import read_baselines, read_instruments
from ticksentry.sources.list_updates import INSTRUMENT_UPDATES
from ticksentry.sources.text_files import read_feed_files, read_lines


@pytest.mark.parametrize(
    ("load", "clean", "loaded"),
    [(jobs.load_raw, False, [1, 4]), (jobs.load_clean, True, [1, 2, 4])],
)
def test_reloading_appended_file_adds_only_new_lines(
    spark, tmp_path, load, clean, loaded
):
    ticks = [
        make_trade("09:15"),
        make_order("09:15", "B", msg_type="M"),
        make_trade("09:16", price=1.5),
        make_trade("09:17"),
    ]
    for line_count in (3, 4):
        loaded_df = load(
            create_lines_df(spark, build_feed_files(ticks[:line_count], clean)),
            str(tmp_path / "ticks"),
            str(tmp_path / "unsound"),
        )
    assert values(loaded_df, "line_no") == list(zip(loaded))
    assert values(
        spark.read.parquet(str(tmp_path / "unsound")), "line_no", "bad_field"
    ) == [(3, "price")]


def test_export_preserves_line_order_across_part_files(
    spark, tmp_path, hostile_dir, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    raw_df = Dataset(spark, hostile_dir).raw_ticks
    jobs.export_clean(raw_df, str(tmp_path))
    expected = {}
    for file_name, _, line in sorted(
        tuple(row.values()) for row in run_named_sql(hostile_dir, "export_clean_files")
    ):
        expected.setdefault(file_name, []).append(f"{line}\n".encode())
    actual = {}
    for part_file in sorted(list_data_files(tmp_path)):
        actual.setdefault(part_file.parent.name, []).append(part_file.read_bytes())
    assert min(map(len, actual.values())) > 1
    assert {file_name: b"".join(parts) for file_name, parts in actual.items()} == {
        file_name: b"".join(lines) for file_name, lines in expected.items()
    }


def test_export_overwrites_only_exported_sessions_and_round_trips(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "PART_LINES", 3)
    thursday_ticks = [
        *[make_trade("09:15:00.000000001", row_no=1, seq_no=1)] * 7,
        make_trade(None, price=None),
    ]
    friday_ticks = [make_trade("09:15", day=FRIDAY)]
    jobs.export_clean(
        raw_ticks(
            spark, [make_trade("11:00"), make_trade("11:00", feed_id=2), *friday_ticks]
        ),
        str(tmp_path),
    )
    jobs.export_clean(raw_ticks(spark, thursday_ticks), str(tmp_path))
    raw_df = raw_ticks(spark, thursday_ticks + friday_ticks)
    assert_same_rows(
        read_feed_files(spark, str(tmp_path), CLEAN_FORMAT),
        clean_ticks(raw_df).drop("row_no"),
    )
    assert_same_rows(
        read_lines(spark, str(tmp_path)), jobs.read_export(spark, str(tmp_path))
    )
    file_names = {path.name for path in tmp_path.glob("DUMP_*.csv_Clean")}
    assert file_names == {
        "DUMP_20240125_073001.csv_Clean",
        "DUMP_20240126_073001.csv_Clean",
    }


def upsert_file(
    reference_table: StoredList, base_dir: Path, file_name: str, *data_lines: str
) -> list[tuple]:
    update_df = create_lines_df(
        reference_table.table.spark, {file_name: ["Symbol,token", *data_lines]}
    )
    return values(
        reference_table.upsert(update_df, str(base_dir / "quarantine")).filter(
            "changed"
        ),
        "token",
    )


def test_upsert_is_idempotent_and_ignores_stale_updates(spark, tmp_path):
    reference_table = StoredList(spark, str(tmp_path / "list"), INSTRUMENT_UPDATES)
    reference_table.start_from(instruments(spark))
    friday_update = (
        "instruments_20240126_1.csv",
        "OLD,22",
        "NEW,22.0",
        "CCC,30",
        "torn",
    )
    assert upsert_file(reference_table, tmp_path, *friday_update) == [(22,), (30,)]
    assert upsert_file(reference_table, tmp_path, *friday_update) == []
    assert upsert_file(
        reference_table, tmp_path, "instruments_20240125_1.csv", "LATE,22", "LATE,25"
    ) == [(25,)]
    assert values(reference_table.table.read()) == [
        (22, "NEW", FRIDAY, 1, 3),
        (25, "LATE", THURSDAY, 1, 3),
        (30, "CCC", FRIDAY, 1, 4),
    ]
    assert read_instruments(spark, reference_table.table.path).count() == 3
    assert values(spark.read.parquet(str(tmp_path / "quarantine")), "line") == [
        ("torn",)
    ]


def test_earlier_file_from_same_day_does_not_overwrite_later_file(spark, tmp_path):
    reference_table = StoredList(spark, str(tmp_path / "list"), INSTRUMENT_UPDATES)
    assert upsert_file(
        reference_table, tmp_path, "instruments_20240126_10.csv", "NEW,22"
    ) == [(22,)]
    assert (
        upsert_file(reference_table, tmp_path, "instruments_20240126_9.csv", "OLD,22")
        == []
    )


def test_update_file_with_invalid_name_is_quarantined(spark, tmp_path):
    reference_table = StoredList(spark, str(tmp_path / "list"), INSTRUMENT_UPDATES)
    assert (
        upsert_file(reference_table, tmp_path, "Instruments_20240126_1.csv", "NEW,22")
        == []
    )
    assert (
        values(spark.read.parquet(str(tmp_path / "quarantine")), "reason")
        == [("stray_file",)] * 2
    )


def test_upsert_rejects_table_with_duplicate_keys(spark, tmp_path):
    reference_table = StoredList(spark, str(tmp_path / "list"), INSTRUMENT_UPDATES)
    reference_table.start_from(instruments(spark).union(instruments(spark)))
    with pytest.raises(DuplicateKeyError):
        upsert_file(reference_table, tmp_path, "instruments_20240126_1.csv", "CCC,30")
    assert reference_table.table.read().filter("token = 30").isEmpty()


def test_exported_baselines_round_trip_without_scientific_notation(spark, tmp_path):
    baselines_df = create_df(
        spark, schemas.BASELINES, [(' A,"A" ', 1e15 / 3, 1 / 3000), ("B", None, 0.0)]
    )
    export_baselines(baselines_df, str(tmp_path))
    assert_same_rows(read_baselines(spark, str(tmp_path)), baselines_df)
    (csv_file,) = list_data_files(tmp_path)
    assert csv_file.read_text().startswith("Stock,normean_quantity,normean_trd\n")
    assert "E" not in csv_file.read_text()
