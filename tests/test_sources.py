"""Tests for reading landing files. All file contents, including the malformed lines, are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException

from tests.building import (
    FRIDAY,
    THURSDAY,
    build_feed_files,
    create_df,
    create_lines_df,
    raw_ticks,
    make_trade,
    write_files,
)
from tests.comparing import assert_same_rows, values
from ticksentry import schemas
from ticksentry.operators.ticks import clean_ticks
from ticksentry.sources.feed_lines import (
    CLEAN_FORMAT,
    RAW_FORMAT,
    check_lines,
    select_valid_rows,
)
from ticksentry.sources.list_files import (
    read_baselines,
    read_holidays,
    read_instruments,
)
from ticksentry.sources.list_updates import BASELINE_UPDATES, validate_updates
from ticksentry.sources.text_files import read_feed_files, read_lines


def test_malformed_raw_line_gets_first_matching_rejection_reason(spark):
    expected_errors = {
        "1,,,,,,,,,,,": (None, None),
        "2.0,a,b,c,2,T,5,x,y,22,100,3\r": (None, None),
        "\r": ("blank", None),
        ",1,2": ("field_count", None),
        ",a,b,c,x,T,5,x,y,22,100,3": ("no_row_no", None),
        "3,a,b,c,3,T,soon,x,y,22,1.5,3": ("bad_integer", "ts_ns"),
        "4,a,b,c,4,T,5,x,y,22,100,3\r\r": ("bad_integer", "qty"),
    }
    lines_df = create_lines_df(
        spark, {"DUMP_20240125_073001.csv": list(expected_errors), "notes.txt": [""]}
    )
    actual = values(check_lines(lines_df, RAW_FORMAT), "line", "reason", "bad_field")
    assert {
        line: (reason, field) for line, reason, field in actual
    } == expected_errors | {"": ("stray_file", None)}


def test_invalid_timestamp_is_rejected_instead_of_parsed_as_null(spark):
    lines = ["1,T,a,b,22,100,3,", "2,T,a,b,22,100,3,2024-02-30 09:15:00"]
    validated_df = check_lines(
        create_lines_df(spark, {"DUMP_20240125_073001.csv_Clean": lines}), CLEAN_FORMAT
    )
    assert values(validated_df, "line_no", "reason") == [(1, None), (2, "bad_time")]


def test_update_lines_are_parsed_using_file_header(spark, either_scale):
    expected_reasons = {
        '3.50,"A,""A""",fine,-12': None,
        ",B ,,\r": None,
        "": "blank",
        '1,"C,x,2': "bad_quoting",
        "1,D,x,2,3": "field_count",
        "1,,x,2": "bad_value",
        "n/a,E,x,2": "bad_value",
    }
    files = {
        "baselines_20240125_1.csv": [
            "normean_trd,Stock,Remark,normean_quantity",
            *expected_reasons,
        ],
        "baselines_20240125_2.csv": [
            "Stock,Stock,normean_trd,normean_quantity",
            "F,F,1,1",
        ],
        "baselines_20240125_03.csv": ["Stock,normean_trd,normean_quantity"],
    }
    validated_df = validate_updates(create_lines_df(spark, files), BASELINE_UPDATES)
    bad_header_reasons = dict.fromkeys(files["baselines_20240125_2.csv"], "bad_header")
    bad_filename_reasons = dict.fromkeys(
        files["baselines_20240125_03.csv"], "stray_file"
    )
    assert (
        dict(values(validated_df, "line", "reason"))
        == expected_reasons | bad_header_reasons | bad_filename_reasons
    )
    assert values(select_valid_rows(validated_df), *schemas.BASELINES.names) == [
        ('A,"A"', -12.0, 3.5),
        ("B ", None, None),
    ]


def test_lines_are_numbered_across_file_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 1}
    )
    files = {
        "a.txt": ["" if i % 9 == 0 else f"é{i}\r" for i in range(400)],
        "b [1]+.txt": ["only"],
    }
    assert_same_rows(
        read_lines(spark, write_files(tmp_path / "landed files", files)),
        create_lines_df(spark, files),
    )


def test_feed_files_are_filtered_by_format_and_date(spark, tmp_path):
    ticks = [
        make_trade("09:15:00.123456789"),
        make_trade(None, feed_id=2, price=None),
        make_trade("09:16", day=FRIDAY),
    ]
    unrecognized_files = {"DUMP_20240125_old.csv": ["junk"]}
    input_dir = write_files(
        tmp_path,
        build_feed_files(ticks)
        | build_feed_files(ticks, clean=True)
        | unrecognized_files,
    )
    assert_same_rows(
        read_feed_files(spark, input_dir, RAW_FORMAT), raw_ticks(spark, ticks)
    )
    thursday_df = clean_ticks(raw_ticks(spark, ticks[:2])).drop("row_no")
    assert_same_rows(
        read_feed_files(spark, input_dir, CLEAN_FORMAT, THURSDAY), thursday_df
    )


def test_read_fails_on_malformed_line_unless_quarantine_path_is_set(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        build_feed_files([make_trade("09:15"), make_trade("09:15", price=1.5)]),
    )
    assert (
        read_feed_files(
            spark, input_dir, RAW_FORMAT, quarantine_path=f"{input_dir}/unsound"
        ).count()
        == 1
    )
    assert values(spark.read.parquet(f"{input_dir}/unsound"), "line_no", "reason") == [
        (2, "bad_integer")
    ]
    with pytest.raises(SparkRuntimeException, match="bad_integer"):
        read_feed_files(spark, input_dir, RAW_FORMAT).collect()


def test_empty_directory_returns_no_rows_and_missing_directory_raises(spark, tmp_path):
    assert read_lines(spark, str(tmp_path)).isEmpty()
    assert read_feed_files(spark, str(tmp_path), CLEAN_FORMAT).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path / "missing"))


def test_reference_columns_are_resolved_by_name(spark, tmp_path):
    files = {
        "instruments.csv": ["Symbol,Lot,token", '"A,""A""",5,22.0'],
        "baselines.csv": ["normean_trd,Stock,normean_quantity", "3.5,AAA ,"],
        "holidays.csv": ["Reason,Holiday", 'closed,"January 5, 2024"'],
    }
    input_dir = write_files(tmp_path, files)
    assert values(read_instruments(spark, f"{input_dir}/instruments.csv")) == [
        (22, 'A,"A"')
    ]
    assert values(read_baselines(spark, f"{input_dir}/baselines.csv")) == [
        ("AAA ", None, 3.5)
    ]
    assert values(read_holidays(spark, f"{input_dir}/holidays.csv")) == [
        ("January 5, 2024",)
    ]


def test_reads_reference_table_from_parquet(spark, tmp_path):
    create_df(spark, "symbol string, token long", [("AAA", 22)]).write.parquet(
        str(tmp_path / "list")
    )
    assert values(read_instruments(spark, str(tmp_path / "list"))) == [(22, "AAA")]


def test_unparseable_reference_value_fails_load(spark, tmp_path):
    input_dir = write_files(tmp_path, {"instruments.csv": ["token,Symbol", "x1,AAA"]})
    with pytest.raises(SparkRuntimeException, match="unreadable token: x1"):
        read_instruments(spark, input_dir).collect()
