"""Unit tests for column expressions. Malformed input strings are synthetic."""

import csv
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.building import make_timestamp, to_feed_nanos, create_df
from tests.comparing import collect_records
from ticksentry.functions import arithmetic, bitmaps, clock, csv_text, fields
from ticksentry.functions.file_names import CLEAN_FILES, RAW_FILES

MAX_LONG = 2**63 - 1


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(column_fn, data_type: str, inputs) -> dict:
        input_df = create_df(
            spark, f"input {data_type}", [(value,) for value in inputs]
        )
        return dict(
            zip(
                inputs,
                [
                    row["out"]
                    for row in collect_records(
                        input_df.select(column_fn(F.col("input")).alias("out"))
                    )
                ],
            )
        )

    return evaluate_expression


def test_floor_div_matches_python_across_signs_and_magnitudes(spark):
    numbers = [0, 1, -1, 7, -7, 1000, 2**53 + 1, MAX_LONG, -MAX_LONG]
    pairs_df = create_df(spark, "a long, b long", product(numbers, numbers))
    quotients = {
        "by_column": arithmetic.floor_div("a", "b"),
        "by_constant": arithmetic.floor_div("a", 7),
    }
    for row in collect_records(pairs_df.withColumns(quotients)):
        assert row["by_column"] == (row["a"] // row["b"] if row["b"] else None)
        assert row["by_constant"] == row["a"] // 7


def test_weighted_price_is_exact_beyond_64_bits(spark):
    cases_df = create_df(
        spark,
        "price long, qty long, total long",
        product([2**62 + 1, -(2**62), 5], [2**40], [2**40 + 1, 0]),
    )
    vwap = arithmetic.weighted_price(
        arithmetic.to_decimal("price") * arithmetic.to_decimal("qty"), "total"
    )
    for row in collect_records(cases_df.withColumn("vwap", vwap)):
        assert row["vwap"] == (
            row["price"] * row["qty"] // row["total"] if row["total"] else None
        )


def test_magnitude_band_is_monotonic(evaluate):
    sorted_inputs = [-1e300, -5.0, -1.0, -5e-324, 0.0, 5e-324, 0.5, 1.0, 1.1, 1e300]
    bands = list(evaluate(arithmetic.magnitude_band, "double", sorted_inputs).values())
    assert bands == sorted(set(bands))


def test_from_feed_epoch_rounds_down_to_microseconds(evaluate):
    expected = {
        0: datetime(1980, 1, 1),
        -1: datetime(1979, 12, 31, 23, 59, 59, 999_999),
        to_feed_nanos("09:15:59.999999999"): make_timestamp("09:15:59.999999"),
        None: None,
    }
    assert evaluate(clock.from_feed_epoch, "long", expected) == expected


def test_format_feed_time_preserves_nanosecond_precision(evaluate):
    expected = {
        0: "1980-01-01 00:00:00.000000000",
        -1: "1979-12-31 23:59:59.999999999",
        to_feed_nanos("09:05:07.000000042"): "2024-01-25 09:05:07.000000042",
        MAX_LONG: "2272-04-10 23:47:16.854775807",
        None: None,
    }
    assert evaluate(clock.format_feed_time, "long", expected) == expected


@pytest.mark.parametrize(
    ("minutes", "starts"), [(1, ["09:19", "09:20"]), (5, ["09:15", "09:20"])]
)
def test_time_bucket_includes_start_and_excludes_end(evaluate, minutes, starts):
    timestamps = [make_timestamp("09:19:59.999999"), make_timestamp("09:20")]
    buckets = evaluate(
        lambda timestamp: clock.time_bucket(timestamp, minutes), "timestamp", timestamps
    )
    assert list(buckets.values()) == [make_timestamp(start) for start in starts]


@pytest.mark.parametrize("minutes", [0, 2, 15, -1, "1", None])
def test_time_bucket_rejects_unsupported_intervals(spark, minutes):
    with pytest.raises(ValueError, match="1 or 5"):
        clock.time_bucket("event_time", minutes)


@pytest.mark.parametrize(
    ("parser", "accepted", "refused"),
    [
        (
            fields.parse_token,
            {"22": 22, "22.0": 22, "007": 7, "9" * 18: 10**18 - 1},
            [
                "",
                " 22",
                "22 ",
                "22\n",
                "+22",
                "-22",
                "22.00",
                "22.",
                "2e1",
                "٢٢",
                "1" * 19,
                "B",
            ],
        ),
        (
            fields.parse_integer,
            {
                "-5.0": -5,
                "0" * 30 + "1": 1,
                str(MAX_LONG): MAX_LONG,
                str(-MAX_LONG - 1): -MAX_LONG - 1,
            },
            ["", "-", "+1", "1.5", "1e3", " 1", str(MAX_LONG + 1)],
        ),
        (
            fields.parse_figure,
            {"-12": -12.0, "3.50": 3.5},
            ["", "n/a", "1,250", "1e3", ".5", "NaN", "9" * 400],
        ),
        (
            fields.parse_event_time,
            {
                "2024-01-25 09:15:00": make_timestamp("09:15"),
                "2024-01-25 09:15:00.123456789": make_timestamp("09:15:00.123456"),
            },
            [
                "2024-02-30 09:15:00",
                "2024-01-25 24:00:00",
                "2024-01-25 09:15:60",
                "2024-01-25T09:15:00",
                "2024-01-25",
            ],
        ),
        (
            fields.parse_holiday,
            {
                **dict.fromkeys(
                    ["2024-01-31", "20240131", " 31-JAN-2024 ", "31/01/2024"],
                    date(2024, 1, 31),
                ),
                **dict.fromkeys(["january 5, 2024", "01/05/2024"], date(2024, 1, 5)),
            },
            ["", "soon", "2024-02-30", "13/13/2024", "02/30/2024"],
        ),
    ],
    ids=["token", "integer", "figure", "time", "holiday"],
)
def test_field_parsers_return_null_for_invalid_input(
    evaluate, parser, accepted, refused
):
    expected = accepted | dict.fromkeys([*refused, None])
    assert evaluate(parser, "string", expected) == expected


def test_split_quoted_matches_csv_module(evaluate):
    valid_lines = [
        "a,b",
        ",",
        '"a,b",c',
        '"say ""hi""",',
        'a"b,c',
        '"' + "x" * 50_000 + '",y',
    ]
    expected = {line: next(csv.reader([line])) for line in valid_lines} | dict.fromkeys(
        ['"open,b', '"a"b,c']
    )
    assert evaluate(csv_text.split_quoted, "string", expected) == expected


def test_text_is_quoted_only_where_needed(evaluate):
    expected = {
        " a ": " a ",
        "a,b": '"a,b"',
        'a"b': '"a""b"',
        "a\nb": '"a\nb"',
        None: None,
    }
    assert evaluate(csv_text.quote_if_needed, "string", expected) == expected


def test_feed_file_name_requires_full_match_and_valid_date(evaluate):
    valid_name = "DUMP_20240229_0730012.csv"
    invalid_names = [
        f"{valid_name}_Clean",
        f"{valid_name}\n",
        f"x{valid_name}",
        valid_name.lower(),
    ]
    invalid_names += [
        valid_name.replace("0229", "0230"),
        valid_name.replace("12.", "01."),
    ]
    expected = {valid_name: date(2024, 2, 29)} | dict.fromkeys(invalid_names)
    assert evaluate(RAW_FILES.day, "string", expected) == expected


def test_file_names_round_trip(evaluate):
    names = ["DUMP_20240229_073001.csv_Clean", "DUMP_19991231_07300999999999.csv_Clean"]
    rebuilt_names = evaluate(
        lambda name: CLEAN_FILES.name(CLEAN_FILES.day(name), CLEAN_FILES.number(name)),
        "string",
        names,
    )
    assert list(rebuilt_names.values()) == names


def test_bitmap_ranges_cover_exactly_the_input_values(spark):
    input_values = [-65, -64, -1, 0, 0, 1, 5, 63, *range(128, 192), MAX_LONG]
    value_col = F.col("value")
    grouped_by_word = create_df(spark, "value long", zip(input_values)).groupBy(
        bitmaps.word_index(value_col).alias("word")
    )
    bitmaps_df = grouped_by_word.agg(bitmaps.bitmap_agg(value_col).alias("bits"))
    ranges_df = bitmaps_df.select(
        F.inline(bitmaps.bitmap_to_ranges(F.col("word"), F.col("bits")))
    )
    assert sorted(ranges_df.collect()) == [
        (-65, -65),
        (-64, -64),
        (-1, -1),
        (0, 1),
        (5, 5),
        (63, 63),
        (128, 191),
        (MAX_LONG, MAX_LONG),
    ]
