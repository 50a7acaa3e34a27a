"""Tests for spike and alert detection on bars, covering the boundary of each threshold."""

import pytest

from tests.building import (
    FRIDAY,
    THURSDAY,
    make_timestamp,
    baselines,
    create_df,
    instruments,
)
from tests.comparing import values
from ticksentry import MonitorRules, schemas
from ticksentry.operators import signals

TOKENS = {"AAA": 1, "BBB": 2, "CCC": 3, "DDD": 4, "aaa": 5}
BASELINE_ROWS = [
    ("AAA", 37874.0, 2249.0),
    ("BBB", 37500.0, 374.0),
    ("CCC", 100.0, 375.0),
    ("DDD", None, 375.0),
]

# Each case is (symbol, minute, trade count, quantity, flagged by the basic rule, expected spike).
# The expected spike is (repeat_count, qty_ratio, is_alert), or None if the bar is not a spike.
CASES = [
    ("AAA", "09:15", 15, 500, True, None),
    ("AAA", "09:16", 16, 500, True, (1, 5, False)),
    ("AAA", "09:17", 25, 500, True, (2, 5, False)),
    ("AAA", "09:18", 10, 500, False, None),
    ("AAA", "09:19", 25, 500, True, (3, 5, False)),
    ("AAA", "09:20", 20, 200, True, (4, 2, True)),
    ("AAA", "09:21", 19, 900, True, (5, 9, False)),
    ("AAA", "09:22", 30, 199, True, (6, 1, False)),
    ("AAA", "09:23", 11, 500, True, None),
    ("BBB", "09:15", 50, 500, True, None),
    *[
        ("CCC", f"09:2{count}", 20, 20, True, (count, None, count == 4))
        for count in range(1, 5)
    ],
    *[
        ("DDD", f"09:2{count}", 20, 20, True, (count, None, False))
        for count in range(1, 5)
    ],
    ("aaa", "09:15", 99, 999, False, None),
]


def create_bars_df(spark, day):
    rows = [
        (
            day,
            make_timestamp(minute, day),
            TOKENS[symbol],
            symbol,
            trade_count,
            qty,
            100,
            *((3, 2) if spike else (1, 9)),
        )
        for symbol, minute, trade_count, qty, _, spike in CASES
    ]
    return create_df(spark, schemas.BARS, rows)


@pytest.fixture
def norms(spark):
    return create_df(spark, schemas.BASELINES, BASELINE_ROWS)


def test_baselines_are_floored_before_multiplication(spark):
    daily_baselines_df = create_df(
        spark, schemas.BASELINES, [BASELINE_ROWS[0], ("NEG", -1.0, float("nan"))]
    )
    assert values(signals.scale_baselines(daily_baselines_df, 1)) == [
        ("AAA", 100, 5),
        ("NEG", -1, None),
    ]
    assert values(signals.scale_baselines(daily_baselines_df, 5, factor=2)) == [
        ("AAA", 1008, 58),
        ("NEG", -2, None),
    ]


def test_spike_repeat_counts_and_alerts_are_computed_per_day(spark, norms):
    spike_log_df = signals.build_spike_log(
        create_bars_df(spark, THURSDAY).union(create_bars_df(spark, FRIDAY)), norms
    )
    expected = [
        (symbol, make_timestamp(minute, day), *spike)
        for day in (THURSDAY, FRIDAY)
        for symbol, minute, *_, spike in CASES
        if spike
    ]
    assert values(
        spike_log_df, "symbol", "bucket_start", "repeat_count", "qty_ratio", "is_alert"
    ) == sorted(expected)


def test_basic_rule_does_not_exclude_zero_baselines(spark, norms):
    flagged_df = signals.detect_basic_spikes(create_bars_df(spark, THURSDAY), norms)
    expected = [
        (symbol, make_timestamp(minute))
        for symbol, minute, _, _, is_basic_spike, _ in CASES
        if is_basic_spike
    ]
    assert values(flagged_df, "symbol", "bucket_start") == expected


def test_thresholds_are_configurable(spark, norms):
    rules = MonitorRules(spike_multiple=4, min_repeat=2, min_trades=21, qty_multiple=1)
    alerts_df = signals.filter_alerts(
        signals.build_spike_log(create_bars_df(spark, THURSDAY), norms, rules)
    )
    assert values(alerts_df, "bucket_start", "repeat_count") == [
        (make_timestamp("09:19"), 2),
        (make_timestamp("09:22"), 3),
    ]


def test_daily_totals_count_only_spikes(spark, norms):
    spike_log_df = signals.build_spike_log(
        create_bars_df(spark, THURSDAY), norms
    ).filter("symbol = 'AAA'")
    assert values(
        signals.aggregate_spike_totals(spike_log_df), "spikes", "alerts", "factor"
    ) == [(6, 1, 1.5)]
    assert values(signals.build_spike_report(spike_log_df), "day_spikes") == [(6,)] * 6


def test_rejects_reference_table_with_duplicate_key(spark):
    signals.require_unique(token=instruments(spark), symbol=baselines(spark))
    with pytest.raises(
        signals.DuplicateKeyError, match="symbol 'AAA' is listed 2 times"
    ):
        signals.require_unique(
            token=instruments(spark), symbol=baselines(spark).union(baselines(spark))
        )
