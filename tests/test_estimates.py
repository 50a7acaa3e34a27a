"""Tests for queries with no SQL equivalent, checked against error bounds or a brute-force result."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparing import collect_records, run_sql, run_named_sql, values
from ticksentry.analytics.traffic import QUANTILES
from ticksentry.plans import feeds, lists, market


@pytest.fixture(params=["data_dir", "hostile_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def assert_quantiles(actual: list[tuple], groups: dict, rank_error: float) -> None:
    assert [(key, size) for key, size, *_ in actual] == sorted(
        (key, len(group)) for key, group in groups.items()
    )
    for key, size, *estimates in actual:
        sorted_values = sorted(groups[key])
        tolerance = rank_error * size + 1
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            assert estimate in sorted_values
            assert (
                bisect_left(sorted_values, estimate) + 1 - tolerance
                <= quantile * size
                <= bisect_right(sorted_values, estimate) + tolerance
            )


def test_trade_size_quantiles_are_within_rank_error(spark, folder):
    sizes_by_token = group_by_key(
        (tick["token"], tick["qty"])
        for tick in run_named_sql(folder, "ticks")
        if tick["priced"]
    )
    assert_quantiles(
        values(market.approx_trade_size_quantiles(spark, folder)), sizes_by_token, 0.005
    )


def test_busy_tokens_include_all_heavy_hitters_and_exclude_rare_tokens(spark, folder):
    ticks = [
        tick for tick in run_named_sql(folder, "ticks") if tick["token"] is not None
    ]
    token_counts = Counter((tick["session_date"], tick["token"]) for tick in ticks)
    daily_totals = Counter(tick["session_date"] for tick in ticks)
    actual = values(feeds.approx_busy_tokens(spark, folder))
    assert {
        key
        for key, count in token_counts.items()
        if count >= 0.005 * daily_totals[key[0]]
    } <= {row[:2] for row in actual}
    for day, token, total, estimate in actual:
        assert total == daily_totals[day]
        assert estimate == token_counts[day, token] >= 0.0025 * total


def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, folder
):
    rollup_groups = group_by_key(
        (
            group_key,
            ((tick["session_date"], tick["feed_id"], tick["ref_a"]), tick["token"]),
        )
        for tick in run_named_sql(folder, "ticks")
        if tick["msg_type"] in ("N", "M", "X")
        and None not in (tick["token"], tick["ref_a"])
        for group_key in (
            (tick["session_date"], tick["feed_id"]),
            (tick["session_date"], None),
            (None, None),
        )
    )
    actual = values(feeds.approx_distinct_orders(spark, folder))
    assert len(actual) == len(rollup_groups)
    for day, feed_id, message_count, *estimates in actual:
        assert message_count == len(rollup_groups[day, feed_id])
        assert estimates == pytest.approx(
            [len(set(column)) for column in zip(*rollup_groups[day, feed_id])],
            rel=0.05,
            abs=2,
        )


def test_every_update_line_is_either_applied_or_quarantined(spark, folder):
    applied_count = len(run_named_sql(folder, "instrument_updates")) + len(
        run_named_sql(folder, "baseline_updates")
    )
    quarantined_lines = [
        line
        for line in collect_records(lists.quarantine_list_updates(spark, folder))
        if line["line_no"] > 1
    ]
    assert quarantined_lines
    assert applied_count + len(quarantined_lines) == len(
        run_sql(folder, "FROM master_lines WHERE line_no > 1")
    )
