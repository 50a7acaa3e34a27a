"""Tests comparing the distributed operators with local brute-force results."""

import random
import statistics
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest

from tests.building import THURSDAY, make_timestamp, create_df, raw_ticks, make_trade
from tests.comparing import assert_same_rows, values
from ticksentry.functions.arithmetic import floor_div
from ticksentry.operators.components import connected_components
from ticksentry.operators.copies import count_duplicates, each_message_once
from ticksentry.operators.feed_logs import find_bucket_closing_rows
from ticksentry.operators.joins import salted_join
from ticksentry.operators.pagerank import pagerank
from ticksentry.operators.regression import fit_lines
from ticksentry.operators.running import (
    RunningFrame,
    exact_median,
    running_max,
    running_sum,
    with_running_aggregates,
)


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, rng, how):
    left_df = create_df(
        spark,
        "key long, id long",
        [(rng.choice([1] * 6 + [2, 3, 4, None]), row_id) for row_id in range(300)],
    )
    right_df = create_df(
        spark,
        "key long, label string",
        [(1, "a"), (1, "b"), (2, "c"), (5, "d"), (None, "e")],
    )
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], ["id"], how, lane_rows=10),
        left_df.join(right_df, "key", how),
    )


@pytest.mark.parametrize("by_feed", [False, True])
def test_counts_duplicates(spark, rng, by_feed):
    counts_by_row_no = {
        row_no: rng.choice([1] * 40 + [2, 2, 3, 4]) for row_no in range(-130, 700)
    }
    rows = [
        (THURSDAY, 1, row_no) for row_no in Counter(counts_by_row_no).elements()
    ] + [(THURSDAY, 2, 5)]
    log_df = create_df(
        spark,
        "session_date date, feed_id long, row_no long",
        rng.sample(rows, len(rows)),
    )
    expected = [(1, *entry) for entry in counts_by_row_no.items()] + [(2, 5, 1)]
    assert (
        values(count_duplicates(log_df, by_feed), "feed_id", "row_no", "copies")
        == expected
    )


@pytest.mark.parametrize("by_feed", [False, True])
def test_message_deduplication_keeps_first_arrival(spark, by_feed):
    arrivals = [
        (3, 7, 30),
        (1, 7, 10),
        (1, 7, 10),
        (2, 8, 20),
        (4, None, 40),
        (4, None, 40),
        (5, None, 50),
    ]
    raw_df = raw_ticks(
        spark,
        [
            make_trade("09:15", row_no=row_no, seq_no=seq_no, qty=qty)
            for row_no, seq_no, qty in arrivals
        ],
    )
    messages_df = each_message_once(raw_df, by_feed)
    assert values(messages_df, "row_no", "qty", "copies") == [
        (1, 10, 3),
        (2, 20, 1),
        (4, 40, 2),
        (5, 50, 1),
    ]


def test_bucket_is_closed_by_first_row_past_allowed_lateness(spark):
    times = [
        "09:15:30",
        "09:15:59.999999",
        "09:16:00",
        "09:16:06.999999",
        "09:18:00",
        "09:16:07",
    ]
    log_df = create_df(
        spark,
        "session_date date, feed_id long, row_no long, event_time timestamp",
        [
            (THURSDAY, 1, row_no, make_timestamp(time))
            for row_no, time in enumerate(times, 1)
        ],
    )
    closing_rows = values(
        find_bucket_closing_rows(log_df, 1, at_once=0, soon=7, never=600),
        "bucket_start",
        "at_once",
        "soon",
        "never",
    )
    assert closing_rows == [
        (make_timestamp("09:15"), 3, 5, None),
        (make_timestamp("09:16"), 5, 5, None),
        (make_timestamp("09:18"), None, None, None),
    ]


@pytest.mark.parametrize("slice_rows", [1, 7, 1000])
def test_running_aggregates_are_independent_of_slice_size(spark, rng, slice_rows):
    groups = {
        key: [rng.choice([None, *range(-5, 9)]) for _ in range(size)]
        for key, size in enumerate([1, 2, 60])
    }
    rows = [
        (key, position, value)
        for key, series in groups.items()
        for position, value in enumerate(series)
    ]
    result_df = with_running_aggregates(
        create_df(
            spark, "key long, place long, value long", rng.sample(rows, len(rows))
        ),
        ["key"],
        order_by=["place"],
        slice_by=floor_div("place", slice_rows),
        so_far=running_sum("value"),
        highest_before=running_max("value", RunningFrame.BEFORE),
        total=running_sum("value", RunningFrame.WHOLE),
    )
    expected = []
    for key, position, value in rows:
        cumulative_sums = list(accumulate(x or 0 for x in groups[key]))
        preceding_max = max(
            (x for x in groups[key][:position] if x is not None), default=None
        )
        expected.append(
            (
                key,
                position,
                value,
                cumulative_sums[position],
                preceding_max,
                cumulative_sums[-1],
            )
        )
    assert values(result_df) == expected


def test_medians_are_exact(spark, rng):
    groups = {
        size: [rng.choice([-2.5, 0.0, 1.0, 1.001, 40.0, 1e9]) for _ in range(size)]
        for size in range(1, 30)
    }
    df = create_df(
        spark,
        "key long, value double",
        [(key, value) for key, series in groups.items() for value in series],
    )
    expected = [
        (size, size, statistics.median(series)) for size, series in groups.items()
    ]
    assert (
        values(exact_median(df, ["key"], "value"), "key", "population", "median")
        == expected
    )


def test_linear_regression_returns_null_for_undefined_statistics(spark):
    points = [("exact", x, 2 * x + 1) for x in (0.0, 1.0, 3.0)]
    points += [("flat", x, 0.1) for x in (1.0, 2.0, 3.0)] + [
        ("upright", 0.1, y) for y in (1.0, 2.0, 3.0)
    ]
    fits_df = fit_lines(
        create_df(spark, "key string, x double, y double", points), ["key"], "x", "y"
    )
    exact_fit, horizontal_fit, vertical_fit = (
        row[1:] for row in values(fits_df, "key", "slope", "intercept", "correlation")
    )
    assert exact_fit == pytest.approx((2, 1, 1))
    assert horizontal_fit == pytest.approx((0, 0.1, None))
    assert vertical_fit == (None, None, None)


@pytest.mark.parametrize("batch_rows", [4, 10_000])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, rng, configure, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    nodes = rng.sample(range(-500, 500), 103)
    chain = nodes[:60]
    star = nodes[60:100]
    triangle = nodes[100:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *combinations(triangle, 2),
    ]
    expected = sorted(
        (node, min(component))
        for component in (chain, star, triangle)
        for node in component
        if node != min(component)
    )
    assert (
        values(connected_components(create_df(spark, "a long, b long", edges)))
        == expected
    )


@pytest.mark.parametrize("size", [1, 90])
def test_pagerank_matches_exact_solution(spark, rng, size):
    damping = 0.85
    weights = np.array(
        [
            [rng.choice([0] * 60 + [1, 5]) * (row > 2) for _ in range(size)]
            for row in range(size)
        ]
    )
    # Two nodes that link only to each other, the worst case for power iteration convergence.
    weights[-2:] = np.eye(size)[::-1][:2]
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(size, 1 / size) for row in weights]
    )
    expected = np.linalg.solve(
        np.eye(size) - damping * transition_matrix.T,
        np.full(size, (1 - damping) / size),
    )
    edges = [
        (node, target, int(weights[node, target]))
        for node, target in np.ndindex(size, size)
    ]
    nodes_df = create_df(spark, "node long", zip(range(size)))
    scores_df = pagerank(
        nodes_df,
        create_df(spark, "node long, target long, weight long", edges),
        damping,
    )
    assert [score for _, score in values(scores_df)] == pytest.approx(
        expected, rel=1e-9
    )
