"""Test tick-to-bar aggregation against hand-computed expected results."""

from datetime import time, timedelta

import pytest

from tests.building import (
    FRIDAY,
    MONDAY,
    THURSDAY,
    make_timestamp,
    make_bar_ticks,
    create_df,
    instruments,
    make_order,
    raw_ticks,
    make_tick,
    make_trade,
)
from tests.comparing import assert_same_rows, values
from ticksentry import schemas
from ticksentry.operators import bars, ticks
from ticksentry.operators.trading_days import (
    select_trading_days,
    find_unparseable_holidays,
    filter_until_cutoff,
)

MEASURES = ("trade_count", "traded_qty", "vwap", "buy_orders", "sell_orders")


@pytest.fixture
def morning(spark):
    """Return raw ticks where token 22 has two minutes of trades and two-sided orders, 25 has no orders, and 99 is unlisted."""
    return raw_ticks(
        spark,
        [
            make_order("09:15:00", "B"),
            make_order("09:15:01", "S"),
            make_order("09:15:02", "B", msg_type="M"),
            make_trade("09:15:03", price=10005, qty=10),
            make_order("09:15:10", "B"),
            make_trade("09:15:20", token=25, price=500, qty=7),
            *make_bar_ticks("09:15:30", token=99),
            make_trade("09:15:59.999999999", price=10010, qty=5),
            make_trade("09:16:00", price=10020, qty=4),
            make_order("09:16:01", "B"),
            make_order("09:16:02", "S"),
            make_order("09:17:00", "B", msg_type="X"),
        ],
    )


def test_clean_ticks_drops_only_modify_messages(spark):
    raw_df = raw_ticks(
        spark,
        [make_tick(msg_type, "09:15") for msg_type in ("M", "m", "M ", None, "T")],
    )
    assert values(ticks.clean_ticks(raw_df), "msg_type") == [
        (None,),
        ("M ",),
        ("T",),
        ("m",),
    ]


def test_ref_columns_are_decoded_by_message_type(spark):
    raw_df = raw_ticks(
        spark,
        [
            make_trade("09:15", "22.0", ref_a="7", ref_b="8"),
            make_order("09:15", "S", 25, msg_type=None),
        ],
    )
    decoded_rows = values(
        ticks.to_typed_ticks(raw_df),
        "token",
        "side",
        "order_id",
        "buy_order",
        "sell_order",
    )
    assert decoded_rows == [(22, None, None, "7", "8"), (25, "S", "1", None, None)]


def test_filters_ticks_by_message_type_and_side(morning):
    filtered_dfs = (
        ticks.trades(morning),
        ticks.new_orders(morning, ticks.BUY),
        ticks.new_orders(morning, ticks.SELL),
    )
    assert [df.count() for df in filtered_dfs] == [5, 4, 3]


@pytest.mark.parametrize(
    ("minutes", "expected"),
    [
        (
            1,
            [
                (make_timestamp("09:15"), "AAA", 2, 15, 10006, 2, 1),
                (make_timestamp("09:16"), "AAA", 1, 4, 10020, 1, 1),
            ],
        ),
        (5, [(make_timestamp("09:15"), "AAA", 3, 19, 10009, 3, 2)]),
    ],
)
def test_bar_requires_listed_instrument_trade_and_orders_on_both_sides(
    spark, morning, minutes, expected
):
    bars_df = bars.build_bars(morning, instruments(spark), minutes)
    assert values(bars_df, "bucket_start", "symbol", *MEASURES) == expected
    assert_same_rows(
        bars.build_bars(
            ticks.clean_ticks(morning).repartition(5), instruments(spark), minutes
        ),
        bars_df,
    )


def test_bucket_activity_includes_tokens_without_bars(morning):
    activity_df = bars.aggregate_bucket_activity(morning).filter("token != 22")
    assert values(activity_df, "token", *MEASURES) == [
        (25, 1, 7, 500, 0, 0),
        (99, 1, 1, 100, 1, 1),
    ]


@pytest.mark.parametrize(
    ("trades", "expected"),
    [
        ([{"seq_no": None}], (0, 1, 100)),
        ([{"qty": None}], (1, 0, None)),
        ([{"price": None, "qty": 3}, {"price": 100}], (2, 4, 25)),
        ([{"qty": 2}, {"qty": -2, "price": 7}], (2, 0, None)),
        ([{"price": -1}, {"price": 0}], (2, 2, -1)),
        (
            [{"price": 2**40, "qty": 2**40}, {"price": 2**40 - 1}],
            (2, 2**40 + 1, 2**40 - 1),
        ),
    ],
    ids=[
        "unnumbered",
        "no quantity",
        "no price",
        "quantities cancel",
        "negative",
        "beyond 64 bits",
    ],
)
def test_bar_measures_for_edge_case_trades(spark, trades, expected):
    raw_df = raw_ticks(
        spark,
        make_bar_ticks("09:15", trades=0)
        + [make_trade("09:15", **fields) for fields in trades],
    )
    assert values(bars.build_bars(raw_df, instruments(spark)), *MEASURES[:3]) == [
        expected
    ]


def test_any_later_tick_closes_bucket_unless_watermarks_are_per_kind(spark, morning):
    sums_df = bars.aggregate_bar_sums(ticks.clean_ticks(morning), 1, by=["feed_id"])
    assert values(
        bars.build_closed_bars(sums_df, instruments(spark)), "bucket_start"
    ) == [(make_timestamp("09:15"),), (make_timestamp("09:16"),)]
    assert values(
        bars.build_closed_bars_per_kind(sums_df, instruments(spark)), "bucket_start"
    ) == [(make_timestamp("09:15"),)]


def test_closed_bars_exclude_only_ticks_from_lagging_feed(spark):
    raw_df = raw_ticks(
        spark,
        [
            *make_bar_ticks("09:15", 2),
            make_tick("Z", "09:16"),
            *make_bar_ticks("09:15", 5, feed_id=2),
        ],
    )
    assert values(
        bars.build_closed_bars(
            bars.aggregate_bar_sums(raw_df, 1, by=["feed_id"]), instruments(spark)
        ),
        "trade_count",
    ) == [(2,)]


def test_merging_rounded_partial_bars_can_underestimate_vwap(spark):
    trades = [
        make_trade("09:15", price=100),
        make_trade("09:15", price=101, qty=2),
        make_trade("09:15", price=102),
    ]
    raw_df = raw_ticks(spark, trades + make_bar_ticks("09:15", trades=0))
    marks_df = create_df(
        spark, schemas.FEED_MARKS, [(THURSDAY, 1, 2, make_timestamp("09:16"))]
    )
    merged_df = bars.combine_partial_bars(
        bars.build_partial_bars(raw_df, marks_df), instruments(spark)
    )
    assert values(merged_df, "pieces", "trade_count", "traded_qty", "merged_vwap") == [
        (2, 3, 4, 100)
    ]
    assert values(bars.build_bars(raw_df, instruments(spark)), "vwap") == [(101,)]


def test_trading_days_exclude_weekends_and_parseable_holidays(spark):
    holidays_df = create_df(
        spark, schemas.HOLIDAYS, [("26-jan-2024",), ("the 29th",), ("the 29th",)]
    )
    assert select_trading_days(
        [THURSDAY + timedelta(days) for days in range(5)], holidays_df
    ) == [THURSDAY, MONDAY]
    assert values(find_unparseable_holidays(holidays_df)) == [("the 29th", 2)]


def test_cutoff_is_inclusive_and_keeps_null_timestamps(spark):
    raw_df = raw_ticks(
        spark,
        [
            make_trade("09:16:00.000000999"),
            make_trade("09:16:00.000001"),
            make_trade(None, day=FRIDAY),
        ],
    )
    for df in (raw_df, ticks.clean_ticks(raw_df)):
        assert values(
            filter_until_cutoff(df, time(9, 16)), "session_date", "row_no"
        ) == [(THURSDAY, 1), (FRIDAY, 1)]
