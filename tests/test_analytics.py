"""Test the analytics reports on small inputs with hand-computed expected results."""

from tests.building import (
    FRIDAY,
    MONDAY,
    SATURDAY,
    THURSDAY,
    make_timestamp,
    create_df,
    make_order,
    raw_ticks,
    make_tick,
    make_trade,
)
from tests.comparing import values
from ticksentry import schemas
from ticksentry.analytics import (
    audits,
    baselines,
    feed_health,
    order_book,
    orders,
    prices,
    spikes,
    traffic,
)


def test_closing_depth_uses_latest_order_state_minus_later_fills(spark, either_scale):
    ticks = [
        make_order("09:15", "B", ref_a="partly filled", qty=10),
        make_trade("09:16", ref_a="partly filled", qty=4),
        make_order("09:15", "B", ref_a="joins the level", qty=1),
        make_order("09:15", "B", ref_a="moved", price=90, qty=5),
        make_trade("09:16", ref_a="moved", qty=5),
        make_order("09:16", "B", ref_a="moved", msg_type="M", price=101, qty=2),
        make_order("09:15", "S", ref_a="never placed", msg_type="M", price=99, qty=7),
        make_trade("09:15", ref_a="never placed", ref_b="never placed", qty=3),
        make_trade("09:17", ref_b="never placed", qty=3, feed_id=2),
        make_trade("09:17", ref_b="never placed", qty=3, price=0),
        make_order("09:15", "S", ref_a="cancelled"),
        make_order("09:18", "S", ref_a="cancelled", msg_type="X"),
        make_order("09:15", "S", ref_a="used up", qty=2),
        make_trade("09:19", ref_b="used up", qty=2),
        make_order("09:15", "S", ref_a="unpriced", price=None),
        make_order("09:15", "B", ref_a="too deep", price=80),
    ]
    depth_df = order_book.closing_depth(raw_ticks(spark, ticks), levels=2)
    levels = values(depth_df, "side", "book_level", "price", "open_orders", "open_qty")
    assert levels == [("B", 1, 101, 1, 2), ("B", 2, 100, 2, 7), ("S", 1, 99, 1, 4)]


def test_best_quotes_carry_across_idle_minutes_and_reset_each_session(spark):
    ticks = [
        make_order("09:15", "B", ref_a="low", price=98, qty=5),
        make_trade("09:15:59.999"),
        make_order("09:16", "S", ref_a="ask", price=103, qty=4),
        make_order("09:17", "B", ref_a="high", price=104, qty=2),
        make_trade("09:20", ref_b="ask"),
        make_trade("09:30", ref_a="high", qty=2),
        make_order("09:31", "B", ref_a="lasting", price=99),
        make_trade("09:40"),
        make_trade("09:15", day=FRIDAY),
    ]
    quotes_df = order_book.best_quotes(raw_ticks(spark, ticks))
    assert values(
        quotes_df,
        "bucket_start",
        "best_bid",
        "bid_qty",
        "best_ask",
        "ask_qty",
        "spread",
    ) == [
        (make_timestamp("09:15"), 98, 5, None, None, None),
        (make_timestamp("09:20"), 104, 2, 103, 3, -1),
        (make_timestamp("09:30"), 98, 5, 103, 3, 5),
        (make_timestamp("09:40"), 99, 1, 103, 3, 4),
        (make_timestamp("09:15", FRIDAY), None, None, None, None, None),
    ]


def test_aggressor_is_the_later_or_never_placed_order(spark):
    placement_times = {
        "early": "09:10",
        "late": "09:11",
        "tied": "09:11",
        "untimed": None,
    }
    ticks = [
        make_order(time_str, "B", ref_a=order_id)
        for order_id, time_str in placement_times.items()
    ] + [make_order("09:12", "B", ref_a="early")]
    order_pairs = [
        ("late", "early"),
        (None, "early"),
        ("early", "late"),
        ("early", "untimed"),
        ("late", "tied"),
        ("a", "b"),
    ]
    ticks += [
        make_trade("09:15", ref_a=buy_id, ref_b=sell_id, qty=2**i)
        for i, (buy_id, sell_id) in enumerate(order_pairs)
    ]
    ticks.append(make_trade("09:15", ref_a="late", ref_b="early", qty=64, feed_id=2))
    volumes_df = orders.aggressor_volume(raw_ticks(spark, ticks))
    assert values(volumes_df, "buyer_qty", "seller_qty", "unknown_qty") == [
        (1 + 2, 4 + 8, 16 + 32 + 64)
    ]


def test_quick_cancel_window_is_zero_to_one_second_inclusive(spark):
    cancel_seconds = {
        "same": "00.5",
        "edge": "01.5",
        "slow": "01.500000001",
        "early": "00.499999999",
        None: "00.6",
    }
    ticks = [
        make_order("09:15:00.5", "B", ref_a=order_id)
        for order_id in (*cancel_seconds, "elsewhere")
    ]
    ticks += [
        make_order(f"09:15:{second}", "B", msg_type="X", ref_a=order_id)
        for order_id, second in cancel_seconds.items()
    ]
    ticks += [
        make_order("09:15:01", "B", msg_type="X", ref_a="same"),
        make_order("09:15:01", "B", 25, "X", ref_a="elsewhere"),
    ]
    report_df = orders.quick_cancels(raw_ticks(spark, ticks))
    assert values(
        report_df, "token", "new_orders", "cancels", "quick_cancels", "order_to_trade"
    ) == [(22, 6, 6, 2, None)]


def test_order_lifecycle_outcome_is_cancelled_traded_or_open(spark):
    ticks = [make_order("09:15", "B", ref_a=order_id, qty=9) for order_id in "abc"] + [
        make_order("09:16", "B", msg_type="M", ref_a="c")
    ]
    ticks += [
        make_trade("09:17", ref_a="a", ref_b="b", qty=2),
        make_trade("09:18", ref_a="b", ref_b="b", qty=3),
    ]
    lifecycle_df = orders.order_lifecycle(
        raw_ticks(spark, [*ticks, make_order("09:19", "B", msg_type="X", ref_a="a")])
    )
    assert values(
        lifecycle_df,
        "order_id",
        "modifies",
        "fills",
        "filled_qty",
        "first_fill_at",
        "outcome",
    ) == [
        ("a", 0, 1, 2, make_timestamp("09:17"), "cancelled"),
        ("b", 0, 2, 5, make_timestamp("09:17"), "traded"),
        ("c", 1, 0, 0, None, "open"),
    ]


def test_flags_orders_over_five_percent_from_last_strictly_earlier_trade(spark):
    ticks = [
        make_order("09:14", "B", price=1),
        make_trade("09:15"),
        make_trade("10:00", price=200),
    ]
    ticks += [make_order("10:00", "B", price=price) for price in (94, 95, 105, 106)] + [
        make_order("10:00:01", "S", price=100)
    ]
    flagged_df = orders.far_from_market(raw_ticks(spark, ticks))
    assert values(flagged_df, "price", "last_price") == [
        (94, 100),
        (100, 200),
        (106, 100),
    ]


def test_imbalance_counts_all_new_orders_but_sums_only_positive_quantities(spark):
    ticks = [
        make_order("09:15", "B", qty=3),
        make_order("09:15", "S"),
        make_order("09:16", "B", qty=-1),
        make_order("09:17", "S", qty=5),
    ]
    imbalance_df = orders.order_imbalance(raw_ticks(spark, ticks))
    assert values(
        imbalance_df, "bucket_start", "buy_orders", "imbalance", "running_net_qty"
    ) == [
        (make_timestamp("09:15"), 1, 0.5, 2),
        (make_timestamp("09:16"), 1, None, 2),
        (make_timestamp("09:17"), 0, -1.0, -3),
    ]


def test_running_vwap_accumulates_across_seconds_and_rounds_down_once(spark):
    ticks = [
        make_trade("09:16", price=103, qty=2),
        make_trade("09:15", price=101, feed_id=2),
        make_trade("09:15"),
    ]
    vwap_df = prices.running_vwap(raw_ticks(spark, ticks))
    assert values(vwap_df, "price", "running_vwap") == [
        (100, 100),
        (101, 100),
        (103, 101),
    ]


def test_resend_conflicts_reports_only_changed_fields(spark):
    arrivals = [(1, 7, 1), (2, 7, 1), (3, 7, 2), (3, 7, 2), (4, None, 1), (5, None, 2)]
    raw_df = raw_ticks(
        spark,
        [
            make_trade("09:15", row_no=row_no, seq_no=seq_no, qty=qty)
            for row_no, seq_no, qty in arrivals
        ],
    )
    assert values(
        audits.resend_conflicts(raw_df), "first_row_no", "row_no", "changed_fields"
    ) == [(1, 3, "qty")]


def test_trade_size_quantiles_return_observed_values_beyond_double_precision(spark):
    raw_df = raw_ticks(
        spark,
        [
            make_trade("09:15", qty=qty)
            for qty in [3] * 12 + [2**53 + 1] * 7 + [2**63 - 1]
        ],
    )
    assert values(traffic.trade_size_quantiles(raw_df)) == [
        (22, 20, 3, 2**53 + 1, 2**63 - 1)
    ]


def test_alert_evidence_covers_entire_five_minute_bucket(spark):
    alerts_df = create_df(
        spark,
        "session_date date, bucket_start timestamp, token long",
        [(THURSDAY, make_timestamp("09:15"), 22)],
    )
    raw_df = raw_ticks(
        spark,
        [
            make_trade("09:15", qty=2),
            make_trade("09:19:59", qty=7),
            make_trade("09:20", qty=9),
        ],
    )
    assert values(
        spikes.alert_evidence(alerts_df, raw_df, minutes=5), "place", "qty"
    ) == [(1, 7), (2, 2)]


def test_candle_open_and_close_follow_tick_order_and_vwap_does_not_overflow(spark):
    ticks = [
        make_trade("09:15:00.000000001", price=7, qty=2**61),
        make_trade("09:15", price=9, feed_id=2),
    ]
    ticks += [make_trade("09:15", price=8, qty=2**61), make_trade("09:15:30", price=0)]
    candles_df = prices.candles(raw_ticks(spark, ticks))
    assert values(
        candles_df, "open_price", "high_price", "low_price", "close_price", "vwap"
    ) == [(8, 9, 7, 7, 7)]


def test_volume_at_price_breaks_ties_by_lowest_price(spark):
    raw_df = raw_ticks(
        spark,
        [
            make_trade("09:15", price=price, qty=qty)
            for price, qty in ((900, 3), (5, 2), (70, 3))
        ],
    )
    levels = values(
        prices.volume_at_price(raw_df), "price", "cumulative_share", "is_busiest"
    )
    assert levels == [(5, 0.25, False), (70, 0.625, True), (900, 1.0, False)]


def test_block_trades_use_median_of_deduplicated_trades(spark):
    ticks = [
        make_trade("09:15", qty=qty, row_no=row_no)
        for row_no, qty in enumerate((1, 1, 2, 3, 49, 50))
    ]
    block_trades_df = prices.block_trades(
        raw_ticks(spark, ticks + ticks[-1:] * 4), min_trades=6
    )
    assert values(block_trades_df, "qty", "median_qty") == [(50, 2.5)]


def test_backlog_and_lag_deduplicate_rows_and_use_earliest_checkpoint_save(
    spark, either_scale
):
    raw_df = raw_ticks(
        spark,
        [
            make_trade(f"09:15:{row_no:02}", row_no=row_no)
            for row_no in (1, 2, 2, 20, 40, 40)
        ],
    )
    checkpoints = [
        (2, "09:15:09"),
        (2, "09:15:03"),
        (None, "09:16"),
        (5, "09:15:10"),
        (30, "09:15:19"),
    ]
    marks_df = create_df(
        spark,
        schemas.FEED_MARKS,
        [
            (THURSDAY, 1, mark, make_timestamp(time_str))
            for mark, time_str in checkpoints
        ],
    )
    assert values(
        feed_health.feed_progress(raw_df, marks_df),
        "last_row_no",
        "mark",
        "pending_rows",
    ) == [(40, 30, 1)]
    lag_df = feed_health.replication_lag(raw_df, marks_df)
    assert values(
        lag_df, "mark", "previous_mark", "row_count", "min_lag_micros", "max_lag_micros"
    ) == [
        (2, 0, 2, 1_000_000, 2_000_000),
        (5, 2, 0, None, None),
        (30, 5, 1, -1_000_000, -1_000_000),
    ]


def test_sequence_gaps_lie_between_observed_numbers_and_exclude_late_arrivals(spark):
    arrivals = [(3, 10), (3, 10), (4, 13), (200, None), (201, 11)]
    raw_df = raw_ticks(
        spark,
        [
            make_trade("09:15", row_no=row_no, seq_no=seq_no)
            for row_no, seq_no in arrivals
        ],
    )
    gaps = values(
        feed_health.sequence_gaps(raw_df), "counter", "gap_start", "gap_end", "missing"
    )
    assert gaps == [("row_no", 5, 199, 195), ("seq_no", 12, 12, 1)]
    assert values(
        feed_health.quality_report(raw_df), "repeated_rows", "lost_rows", "no_seq"
    ) == [(1, 195, 1)]


def test_tick_is_late_once_feed_watermark_reaches_bucket_end(spark):
    ticks = [
        make_tick("M", "12:00"),
        make_trade("09:15"),
        make_tick("Z", "09:16:10"),
        make_trade("09:15:59"),
        make_tick(None, "09:14"),
    ]
    late_df = feed_health.late_ticks(raw_ticks(spark, ticks), waits=(10, 60, 300))
    assert values(late_df, "wait_seconds", "late_ticks", "late_trades") == [
        (10, 2, 1),
        (60, 1, 0),
        (300, 0, 0),
    ]


def test_feed_silences_exceed_one_minute_and_count_other_feed_ticks_strictly_within(
    spark,
):
    ticks = [
        make_tick("Z", time_str)
        for time_str in ("09:00", "09:15", "09:16", "09:17:00.5", "15:30")
    ]
    ticks += [
        make_tick("Z", time_str, feed_id=2)
        for time_str in ("09:16", "09:16:30", "09:16:30", "09:17:00.5")
    ]
    silences_df = feed_health.feed_silences(raw_ticks(spark, ticks))
    assert values(
        silences_df, "feed_id", "silence_start", "seconds", "other_ticks"
    ) == [(1, make_timestamp("09:16"), 60.5, 2)]


def test_baselines_aggregate_tokens_by_symbol_and_include_idle_trading_days(spark):
    ticks = [
        make_trade("09:15", qty=4),
        make_trade("09:15", 23),
        make_trade("09:15", 99),
        make_tick("Z", "09:15", MONDAY),
    ]
    ticks += [make_trade("09:15", day=day) for day in (FRIDAY, SATURDAY)]
    instruments_df = create_df(
        spark, schemas.INSTRUMENTS, [(22, "AAA"), (23, "AAA"), (25, "BBB"), (26, None)]
    )
    baselines_df = baselines.compute_baselines(
        raw_ticks(spark, ticks),
        instruments_df,
        create_df(spark, schemas.HOLIDAYS, [["20240126"]]),
    )
    assert values(baselines_df) == [("AAA", 2.5, 1.0, 1), ("BBB", 0.0, 0.0, 0)]


def test_trimmed_mean_iteratively_removes_masked_outliers(spark):
    bars_df = create_df(
        spark,
        "token long, trade_count long",
        [(22, count) for count in [1] * 7 + [4, 12, 500]],
    )
    assert values(baselines.trimmed_mean_rates(bars_df)) == [(22, 10, 8, 11 / 8, 2)]
