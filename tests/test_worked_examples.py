"""Tests that run jobs on small synthetic inputs and check against hand-computed results."""

import math
from datetime import date, timedelta

import pytest

from coilwatch.operators.portfolio import compute_equity_curve
from coilwatch.operators.signals import apply_cooldown
from coilwatch.plans import downloads, repairs, runs, scorecards, store, universe
from tests import markets
from tests.markets import (
    BENCHMARK,
    RUN_DATE,
    at,
    make_bar,
    make_symbol_lines,
    make_rows,
    sessions,
    write_market,
)
from tests.support import to_sorted_tuples


def series(ticker, closes, **overrides):
    days = sessions(len(closes))
    return [
        make_bar(ticker, day, float(close), **overrides)
        for day, close in zip(days, closes)
    ]


def june_date(day):
    return date(2025, 6, day)


@pytest.fixture
def wide_market(tmp_path):
    def make_header(ticker):
        return ",".join(
            f"{ticker}|{field}" for field in ("Open", "High", "Low", "Close", "Volume")
        )

    bodies = [
        f"Date,{make_header('A')},B|Close\r\n2025-06-02,1,1,1,1,1,9\r\n2025-06-31,2,2,2,2,2,9\r\n"
        "2025-06-02 00:00, 3 ,x,,3e1,-5,9\r\n2025-06-03,4,4,4,,4,9\r\n",
        f"Date,{make_header('C')},{make_header('A')}\n\n2025-06-04,5,5,5,5,5\n2025-06-02,,,,,,6,6,6,6,6",
        None,
    ]
    files = [
        (download_id, 1, at(RUN_DATE), body)
        for download_id, body in enumerate(bodies, start=1)
    ]
    return write_market(tmp_path, wide_downloads=make_rows("wide_downloads", files))


def test_split_detection_requires_stable_closes_before_and_after(spark, tmp_path):
    adjusted_bars = series("HALVED", [100, 100, 100, 50, 50, 50], adj_close=50.0)
    bars = [
        *adjusted_bars,
        *series("THREE_FOR_TWO", [90, 91, 90, 60, 61, 60]),
        *series("BAD_FIRST_PRINT", [1_000, 100, 100, 100, 100, 100]),
        *series("BAD_PRINT", [100, 100, 100, 10, 100, 100, 100]),
        *series("TOO_RECENT", [100, 100, 100, 100, 50, 50]),
    ]
    assert to_sorted_tuples(
        repairs.suspected_splits(spark, write_market(tmp_path, raw_bars=bars))
    ) == [
        ("HALVED", june_date(26), 2.0, 2.0, True),
        ("THREE_FOR_TWO", june_date(26), 1.5, 1.5, False),
    ]


def test_frozen_price_runs_require_minimum_consecutive_equal_closes(spark, tmp_path):
    bars = series("A", [5, 5, 5, 6, 6, 5, 5, 5, 5])
    bars[-1]["volume"] = bars[-2]["volume"] = 0.0
    result_df = repairs.frozen_price_runs(
        spark, write_market(tmp_path, raw_bars=bars), frozen_bars=3
    )
    assert to_sorted_tuples(result_df) == [
        ("A", june_date(18), june_date(20), 5.0, 3, 0, False),
        ("A", june_date(25), june_date(30), 5.0, 4, 2, True),
    ]


def test_refetch_plan_batches_by_earliest_issue_date(spark, tmp_path):
    gap_bars = series("GAP", [100] * 15)
    partial_bars = series("PARTIAL", [100] * 15)
    del gap_bars[2:4]
    partial_bars[-1]["high_px"] = None
    bars = [
        *series(BENCHMARK, [100] * 15),
        *series("SPIKE", [100] * 7 + [1_000] + [100] * 7),
    ]
    data_dir = write_market(tmp_path, raw_bars=bars + gap_bars + partial_bars)
    assert to_sorted_tuples(repairs.refetch_plan(spark, data_dir, batch_size=2)) == [
        ("GAP", june_date(12), june_date(13), 2, 0, 0, 1),
        ("PARTIAL", june_date(30), june_date(30), 0, 0, 1, 2),
        ("SPIKE", june_date(19), june_date(19), 0, 1, 0, 1),
    ]


def test_wide_to_long_keeps_last_valid_row_for_tickers_with_all_columns(
    spark, wide_market
):
    assert to_sorted_tuples(downloads.wide_to_long(spark, wide_market)) == [
        (1, "A", june_date(2), 3.0, None, None, 30.0, 0.0),
        (2, "A", june_date(2), 6.0, 6.0, 6.0, 6.0, 6.0),
        (2, "C", june_date(4), 5.0, 5.0, 5.0, 5.0, 5.0),
    ]


def test_wide_batch_merge_fills_ticker_date_grid_and_prefers_latest_file(
    spark, wide_market
):
    merged_df = downloads.wide_batch_merge(spark, wide_market)
    assert to_sorted_tuples(
        merged_df, "ticker", "bar_date", "download_id", "close_px"
    ) == [
        ("A", june_date(2), 2, 6.0),
        ("A", june_date(3), None, None),
        ("A", june_date(4), None, None),
        ("C", june_date(2), None, None),
        ("C", june_date(3), None, None),
        ("C", june_date(4), 2, 5.0),
    ]


def test_missing_symbols_preview_preserves_input_order(spark, tmp_path):
    lines = make_symbol_lines(
        main="young dull ^nsei q p o n m l k j i h g f e d c b", fine="dull", one="^x"
    )
    data_dir = markets.write_simple_market(tmp_path, symbol_lines=lines)
    assert to_sorted_tuples(runs.missing_symbols(spark, data_dir)) == [
        ("main", 17, 16, "YOUNG, Q, P, O, N, M, L, K, J, I, H, G, F, E, D (+2 more)"),
        ("one", 1, 1, "X"),
    ]


def test_symbol_resolution_reports_outcome_for_every_token(spark, tmp_path):
    data_dir = write_market(
        tmp_path,
        symbol_lines=make_symbol_lines(
            main=" # skipped\nold.ns, New\tolder\n.NS gone dead ^old #"
        ),
        symbol_aliases=make_rows(
            "symbol_aliases", [("OLDER", "OLD"), ("OLD", "NEW"), ("GONE", "DEAD")]
        ),
        excluded_symbols=[{"symbol": "DEAD"}],
    )
    assert [
        row[1:] for row in to_sorted_tuples(universe.symbol_resolution(spark, data_dir))
    ] == [
        (1, "OLD.NS", "NEW", "aliased"),
        (2, "NEW", "NEW", "repeat"),
        (3, "OLDER", "OLD", "aliased"),
        (4, ".NS", None, "empty"),
        (5, "GONE", None, "excluded"),
        (6, "DEAD", None, "excluded"),
        (7, "^OLD", "^OLD", "kept"),
        (8, "#", "#", "kept"),
    ]


def test_near_misses_report_failed_criterion_and_threshold(spark, tmp_path):
    low_volume_bars = markets.make_breakout_series("THIN")
    low_volume_bars[-1]["volume"] = 1_000_000.0
    bars = [
        *markets.make_flat_series(BENCHMARK),
        *markets.make_breakout_series("AT_THE_HIGH", jump=0.5),
        *markets.make_breakout_series("EAGER", jump=20),
        *markets.make_breakout_series("WINNER"),
        *low_volume_bars,
    ]
    near_misses_df = scorecards.near_misses(
        spark, write_market(tmp_path, raw_bars=bars)
    )
    assert to_sorted_tuples(
        near_misses_df, "ticker", "failed_gate", "actual", "bound"
    ) == [
        ("AT_THE_HIGH", "breakout", 165.0, 165.0),
        ("EAGER", "chase", 184.5, pytest.approx(178.2)),
        ("THIN", "volume", 1_000_000.0, 1_215_000.0),
    ]


def test_next_day_trades_produce_provisional_breakout(spark, tmp_path):
    next_day = RUN_DATE + timedelta(days=1)
    pre_breakout_bars = markets.make_breakout_series("A", last=next_day)[:-1]
    trades = [
        ("A", 4, 166.0),
        ("A", 5, 168.0),
        ("A", 5, 168.0),
        ("A", -20, 500.0),
        ("NEW", 4, 1.0),
    ]
    ticks = [
        (hour, ticker, at(next_day, hour), price, 700_000, at(next_day))
        for ticker, hour, price in trades
    ]
    bars = markets.make_flat_series(BENCHMARK) + pre_breakout_bars
    data_dir = write_market(
        tmp_path, raw_bars=bars, trade_ticks=make_rows("trade_ticks", ticks)
    )
    expected = ("A", next_day, 168.0, 1_400_000.0, 165.0, *[True] * 6, 6, True, True)
    assert to_sorted_tuples(scorecards.provisional_screen(spark, data_dir)) == [
        expected
    ]


def test_reverting_to_previous_values_creates_new_version(spark, tmp_path):
    bars = [
        make_bar("A", RUN_DATE, 5.0, volume=volume)
        for volume in (1.0, 1.0, None, math.nan, 1.0)
    ]
    versions_df = store.bar_versions(spark, write_market(tmp_path, raw_bars=bars))
    actual = to_sorted_tuples(
        versions_df, "version_no", "from_seq", "to_seq", "volume", "copies"
    )
    assert actual == [(1, 1, 3, 1.0, 2), (2, 3, 5, None, 2), (3, 5, None, 1.0, 1)]


def test_suppressed_signals_do_not_extend_cooldown(spark):
    days = [june_date(1) + timedelta(days=offset) for offset in (0, 30, 31, 61, 62)]
    signals_df = spark.createDataFrame(
        [("A", day) for day in days], "ticker string, bar_date date"
    )
    assert [row[2:] for row in to_sorted_tuples(apply_cooldown(signals_df))] == [
        (True, days[0], 1),
        (False, days[0], 1),
        (True, days[2], 2),
        (False, days[2], 2),
        (True, days[4], 3),
    ]


def test_overlapping_signals_hold_one_position_per_ticker(spark):
    closes = {
        "A": [9, 100, 110, 99, 500],
        "B": [9, 10, 10, 5, 5],
        BENCHMARK: [50, 0, 55, 0, 60],
    }
    bars = [
        (ticker, june_date(day), float(close))
        for ticker, ticker_closes in closes.items()
        for day, close in enumerate(ticker_closes, start=1)
    ]
    exits = [
        ("A", june_date(2), june_date(4)),
        ("A", june_date(3), june_date(4)),
        ("B", june_date(3), june_date(4)),
    ]
    curve_df = compute_equity_curve(
        spark.createDataFrame(bars, "ticker string, bar_date date, close_px double"),
        spark.createDataFrame(exits, "ticker string, bar_date date, exit_date date"),
        BENCHMARK,
    )
    assert [row[1:] for row in to_sorted_tuples(curve_df)] == [
        pytest.approx((0, 0, 100, 0, 100)),
        pytest.approx((1, 10, 110, 0, 110)),
        pytest.approx((2, -15, 93.5, -15, 110)),
        pytest.approx((0, 0, 93.5, -15, 120)),
    ]
