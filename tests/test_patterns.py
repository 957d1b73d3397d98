"""Test contraction bases, trailing stops and adjusted signals with synthetic data and brute force."""

from itertools import groupby, pairwise
from statistics import fmean

import numpy as np
import pytest

from coilwatch.operators.signals import find_trailing_stop_exits
from coilwatch.plans.indicators import contraction_pattern_search
from coilwatch.plans.signals import adjusted_signal_changes
from tests.markets import (
    BENCHMARK,
    write_edge_case_market,
    make_bar,
    sessions,
    write_market,
)
from tests.support import run_sql, to_sorted_tuples


def make_piecewise_linear_bars(ticker, anchor_prices, volumes=(9e5, 1e5)):
    """Build bars by linearly interpolating between ``anchor_prices`` spaced five bars apart."""
    length = 5 * len(anchor_prices) - 4
    closes = np.interp(range(length), range(0, length, 5), anchor_prices)
    daily_volumes = np.linspace(*volumes, length)
    points = zip(sessions(length), closes, daily_volumes)
    return [
        make_bar(ticker, day, close, volume=volume) for day, close, volume in points
    ]


def test_pattern_search_detects_bases_and_rejects_near_misses(spark, tmp_path):
    base_prices = [80, 100, 80, 99, 89.1, 98, 93.1]
    breakout_bars = make_piecewise_linear_bars("BROKE", [*base_prices, 110])
    for bar in breakout_bars[-4:]:
        bar["volume"] = 3e6
    raw_bars = [
        *breakout_bars,
        *make_piecewise_linear_bars("FORMING", [*base_prices, 97]),
        *make_piecewise_linear_bars("FADED", [*base_prices, 96, 60]),
        *make_piecewise_linear_bars("LOUDER", [*base_prices, 110], volumes=(1e5, 9e5)),
        *make_piecewise_linear_bars("WIDENING", [80, 100, 95, 99, 89, 98, 80, 110]),
        *make_piecewise_linear_bars("FALLING", [80, 100, 70, 85, 68, 75, 70, 74]),
        make_bar("BROKE", sessions(99)[0], 0.0),
        make_bar("SINGLE", sessions(1)[0], 1.0, high_px=None),
    ]
    bases_df = contraction_pattern_search(
        spark, write_market(tmp_path, raw_bars=raw_bars)
    )
    expected = [("BROKE", "broke_out"), ("FADED", "faded"), ("FORMING", "forming")]
    assert to_sorted_tuples(bases_df, "ticker", "status") == expected
    for row in to_sorted_tuples(
        bases_df, "pullbacks", "first_depth_pct", "last_depth_pct", "pivot_price"
    ):
        assert row == pytest.approx((3, 20, 5, 98))


def expected_bases(bars):
    closes = [close for _, _, close, _ in bars]
    peak_indices = [
        i
        for i in range(3, len(bars) - 3)
        if max(closes[i - 3 : i]) < closes[i] >= max(closes[i : i + 4])
    ]
    runs = []
    for start, end in pairwise([*peak_indices, len(bars)]):
        trough_idx = closes.index(min(closes[start:end]), start)
        depth = (1 - closes[trough_idx] / closes[start]) * 100
        pullback = {
            "from": bars[start][1],
            "to": bars[end - 1][1],
            "peak": closes[start],
            "depth": depth,
            "volume": fmean(volume for *_, volume in bars[start : trough_idx + 1]),
        }
        previous = runs[-1][-1] if runs else pullback
        is_contracting = (
            depth < previous["depth"] <= 35 and pullback["volume"] < previous["volume"]
        )
        if is_contracting and abs(pullback["peak"] / previous["peak"] - 1) * 100 <= 5:
            runs[-1].append(pullback)
        else:
            runs.append([pullback])
    qualifying_runs = (run for run in runs if len(run) >= 3 and run[-1]["depth"] <= 10)
    return [
        (bars[0][0], run[0]["from"], run[-1]["to"], len(run)) for run in qualifying_runs
    ]


def test_pattern_search_matches_brute_force_on_sample_market(spark, sample_market):
    bars = to_sorted_tuples(
        run_sql("bars_clean", sample_market), "ticker", "bar_date", "close_px", "volume"
    )
    valid_bars = (row for row in bars if row[0] != BENCHMARK and row[2] > 0)
    ticker_series = (list(rows) for _, rows in groupby(valid_bars, lambda row: row[0]))
    expected = [base for rows in ticker_series for base in expected_bases(rows)]
    bases_df = contraction_pattern_search(spark, sample_market)
    assert (
        to_sorted_tuples(bases_df, "ticker", "start_date", "end_date", "pullbacks")
        == expected
        != []
    )


def test_trailing_stop_has_no_maximum_holding_period(spark):
    screened_df = spark.range(20_000).selectExpr(
        "'A' as ticker",
        "date_add(date '1950-01-01', int(id)) as bar_date",
        "if(id = 19990, 1d, 100d + id) as close_px",
        "1d as prior_atr_50",
        "true as seasoned",
        "id in (0, 19958, 19995, 19999) as passes",
    )
    exits = to_sorted_tuples(
        find_trailing_stop_exits(screened_df), "bars_held", "stopped"
    )
    assert exits == [(0, False), (4, False), (32, True), (19_990, True)]


def test_adjusted_signals_match_signals_from_preadjusted_bars(spark, tmp_path):
    raw_dir = write_edge_case_market(tmp_path / "delivered")
    adjusted_bars = run_sql("adjusted_bars", raw_dir)
    adjusted_dir = write_market(
        tmp_path / "adjusted", raw_bars=adjusted_bars.to_pylist()
    )
    factors = {
        row[:2]: row[2]
        for row in to_sorted_tuples(adjusted_bars, "ticker", "bar_date", "factor")
    }
    gate_results = (
        to_sorted_tuples(
            run_sql("gate_history", data_dir),
            "ticker",
            "bar_date",
            "passes",
            "gates_passed",
        )
        for data_dir in (raw_dir, adjusted_dir)
    )
    labels = {
        (True, True): "both",
        (True, False): "only_delivered",
        (False, True): "only_adjusted",
    }
    expected = [
        (*raw[:2], labels[raw[2], adjusted[2]], factors[raw[:2]], raw[3], adjusted[3])
        for raw, adjusted in zip(*gate_results, strict=True)
        if raw[2] or adjusted[2]
    ]
    assert {"both", "only_delivered"} <= {row[2] for row in expected}
    assert to_sorted_tuples(adjusted_signal_changes(spark, raw_dir)) == expected
