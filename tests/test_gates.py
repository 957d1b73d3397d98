"""Test gate boundary conditions and upstream bar cleaning."""

from datetime import date

import pytest

from coilwatch.operators.gates import GATES, with_gates
from coilwatch.operators.history import history_start_date
from coilwatch.plans.bars import bars_clean, history_load
from coilwatch.settings import DEFAULTS, ScreenSettings, Spans
from tests.markets import BENCHMARK, RUN_DATE, make_bar, make_flat_series, write_market
from tests.support import to_sorted_tuples

PASSING_ROW = {
    "close_px": 104.0,
    "volume": 3e6,
    "sma_50": 95.0,
    "sma_200": 90.0,
    "prior_atr_10": 1.0,
    "prior_atr_50": 2.0,
    "vcp_streak": 3,
    "vol_sma_20": 1e6,
    "resistance_50": 100.0,
    "return_50d": 10.0,
    "benchmark_return_50d": 2.0,
}

# Each case is (overrides for PASSING_ROW, gates expected to fail, whether the bar passes overall).
BOUNDARY_CASES = [
    ({}, set(), True),
    ({"sma_50": 90.0}, {"trend"}, False),
    ({"vcp_streak": 2}, {"contraction"}, False),
    ({"return_50d": 2.0}, {"strength"}, False),
    ({"benchmark_return_50d": None}, {"strength"}, False),
    ({"volume": 1e6, "vol_sma_20": 1.0}, {"volume"}, False),
    ({"vol_sma_20": 2e6}, {"volume"}, False),
    ({"close_px": 100.0}, {"breakout"}, False),
    ({"close_px": 100 * 1.08}, set(), True),
    ({"close_px": 108.000001}, {"chase"}, False),
    ({"resistance_50": None}, {"breakout", "chase"}, False),
    ({"prior_atr_50": None}, set(), False),
]


def test_gate_boundary_conditions(spark):
    rows = [
        {"case": i, **PASSING_ROW, **case[0]} for i, case in enumerate(BOUNDARY_CASES)
    ]
    results = with_gates(spark.createDataFrame(rows)).orderBy("case").collect()
    for result, (overrides, failed_gates, passes) in zip(
        results, BOUNDARY_CASES, strict=True
    ):
        assert {
            gate for gate in GATES if not result[f"{gate}_ok"]
        } == failed_gates, overrides
        assert (result.gates_passed, result.passes) == (
            len(GATES) - len(failed_gates),
            passes,
        ), overrides


def test_deduplicates_to_latest_record_before_dropping_incomplete_bars(spark, tmp_path):
    raw_bars = [
        make_bar("WITHDRAWN", RUN_DATE, 1.0),
        make_bar("WITHDRAWN", RUN_DATE, 1.0, close_px=float("nan")),
        make_bar("FILLED", RUN_DATE, 1.0, volume=None),
        make_bar("FILLED", RUN_DATE, 2.0),
        make_bar("FILLED", RUN_DATE, 3.0, high_px=None, volume=-5.0),
    ]
    bars_df = bars_clean(spark, write_market(tmp_path, raw_bars=raw_bars))
    assert to_sorted_tuples(bars_df, "ticker", "high_px", "close_px", "volume") == [
        ("FILLED", None, 3.0, 0.0)
    ]


def test_history_uses_first_source_with_enough_bars(spark, tmp_path):
    bar_counts = {
        BENCHMARK: (210, 300),
        "RETRIED": (209, 210),
        "SHORT": (209, 209),
        "NEW": (0, 210),
    }
    batch_bars, retry_bars = (
        [
            row
            for ticker, counts in bar_counts.items()
            for row in make_flat_series(ticker, counts[source_idx])
        ]
        for source_idx in (0, 1)
    )
    data_dir = write_market(tmp_path, raw_bars=batch_bars, retry_bars=retry_bars)
    bars_df = history_load(spark, data_dir, output_dir=f"{tmp_path}/out", strict=True)
    assert to_sorted_tuples(bars_df.groupBy("ticker", "origin").count()) == [
        ("NEW", "retry", 210),
        ("RETRIED", "retry", 210),
        (BENCHMARK, "batch", 210),
    ]
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/out/unusable_tickers")) == [
        ("SHORT", 209, 209)
    ]


def test_history_start_date_clamps_to_month_end():
    assert history_start_date(date(2024, 2, 29), DEFAULTS) == date(2022, 2, 28)
    assert history_start_date(
        date(2025, 1, 31), ScreenSettings(history_months=2)
    ) == date(2024, 11, 30)


def test_invalid_settings_raise_value_error():
    with pytest.raises(ValueError, match="at least one bar"):
        Spans(volume_bars=0)
    with pytest.raises(ValueError, match="positive"):
        ScreenSettings(min_bars=0)
