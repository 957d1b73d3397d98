"""Test indicators against pandas and their recurrence formulas on short, long and dirty series."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from coilwatch.operators.indicators import (
    INDICATORS,
    last_bar_indicators,
    with_average_ranges,
    with_indicators,
    with_seeded_ranges,
)
from coilwatch.settings import Spans

SPANS = [Spans(), Spans(7, 123, 2, 90, 1, 1, 33, 4)]


def series(ticker: str, length: int, missing: float = 0.01) -> pd.DataFrame:
    rng = np.random.default_rng(length)
    close = 100 * np.exp(rng.normal(0, 0.01, length).cumsum())
    prices = {
        name: np.where(rng.random(length) < missing, np.nan, close + offset)
        for name, offset in (
            ("high_px", rng.random(length)),
            ("low_px", -rng.random(length)),
        )
    }
    days = [date(1900, 1, 1) + timedelta(days=2 * i) for i in range(length)]
    columns = {"ticker": ticker, "bar_date": days, **prices, "close_px": close}
    return pd.DataFrame(columns).assign(volume=rng.random(length) * 1e6)


def to_spark_df(spark, *pdfs):
    return spark.createDataFrame(
        pa.Table.from_pandas(pd.concat(pdfs), preserve_index=False)
    )


def to_sorted_pandas(df) -> pd.DataFrame:
    return (
        df.toArrow().to_pandas().sort_values(["ticker", "bar_date"], ignore_index=True)
    )


def expected_indicators(bars: pd.DataFrame, spans: Spans) -> pd.DataFrame:
    close = bars.close_px
    prices = pd.concat([bars.high_px, bars.low_px, close.shift()], axis=1)
    has_range = close.shift().notna() & (prices.count(axis=1) > 1)
    true_range = (prices.max(axis=1) - prices.min(axis=1)).where(has_range)
    fast_atr, slow_atr = (
        true_range.ewm(alpha=1 / period, min_periods=period).mean().shift()
        for period in (spans.fast_range_bars, spans.slow_range_bars)
    )
    values = [
        close.rolling(spans.fast_mean_bars).mean(),
        close.rolling(spans.slow_mean_bars).mean(),
        fast_atr,
        slow_atr,
        (fast_atr < slow_atr).rolling(spans.streak_bars).sum(),
        bars.volume.rolling(spans.volume_bars).mean(),
        bars.high_px.rolling(spans.resistance_bars, closed="left").max(),
        (close / close.shift(spans.return_bars) - 1) * 100,
    ]
    return pd.concat(values, axis=1, keys=INDICATORS)


@pytest.mark.parametrize("spans", SPANS)
def test_indicators_match_pandas_for_every_bar(spark, spans):
    pdfs = [
        series("A", 1),
        series("B", 60),
        series("C", 400, missing=0.3),
        series("D", 20_000),
    ]
    actual = to_sorted_pandas(with_indicators(to_spark_df(spark, *pdfs), spans))
    expected = pd.concat(expected_indicators(pdf, spans) for pdf in pdfs)
    assert_allclose(actual[list(INDICATORS)], expected, rtol=1e-9)


@pytest.mark.parametrize("spans", SPANS)
def test_last_bar_indicators_match_pandas(spark, spans):
    lengths = [1, 4, 5, 11, 12, 50, 51, 52, 55, 199, 200, 500, 501, 502]
    pdfs = [
        series(f"T{length:04}", length, 0.5 if length > 500 else 0)
        for length in lengths
    ]
    actual = to_sorted_pandas(
        last_bar_indicators(to_spark_df(spark, *pdfs), spans=spans)
    )
    expected = pd.concat(expected_indicators(pdf, spans).tail(1) for pdf in pdfs)
    assert actual.bars.tolist() == lengths
    assert_allclose(actual[list(INDICATORS)], expected, rtol=1e-9)


def test_seeded_atr_matches_recurrence_on_long_series(spark):
    actual = to_sorted_pandas(
        with_seeded_ranges(to_spark_df(spark, series("A", 20_000, missing=0.3)))
    )
    for period in (10, 50):
        atr, valid_ranges, expected = math.nan, [], []
        for true_range in actual.true_range:
            if not math.isnan(true_range):
                valid_ranges.append(true_range)
                atr = (atr * (period - 1) + true_range) / period
                if len(valid_ranges) == period:
                    atr = np.mean(valid_ranges)
            expected.append(atr)
        assert_allclose(actual[f"seeded_atr_{period}"], expected, rtol=1e-11)


def test_atr_carries_forward_over_long_run_of_missing_ranges(spark):
    bars = series("A", 40_000, missing=0)
    bars.loc[100:, ["high_px", "low_px"]] = np.nan
    actual = to_sorted_pandas(with_average_ranges(to_spark_df(spark, bars)))
    assert_allclose(actual.atr_10[100:], actual.atr_10[99], rtol=1e-12, equal_nan=False)


def test_outlier_does_not_affect_sma_after_leaving_window(spark):
    bars = series("A", 400)
    bars_with_outlier = bars.assign(close_px=bars.close_px.mask(bars.index == 10, 1e30))
    actual = to_sorted_pandas(with_indicators(to_spark_df(spark, bars_with_outlier)))
    assert_allclose(
        actual.sma_200[210:], bars.close_px.rolling(200).mean()[210:], rtol=1e-12
    )


def test_constant_range_is_not_a_contraction(spark):
    bars_df = to_spark_df(
        spark, series("A", 300).assign(high_px=100.1, low_px=99.8, close_px=100.0)
    )
    assert to_sorted_pandas(with_indicators(bars_df)).vcp_streak.max() == 0
    assert to_sorted_pandas(last_bar_indicators(bars_df)).vcp_streak.max() == 0
