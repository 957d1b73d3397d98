"""Test models against reference fits and held-out bars, and approximations against exact values."""

import math
from datetime import date

import numpy as np
import pandas as pd
from numpy.testing import assert_allclose

from coilwatch.operators.forecasts import BREAKOUT_FEATURES
from coilwatch.operators.regression import (
    INTERCEPT,
    LinearModel,
    fit_logistic,
    fit_ridge,
)
from coilwatch.plans import models
from coilwatch.plans.quality import approx_download_coverage
from coilwatch.plans.tuning import approx_gate_quantiles
from tests.markets import make_bar, sessions, write_market
from tests.support import run_sql, to_sorted_tuples

SPLIT = pd.Timestamp(date(2025, 1, 1))


def to_sorted_pandas(table) -> pd.DataFrame:
    pdf = table.to_pandas(date_as_object=False)
    return pdf.sort_values(["ticker", "bar_date"], ignore_index=True)


def test_breakout_model_minimises_regularised_loss(spark, sample_market, tmp_path):
    bars = to_sorted_pandas(run_sql("judged_history", sample_market))
    bars = bars.query("ready and breakout_ok and vol_sma_20 > 0 and prior_atr_50 > 0")
    features = np.column_stack(
        [
            np.ones(len(bars)),
            (bars.volume / bars.vol_sma_20).clip(upper=6),
            ((bars.close_px / bars.resistance_50 - 1) * 10).clip(upper=2),
            (bars.prior_atr_10 / bars.prior_atr_50).clip(upper=3),
            ((bars.return_50d - bars.benchmark_return_50d) / 50).clip(-2, 2),
        ]
    )
    labels = (bars.close_in_20 > bars.close_px).values
    train_mask = (bars.date_in_20 < SPLIT).values

    scored_df = models.breakout_success_model(
        spark, sample_market, output_dir=str(tmp_path)
    )
    coefficients = LinearModel.load(
        spark, f"{tmp_path}/breakout_model/coefficients"
    ).coefficients
    weights = np.array([coefficients[name] for name in (INTERCEPT, *BREAKOUT_FEATURES)])
    probabilities = 1 / (1 + np.exp(-features @ weights))
    assert_allclose(
        features[train_mask].T @ (probabilities - labels)[train_mask] + weights,
        0,
        atol=1e-6,
    )
    actual = to_sorted_pandas(scored_df.toArrow())
    assert actual.is_train.tolist() == train_mask.tolist()
    assert actual.won.isna().tolist() == bars.close_in_20.isna().tolist()
    assert_allclose(actual.probability, probabilities)

    holdout_mask = ((bars.bar_date >= SPLIT) & bars.close_in_20.notna()).values
    predictions = (probabilities, labels[train_mask].mean())
    log_losses = [
        -np.log(np.where(labels, p, 1 - p))[holdout_mask].mean() for p in predictions
    ]
    (scores,) = to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/breakout_model/scores")
    )
    assert_allclose(scores, [holdout_mask.sum(), *log_losses])


def test_volume_forecast_matches_ridge_fit_and_beats_mean_baseline(
    spark, sample_market, tmp_path
):
    bars = to_sorted_pandas(run_sql("indicator_table", sample_market))
    bars = bars[(bars.ticker != "^NSEI") & bars.vol_sma_20.notna()]
    next_bars = bars.groupby("ticker")[["bar_date", "volume"]].shift(-1)
    features = np.column_stack(
        [np.ones(len(bars)), np.log1p(bars[["volume", "vol_sma_20"]])]
    )
    targets = np.log1p(next_bars.volume).values
    train_mask = (next_bars.bar_date < SPLIT).values
    augmented_features = np.vstack([features[train_mask], np.eye(3)])
    weights = np.linalg.lstsq(augmented_features, [*targets[train_mask], 0, 0, 0])[0]

    forecasts = to_sorted_pandas(
        models.volume_forecast(spark, sample_market, output_dir=str(tmp_path)).toArrow()
    )
    assert forecasts.is_train.tolist() == train_mask.tolist()
    assert_allclose(forecasts.actual, targets)
    assert_allclose(forecasts.forecast, features @ weights, atol=1e-6)
    scores = spark.read.parquet(f"{tmp_path}/volume_model/scores").first()
    assert scores.model_rmse < scores.mean_rmse


def test_regression_handles_empty_and_separable_data(spark):
    df = spark.range(-500, 500).selectExpr(
        "id + 0.5d as x", "id >= 0 as won", "1d as y"
    )
    assert set(fit_logistic(df.limit(0), ["x"], "won").coefficients.values()) == {0}
    assert set(fit_ridge(df.limit(0), ["x"], "y").coefficients.values()) == {0}
    assert 0 < fit_logistic(df, ["x"], "won").coefficients["x"] < 2


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, sample_market):
    exact = {
        row[:2]: row[2]
        for row in to_sorted_tuples(run_sql("gate_quantities", sample_market))
    }
    approx = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(approx_gate_quantiles(spark, sample_market))
    }
    assert approx.keys() == exact.keys()
    for key, (count, *estimates) in approx.items():
        assert count == len(exact[key])
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            lower_bound = exact[key][max(math.floor((quantile - 0.005) * count) - 1, 0)]
            upper_bound = exact[key][
                min(math.ceil((quantile + 0.005) * count), count - 1)
            ]
            assert lower_bound - 1e-12 <= estimate <= upper_bound + 1e-12


def test_day_with_only_null_volume_has_zero_coverage(spark, tmp_path):
    rows = [
        make_bar("A", day, 1.0, volume=volume)
        for day, volume in zip(sessions(3), (None, 1, None))
    ]
    coverage_df = approx_download_coverage(spark, write_market(tmp_path, raw_bars=rows))
    assert [row[1:] for row in to_sorted_tuples(coverage_df)] == [
        (1, 0, 0, 0),
        (1, 1, 1, 1),
        (1, 0, 0, 1),
    ]


def test_approx_coverage_is_within_five_percent(spark, sample_market):
    exact = to_sorted_tuples(run_sql("exact_download_coverage", sample_market))
    approx = to_sorted_tuples(approx_download_coverage(spark, sample_market))
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    assert_allclose([row[2:] for row in approx], [row[2:] for row in exact], rtol=0.05)
