"""Datasets and holdout metrics for the breakout and volume models, using a time-based split.

An example is in the training set only if its label was known before the split date, which prevents
data leakage from the evaluation period.
"""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwatch.functions.numbers import clamp, is_true
from coilwatch.operators.bars import BAR_KEY
from coilwatch.operators.gates import gate_quantities
from coilwatch.operators.regression import LinearModel, log_loss
from coilwatch.operators.series import lead_by_ticker
from coilwatch.operators.signals import with_outcome

SPLIT_DATE = date(2025, 1, 1)

BREAKOUT_FEATURES = ("volume_spike", "overshoot", "tightness", "strength")
VOLUME_FEATURES = ("log_volume", "log_mean_volume")


def breakout_examples(
    gate_results: DataFrame, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Return closes above resistance with ``won``, ``is_train`` and outlier-clipped features."""
    quantities = gate_quantities()
    features = {
        "volume_spike": F.least(quantities["volume_ratio"], F.lit(6.0)),
        "overshoot": F.least((quantities["resistance_ratio"] - 1) * 10, F.lit(2.0)),
        "tightness": F.least(quantities["atr_ratio"], F.lit(3.0)),
        "strength": clamp(quantities["relative_strength"] / 50, 2.0),
    }
    return (
        with_outcome(gate_results)
        .where("ready and breakout_ok and vol_sma_20 > 0 and prior_atr_50 > 0")
        .withColumns({**features, "is_train": is_true(F.col("exit_date") < split_date)})
        .select(*BAR_KEY, "is_train", "won", *BREAKOUT_FEATURES)
    )


def breakout_scores(
    examples: DataFrame, model: LinearModel, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Return one row with the holdout log loss of the model and a training win rate baseline."""
    (win_rate,) = (
        examples.where("is_train").agg(F.avg(F.col("won").cast("double"))).first()
    )
    has_both_classes = win_rate is not None and 0 < win_rate < 1
    baseline_logit = F.lit(
        math.log(win_rate / (1 - win_rate)) if has_both_classes else None
    ).cast("double")
    return examples.where(
        (F.col("bar_date") >= split_date) & F.col("won").isNotNull()
    ).agg(
        F.count("*").alias("held_out"),
        F.avg(log_loss(model.value(), F.col("won"))).alias("model_log_loss"),
        F.avg(log_loss(baseline_logit, F.col("won"))).alias("win_rate_log_loss"),
    )


def volume_examples(indicators: DataFrame, split_date: date = SPLIT_DATE) -> DataFrame:
    """Return bars that have a volume SMA, labelled with the next bar's log volume as ``actual``."""
    return indicators.where(F.col("vol_sma_20").isNotNull()).select(
        *BAR_KEY,
        is_true(lead_by_ticker("bar_date") < split_date).alias("is_train"),
        F.log1p(lead_by_ticker("volume")).alias("actual"),
        F.log1p("volume").alias("log_volume"),
        F.log1p("vol_sma_20").alias("log_mean_volume"),
    )


def volume_scores(
    examples: DataFrame, model: LinearModel, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Return one row with the holdout RMSE of the model and a volume SMA baseline."""
    actual = F.col("actual")
    errors = {
        "model_rmse": model.value() - actual,
        "mean_rmse": F.col("log_mean_volume") - actual,
    }
    return examples.where((F.col("bar_date") >= split_date) & actual.isNotNull()).agg(
        F.count("*").alias("held_out"),
        *(F.sqrt(F.avg(error * error)).alias(name) for name, error in errors.items()),
    )
