"""L2-regularised linear and logistic regression with a penalised intercept and unscaled features.

Each iteration runs one aggregation of a few sums; only a matrix with one row and column per feature
is solved on the driver. Newton's method needs a handful of passes, where a quasi-Newton solver
would need dozens for the same precision.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coilwatch.functions.literals import create_literal_df
from coilwatch.functions.numbers import sum_columns
from coilwatch.sources.outputs import write_table

INTERCEPT = "intercept"

_MAX_ITERATIONS = 100
_STEP_TOLERANCE = 1e-6
_LOSS_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """Model coefficients keyed by column name, with the intercept under ``INTERCEPT``."""

    coefficients: dict[str, float]

    def value(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        return sum_columns(
            F.expr(_feature_sql(name)) * weight
            for name, weight in self.coefficients.items()
        )

    def probability(self) -> Column:
        """Return the predicted probability, treating the linear predictor as log odds."""
        return 1 / (1 + F.exp(-self.value()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per coefficient."""
        rows = (
            {"feature": name, "coefficient": weight}
            for name, weight in self.coefficients.items()
        )
        write_table(
            create_literal_df(spark, rows, "feature string, coefficient double"), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by ``save``."""
        return cls(dict(spark.read.parquet(path).collect()))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Return the per-row logistic loss in a numerically stable form that cannot overflow."""
    negative_margin = F.when(label, -log_odds).when(~label, log_odds)
    return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(negative_margin))
    )


def fit_ridge(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, l2_penalty: float = 1.0
) -> LinearModel:
    """Minimise the summed squared error plus ``l2_penalty`` times the squared coefficients."""
    names = [INTERCEPT, *feature_cols]
    gram, moments, _ = _aggregate_normal_equations(
        df, names, F.lit(1.0), F.col(label_col), F.lit(0.0)
    )
    return _build_model(
        names, np.linalg.solve(gram + l2_penalty * np.eye(len(names)), moments)
    )


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, l2_penalty: float = 1.0
) -> LinearModel:
    """Minimise the summed log loss plus half of ``l2_penalty`` times the squared coefficients.

    ``df`` is scanned once per iteration, so it should be materialized. A step that increases the
    loss is halved.
    """
    names = [INTERCEPT, *feature_cols]
    weights = np.zeros(len(names))
    step = np.zeros(len(names))
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        trial_weights = weights + step
        scored = df.withColumn("_log_odds", _build_model(names, trial_weights).value())
        probability = 1 / (1 + F.exp(-F.col("_log_odds")))
        hessian, negative_gradient, loss = _aggregate_normal_equations(
            scored,
            names,
            probability * (1 - probability),
            F.col(label_col).cast("double") - probability,
            log_loss(F.col("_log_odds"), F.col(label_col)),
        )
        loss += l2_penalty * trial_weights @ trial_weights / 2
        if loss > best_loss * (1 + _LOSS_TOLERANCE):
            step /= 2
            continue
        weights, best_loss = trial_weights, loss
        step = np.linalg.solve(
            hessian + l2_penalty * np.eye(len(names)),
            negative_gradient - l2_penalty * weights,
        )
        if np.abs(step).max() < _STEP_TOLERANCE:
            return _build_model(names, weights + step)
    raise ArithmeticError(
        f"the logistic fit did not converge in {_MAX_ITERATIONS} steps"
    )


def _feature_sql(name: str) -> str:
    return "1d" if name == INTERCEPT else f"`{name}`"


def _build_model(names: Sequence[str], weights: np.ndarray) -> LinearModel:
    return LinearModel(dict(zip(names, weights.tolist())))


def _aggregate_normal_equations(
    df: DataFrame, names: Sequence[str], weight: Column, response: Column, loss: Column
) -> tuple[np.ndarray, np.ndarray, float]:
    """Sum ``weight * x x'``, ``response * x`` and ``loss``, returning zeros for empty input."""
    terms = [_feature_sql(name) for name in names]
    products = [
        f"_weight * {a} * {b}" for a, b in combinations_with_replacement(terms, 2)
    ]
    summands = [*products, *(f"_response * {term}" for term in terms), "_loss"]
    prepared = df.withColumns({"_weight": weight, "_response": response, "_loss": loss})
    (sums,) = prepared.selectExpr(
        *(f"coalesce(sum({expr}), 0d)" for expr in summands)
    ).collect()
    upper = np.zeros((len(names), len(names)))
    upper[np.triu_indices(len(names))] = sums[: len(products)]
    return upper + np.triu(upper, 1).T, np.array(sums[len(products) : -1]), sums[-1]
