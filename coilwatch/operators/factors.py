"""Common factors of return vectors, computed as their leading singular vectors."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwatch.functions.literals import doubles
from coilwatch.functions.numbers import sum_columns
from coilwatch.operators.vectors import RETURN_SESSIONS, as_matrix, dot

NUM_FACTORS = 3

_RANK_TOLERANCE = 1e-12


def leading_factors(vectors: DataFrame, num_factors: int = NUM_FACTORS) -> np.ndarray:
    """Return the top right singular vectors of the return matrix, one per row.

    Rows beyond the matrix rank are zero. Each task computes a partial Gram matrix, whose size
    depends only on the number of sessions. Each factor's sign is chosen so that its loadings have
    a non-negative sum.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram, column_sums = 0.0, 0.0
        for matrix in map(as_matrix, batches):
            gram = gram + matrix.T @ matrix
            column_sums = column_sums + matrix.sum(axis=0)
        if isinstance(gram, np.ndarray):
            sums = np.vstack([gram, column_sums]).ravel()
            yield pa.record_batch(
                {"cell": np.arange(len(sums), dtype=np.int64), "amount": sums}
            )

    partial_sums = vectors.select("vector").mapInArrow(
        compute_partial_sums, "cell bigint, amount double"
    )
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
        .sort_by("cell")
    )
    num_sessions = math.isqrt(cells.num_rows)
    factors = np.zeros((num_factors, num_sessions or RETURN_SESSIONS))
    if num_sessions:
        sums = cells["amount"].to_numpy().reshape(num_sessions + 1, num_sessions)
        eigenvalues, eigenvectors = np.linalg.eigh(sums[:-1])
        components = eigenvectors.T[eigenvalues > eigenvalues[-1] * _RANK_TOLERANCE][
            ::-1
        ][:num_factors]
        factors[: len(components)] = (
            components * np.where(components @ sums[-1] < 0, -1, 1)[:, None]
        )
    return factors


def loadings(vectors: DataFrame, factors: np.ndarray) -> DataFrame:
    """Return each ticker's factor loadings and its share of unexplained variance, ``own_share``."""
    loading_cols = {
        f"loading_{factor_no}": dot("vector", doubles(factor))
        for factor_no, factor in enumerate(factors, start=1)
    }
    residual_share = 1 - sum_columns(F.col(name) * F.col(name) for name in loading_cols)
    return vectors.withColumns(loading_cols).select(
        "ticker", *loading_cols, residual_share.alias("own_share")
    )
