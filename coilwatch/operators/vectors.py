"""Fixed-length ticker vectors, and Arrow/NumPy conversions for matrix products on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilwatch.operators.benchmark import equities
from coilwatch.operators.history import build_close_charts
from coilwatch.operators.series import ticker_window_desc, with_daily_returns
from coilwatch.session import materialize
from coilwatch.settings import CHART_BARS

RETURN_SESSIONS = 250
MIN_RETURNS = 210


def get_recent_sessions(
    bars: DataFrame, benchmark: str, num_sessions: int = RETURN_SESSIONS
) -> DataFrame:
    """Return the benchmark's last ``num_sessions`` dates, with ``slot`` 0 for the latest."""
    slot = F.row_number().over(ticker_window_desc()) - 1
    numbered = bars.where(F.col("ticker") == benchmark).select(
        "bar_date", slot.alias("slot")
    )
    return materialize(numbered.where(F.col("slot") < num_sessions))


def build_return_vectors(
    bars: DataFrame, sessions: DataFrame, benchmark: str, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Build a mean-centred unit vector of daily returns per equity, ordered by session slot.

    Missing returns are filled with 0 before centring. The dot product of two such vectors is their
    Pearson correlation.
    """
    missing_slots = F.array_except(
        F.sequence(F.lit(0), F.lit(sessions.count() - 1)), "known.slot"
    )
    zero_returns = F.transform(
        missing_slots,
        lambda slot: F.struct(slot.alias("slot"), F.lit(0.0).alias("gain")),
    )
    return_series = (
        with_daily_returns(equities(bars, benchmark), gain="close_px")
        .where(F.col("gain").isNotNull())
        .join(F.broadcast(sessions), "bar_date")
        .groupBy("ticker")
        .agg(F.collect_list(F.struct("slot", "gain")).alias("known"))
        .where(F.size("known") >= min_returns)
        .withColumn("values", F.sort_array(F.concat("known", zero_returns))["gain"])
    )
    return _standardize_vectors(return_series, "values", length=1.0)


def build_chart_shapes(
    bars: DataFrame, benchmark: str, chart_bars: int = CHART_BARS
) -> DataFrame:
    """Standardize each equity's latest closes to mean 0 and standard deviation 1."""
    charts = build_close_charts(equities(bars, benchmark), chart_bars)
    complete_charts = charts.where(F.size("closes") == chart_bars)
    return _standardize_vectors(complete_charts, "closes", length=chart_bars**0.5)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two array columns."""
    return _array_sum(F.zip_with(left, right, lambda a, b: a * b))


def distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two array columns."""
    return F.sqrt(_array_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b))))


def as_matrix(rows: pa.Table | pa.RecordBatch, column: str = "vector") -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to the rows of a matrix. Runs on executors."""
    values = pc.list_flatten(rows[column]).to_numpy(zero_copy_only=False)
    return values.reshape(rows.num_rows, len(values) // max(rows.num_rows, 1))


def to_arrow_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row. Runs on executors."""
    list_array = pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])
    return list_array.cast(pa.list_(list_array.type.value_type))


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _standardize_vectors(
    rows: DataFrame, array_column: str, length: float
) -> DataFrame:
    """Return ``ticker`` and a centred ``vector`` with L2 norm ``length``, dropping constant series.

    The mean and the scale are applied in the ``finish`` function of ``aggregate``, which runs once
    per row. As separate columns, Spark would inline them and recompute them for every element.
    """

    def subtract_mean(total: Column) -> Column:
        return F.transform(array_column, lambda x: x - total / F.size(array_column))

    def normalize(sum_of_squares: Column) -> Column:
        return F.transform(
            "centred", lambda x: F.try_divide(x * length, F.sqrt(sum_of_squares))
        )

    centred = F.aggregate(
        array_column, F.lit(0.0), lambda acc, x: acc + x, subtract_mean
    )
    vector = F.aggregate("centred", F.lit(0.0), lambda acc, x: acc + x * x, normalize)
    non_constant_rows = rows.where(
        F.array_min(array_column) < F.array_max(array_column)
    )
    centred_rows = non_constant_rows.withColumn("centred", centred)
    return materialize(centred_rows.select("ticker", vector.alias("vector")))
