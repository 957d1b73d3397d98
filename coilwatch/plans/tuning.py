"""Jobs for evaluating the screening gates and tuning their parameters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coilwatch.operators import tuning
from coilwatch.plans import inputs
from coilwatch.settings import DEFAULTS, ScreenSettings, Thresholds


def gate_funnel(
    spark: SparkSession, data_dir: str, *, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Count the equities that pass each gate per day, both individually and cumulatively."""
    return tuning.compute_gate_funnel(
        inputs.load_evaluated_bars(spark, data_dir, settings)
    )


def gate_ablation(
    spark: SparkSession, data_dir: str, *, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Measure each gate's contribution by comparing 20-bar outcomes across all 64 gate subsets."""
    return tuning.compute_gate_ablation(
        inputs.load_evaluated_bars(spark, data_dir, settings)
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: Sequence[Thresholds] = tuning.THRESHOLD_GRID,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Compare threshold sets by their signals and 20-bar wins over the full history."""
    return tuning.sweep_thresholds(
        inputs.load_evaluated_bars(spark, data_dir, settings), grid
    )


def walk_forward_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: Sequence[Thresholds] = tuning.THRESHOLD_GRID,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Select thresholds each quarter using only outcomes known at the time, then evaluate them.

    A sweep's best in-sample result is optimistically biased; this gives out-of-sample performance.
    """
    return tuning.run_walk_forward(
        inputs.load_evaluated_bars(spark, data_dir, settings), grid
    )


def window_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: Sequence[tuning.WindowLengths] = tuning.WINDOW_GRID,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Compare lookback windows for resistance, average volume and return over the full history."""
    return tuning.sweep_windows(inputs.series(spark, data_dir), settings, grid)


def contraction_rule_variants(
    spark: SparkSession, data_dir: str, *, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Identify signals that are sensitive to the definition of a volatility contraction."""
    return tuning.compare_contraction_definitions(
        inputs.series(spark, data_dir), settings
    )


def approx_gate_quantiles(
    spark: SparkSession, data_dir: str, *, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Estimate monthly quantiles of the gate metrics to show how selective each threshold is."""
    return tuning.estimate_metric_quantiles(
        inputs.load_evaluated_bars(spark, data_dir, settings)
    )
