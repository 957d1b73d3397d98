"""Jobs that compute per-ticker indicators, moving average crossovers and contractions."""

from pyspark.sql import DataFrame, SparkSession

from coilwatch.operators import patterns
from coilwatch.operators.bars import BAR_KEY
from coilwatch.operators.benchmark import equities
from coilwatch.operators.indicators import (
    INDICATORS,
    with_average_ranges,
    with_indicators,
    with_seeded_ranges,
)
from coilwatch.plans import inputs
from coilwatch.settings import DEFAULTS, ScreenSettings, Spans


def atr_series(
    spark: SparkSession, data_dir: str, *, spans: Spans = Spans()
) -> DataFrame:
    """Compute each bar's true range and its fast and slow exponential moving averages."""
    bars_with_atr = with_average_ranges(inputs.series(spark, data_dir), spans)
    return bars_with_atr.select(*BAR_KEY, "true_range", "atr_10", "atr_50")


def atr_seeded_series(
    spark: SparkSession, data_dir: str, *, spans: Spans = Spans()
) -> DataFrame:
    """Compute the average true range seeded with a simple average, as charting tools do."""
    bars_with_atr = with_seeded_ranges(inputs.series(spark, data_dir), spans)
    return bars_with_atr.select(*BAR_KEY, "seeded_atr_10", "seeded_atr_50")


def indicator_table(
    spark: SparkSession, data_dir: str, *, spans: Spans = Spans()
) -> DataFrame:
    """Add the screen's eight indicators to every bar; an incomplete lookback window gives null."""
    indicators = with_indicators(inputs.series(spark, data_dir), spans)
    return indicators.select(*BAR_KEY, "close_px", "volume", *INDICATORS)


def moving_average_crosses(
    spark: SparkSession, data_dir: str, *, spans: Spans = Spans()
) -> DataFrame:
    """List trend reversals: the dates when a ticker's fast and slow moving averages crossed."""
    return patterns.detect_ma_crossovers(
        with_indicators(inputs.series(spark, data_dir), spans)
    )


def contraction_episodes(
    spark: SparkSession, data_dir: str, *, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Find low-volatility periods, their degree of contraction and whether a breakout followed."""
    return patterns.find_contraction_periods(
        inputs.load_equity_indicators(spark, data_dir, settings)
    )


def contraction_pattern_search(
    spark: SparkSession,
    data_dir: str,
    *,
    shape: patterns.BasePatternCriteria = patterns.BasePatternCriteria(),
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Find chart bases with progressively shallower pullbacks and declining volume.

    The contraction gate approximates this pattern. Each base includes its pivot (the last peak)
    and a status: ``broke_out`` above the pivot, ``forming`` or ``faded``.
    """
    bars = equities(inputs.series(spark, data_dir), settings.benchmark)
    return patterns.find_contracting_bases(bars, shape)
