"""Jobs that detect time series anomalies missed by row-level validation."""

from pyspark.sql import DataFrame, SparkSession

from coilwatch.operators import repairs
from coilwatch.operators.bars import BAR_KEY
from coilwatch.operators.history import history_start_date
from coilwatch.operators.universe import DOWNLOAD_BATCH_SIZE
from coilwatch.plans import inputs
from coilwatch.session import stage
from coilwatch.settings import DEFAULTS, ScreenSettings


def suspected_splits(
    spark: SparkSession, data_dir: str, *, tolerance: float = repairs.SPLIT_TOLERANCE
) -> DataFrame:
    """Detect persistent price jumps that look like splits, and flag those the source reported.

    An unadjusted split keeps a ticker below its moving averages and resistance for months.
    ``adjusted_bars`` corrects reported splits; the rest require downloading the history again.
    """
    return repairs.detect_splits(inputs.bars(spark, data_dir), tolerance)


def frozen_price_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    frozen_bars: int = repairs.MIN_STALE_PRICE_BARS,
) -> DataFrame:
    """Find runs of unchanged closes, which can be mistaken for a volatility contraction.

    These are caused by suspensions, price limits or a source repeating its last value.
    """
    return repairs.find_stale_price_runs(inputs.bars(spark, data_dir), frozen_bars)


def refetch_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: int = DOWNLOAD_BATCH_SIZE,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Plan download batches to repair gaps, bad prints and missing highs or lows.

    Only issues that overlap the run's lookback window are included. A single missing high excludes
    a ticker from the screen for 50 bars.
    """
    bars = stage(
        inputs.bars(spark, data_dir).select(*BAR_KEY, "high_px", "low_px", "close_px")
    )
    start_date = history_start_date(settings.run_date, settings)
    return repairs.plan_refetch_batches(
        bars, settings.benchmark, start_date, batch_size
    )
