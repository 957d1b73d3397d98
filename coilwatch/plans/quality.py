"""Data quality jobs for downloaded bars."""

from pyspark.sql import DataFrame, SparkSession

from coilwatch.operators import quality, trades
from coilwatch.plans import inputs
from coilwatch.session import materialize
from coilwatch.settings import DEFAULTS, ScreenSettings
from coilwatch.sources.tables import read_downloaded_bars, read_table


def bars_quality_report(
    spark: SparkSession, data_dir: str, *, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Count rows dropped by cleaning or still suspect per ticker, and flag short histories."""
    return quality.compute_ticker_quality(
        read_downloaded_bars(spark, data_dir), settings
    )


def download_batch_health(
    spark: SparkSession, data_dir: str, *, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Report how much of each download was new, blank, or too late for that day's run."""
    return quality.compute_batch_health(
        read_downloaded_bars(spark, data_dir), settings.benchmark
    )


def approx_download_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of downloaded tickers and bars."""
    return quality.estimate_coverage(read_downloaded_bars(spark, data_dir))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bars that differ between the batch download and the single-ticker retry."""
    batch_bars = read_downloaded_bars(spark, data_dir, "raw_bars")
    return quality.find_source_mismatches(
        batch_bars, read_downloaded_bars(spark, data_dir, "retry_bars")
    )


def session_gaps(
    spark: SparkSession, data_dir: str, *, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Find consecutive sessions with no bar, due to lost downloads, suspensions or delistings."""
    return quality.missed_sessions(inputs.bars(spark, data_dir), settings.benchmark)


def bad_price_prints(
    spark: SparkSession, data_dir: str, *, factor: float = quality.BAD_PRINT_FACTOR
) -> DataFrame:
    """Flag closes that are local outliers, which could cause a false breakout or mask a real one."""
    return quality.bad_prints(inputs.bars(spark, data_dir), factor=factor)


def tape_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bars with the trade feed, reporting volume coverage and out-of-range trades."""
    valid_trades = trades.deduplicate_valid_trades(
        read_table(spark, data_dir, "trade_ticks")
    )
    return trades.reconcile_trades_with_bars(
        materialize(valid_trades), inputs.bars(spark, data_dir)
    )
