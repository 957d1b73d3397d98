"""Jobs that compute market, industry and index context for breakouts."""

from pyspark.sql import DataFrame, SparkSession

from coilwatch.operators import market, membership, trades
from coilwatch.operators.scorecard import scorecard
from coilwatch.plans import inputs
from coilwatch.settings import DEFAULTS, ScreenSettings
from coilwatch.sources.constituent_csv import explode_members
from coilwatch.sources.tables import read_table


def market_breadth(
    spark: SparkSession, data_dir: str, *, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Compute daily market breadth: equities advancing, trending and making new highs."""
    return market.compute_breadth(
        inputs.load_equity_indicators(spark, data_dir, settings)
    )


def relative_strength_ranks(
    spark: SparkSession, data_dir: str, *, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Rank all equities daily by trailing return, with the rank change over 20 bars."""
    return market.compute_strength_ranks(
        inputs.load_equity_indicators(spark, data_dir, settings)
    )


def relative_strength_line(
    spark: SparkSession, data_dir: str, *, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Compute each equity's relative strength line against the benchmark, and its rolling high."""
    return market.compute_strength_line(
        inputs.bars(spark, data_dir), settings.benchmark
    )


def rolling_beta(
    spark: SparkSession,
    data_dir: str,
    *,
    window_size: int = market.BETA_PAIRS,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Compute each equity's rolling beta and alpha against the benchmark."""
    return market.compute_betas(
        inputs.bars(spark, data_dir), settings.benchmark, window_size
    )


def industry_strength(
    spark: SparkSession, data_dir: str, *, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Summarize relative strength and breakouts by industry."""
    scores = scorecard(inputs.read_bar_deliveries(spark, data_dir), settings)
    members = explode_members(inputs.load_constituents(spark, data_dir))
    return market.summarize_industries(
        scores, membership.get_latest_industries(members)
    )


def equal_weight_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weight series for each index using point-in-time membership."""
    membership_intervals = membership.spells(inputs.load_constituents(spark, data_dir))
    return market.compute_equal_weight_levels(
        inputs.bars(spark, data_dir), membership_intervals
    )


def approx_most_active(
    spark: SparkSession, data_dir: str, *, min_share: float = trades.MIN_ACTIVE_SHARE
) -> DataFrame:
    """Find each day's most active tickers by trade count."""
    valid_trades = trades.deduplicate_valid_trades(
        read_table(spark, data_dir, "trade_ticks")
    )
    return trades.find_most_active_tickers(valid_trades, min_share)
