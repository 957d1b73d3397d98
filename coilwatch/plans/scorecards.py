"""Jobs that evaluate the latest bars across the whole market, regardless of symbol lists."""

from pyspark.sql import DataFrame, SparkSession

from coilwatch.operators import scorecard, trades
from coilwatch.operators.gates import GATE_RESULT_COLUMNS
from coilwatch.plans import inputs
from coilwatch.settings import DEFAULTS, ScreenSettings
from coilwatch.sources.tables import read_table


def gate_scorecard(
    spark: SparkSession, data_dir: str, *, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Return the six gate results for the latest bar of each usable equity."""
    scores = scorecard.scorecard(inputs.read_bar_deliveries(spark, data_dir), settings)
    return scores.select(*scorecard.SCORECARD_COLUMNS)


def near_misses(
    spark: SparkSession, data_dir: str, *, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """List the equities that fail exactly one gate, with the actual value and the threshold."""
    scores = scorecard.scorecard(inputs.read_bar_deliveries(spark, data_dir), settings)
    return scorecard.find_single_gate_failures(scores, settings)


def next_session_triggers(
    spark: SparkSession, data_dir: str, *, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Compute the close and volume that would trigger a breakout in the next session.

    Covers trending equities with low volatility that outperform the benchmark.
    """
    return scorecard.compute_breakout_triggers(
        inputs.read_bar_deliveries(spark, data_dir), settings
    )


def provisional_screen(
    spark: SparkSession, data_dir: str, *, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Screen sessions after the run date using bars built from trades, before official bars arrive.

    The trade feed is incomplete, so volumes are understated and the volume gate is biased towards
    false negatives.
    """
    trade_bars = trades.aggregate_daily_bars(
        trades.deduplicate_valid_trades(read_table(spark, data_dir, "trade_ticks"))
    )
    scores = scorecard.build_provisional_scorecard(
        inputs.read_bar_deliveries(spark, data_dir), trade_bars, settings
    )
    return scores.select(
        "ticker",
        "bar_date",
        "close_px",
        "volume",
        "resistance_50",
        *GATE_RESULT_COLUMNS
    )


def stale_bar_review(
    spark: SparkSession, data_dir: str, *, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Re-evaluate equities with a stale latest bar against the benchmark as of that bar's date."""
    return scorecard.reevaluate_stale_bars(
        inputs.read_bar_deliveries(spark, data_dir), settings
    )
