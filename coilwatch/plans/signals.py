"""Backtesting jobs that compute historical signals and their outcomes."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coilwatch.operators import market, membership, signals
from coilwatch.operators.bars import BAR_KEY, clean_bars
from coilwatch.operators.gates import GATE_RESULT_COLUMNS
from coilwatch.operators.portfolio import compute_equity_curve
from coilwatch.plans import inputs
from coilwatch.session import resolve_output_dir, stage
from coilwatch.settings import DEFAULTS, ScreenSettings
from coilwatch.sources.stored import StoredTable
from coilwatch.sources.tables import BAR_VALUES, read_downloaded_bars

_SIGNAL_SCHEMA = (
    "ticker string, bar_date date, day_rank int, close_px double, volume double, "
    "resistance_50 double, volume_spike_pct double, distance_from_resistance_pct double, "
    "atr_ratio double, relative_strength double"
)


def gate_history(
    spark: SparkSession, data_dir: str, *, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Evaluate every bar with sufficient history against the benchmark as of that date."""
    evaluated_bars = inputs.load_evaluated_bars(spark, data_dir, settings).where(
        "seasoned"
    )
    return evaluated_bars.select(
        *BAR_KEY, "benchmark_date", "benchmark_return_50d", *GATE_RESULT_COLUMNS
    )


def signal_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Backfill ``signals`` with every bar that passed all gates, ranked within each date.

    A rerun overwrites every date in its input, including dates that no longer have a signal.
    """
    raw_bars = read_downloaded_bars(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/signals"
    table = StoredTable(spark, path, _SIGNAL_SCHEMA, ["bar_date"])
    table.upsert(
        f"backfill-{uuid.uuid4().hex}",
        signals.rank_signals(signals.evaluate_all_bars(clean_bars(raw_bars), settings)),
        remove=raw_bars.select("bar_date").distinct(),
    )
    return table.read()


def signal_forward_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: Sequence[int] = signals.HORIZONS,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Compute each signal's absolute and benchmark-relative forward return at each horizon."""
    return signals.compute_forward_returns(
        inputs.series(spark, data_dir), settings, horizons
    )


def signal_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: Sequence[int] = signals.HORIZONS,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Summarize forward returns per horizon by month, by year and overall."""
    returns = signals.compute_forward_returns(
        inputs.series(spark, data_dir), settings, horizons
    )
    return signals.summarize_forward_returns(returns)


def failed_breakouts(
    spark: SparkSession,
    data_dir: str,
    *,
    window_bars: int = signals.FAILURE_WINDOW_BARS,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Flag whether each signal's price fell back below its resistance within ``window_bars``."""
    return signals.flag_failed_breakouts(
        inputs.load_evaluated_bars(spark, data_dir, settings), window_bars
    )


def trailing_stop_exits(
    spark: SparkSession,
    data_dir: str,
    *,
    atr_multiple: float = signals.STOP_ATR_MULTIPLE,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Find the first close below each signal's trailing stop, with no maximum holding period."""
    return signals.find_trailing_stop_exits(
        inputs.load_evaluated_bars(spark, data_dir, settings), atr_multiple
    )


def portfolio_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    atr_multiple: float = signals.STOP_ATR_MULTIPLE,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Compute daily equity curves for an equal-weight portfolio of signals and the benchmark."""
    bars = stage(inputs.bars(spark, data_dir).select(*BAR_KEY, *BAR_VALUES))
    exits = stage(
        signals.find_trailing_stop_exits(
            signals.evaluate_all_bars(bars, settings), atr_multiple
        )
    )
    return compute_equity_curve(bars, exits, settings.benchmark)


def signal_cooldown(
    spark: SparkSession,
    data_dir: str,
    *,
    cooldown_days: int = signals.COOLDOWN_DAYS,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Flag the signals that trigger an alert, applying a per-ticker cooldown after each alert."""
    signal_bars = inputs.load_evaluated_bars(spark, data_dir, settings).where("passes")
    return signals.apply_cooldown(signal_bars, cooldown_days)


def adjusted_signal_changes(
    spark: SparkSession, data_dir: str, *, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Find the signals added or removed by adjusting for pending splits and dividends."""
    return signals.compare_adjusted_signals(inputs.bars(spark, data_dir), settings)


def point_in_time_signals(
    spark: SparkSession, data_dir: str, *, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Map signals to indexes by point-in-time and current membership to show survivorship bias."""
    signal_bars = inputs.load_evaluated_bars(spark, data_dir, settings).where("passes")
    return market.assign_signals_to_indexes(
        signal_bars, membership.spells(inputs.load_constituents(spark, data_dir))
    )
