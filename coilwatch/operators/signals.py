"""Backtest the screen on every historical bar and compute the outcomes of its signals.

Outcomes use window functions on the indicators' existing partitioning, which avoids a self-join
of the bars.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilwatch.functions.numbers import percent_change
from coilwatch.operators import skew
from coilwatch.operators.bars import BAR_KEY, adjust_prices
from coilwatch.operators.benchmark import benchmark_closes, equities, join_as_of
from coilwatch.operators.gates import METRICS, with_gates, with_metrics
from coilwatch.operators.indicators import INDICATORS, trailing_return, with_indicators
from coilwatch.operators.series import ticker_window, lead_by_ticker, whole
from coilwatch.session import materialize
from coilwatch.settings import DEFAULTS, ScreenSettings

HORIZONS = (5, 20, 60)
OUTCOME_BARS = 20
FAILURE_WINDOW_BARS = 10
STOP_ATR_MULTIPLE = 3.0
COOLDOWN_DAYS = 30

_STOP_SEARCH_SPANS = (32, 256, 2_048, 16_384)


def evaluate_all_bars(
    bars: DataFrame,
    settings: ScreenSettings = DEFAULTS,
    benchmark: DataFrame | None = None,
) -> DataFrame:
    """Add indicators and gate results to each equity bar, using the benchmark as of its date.

    ``seasoned`` flags bars with enough history; only those can be ready or pass.
    Callers that also need ``benchmark_closes`` can pass its result as ``benchmark``.
    """
    benchmark = (
        benchmark_closes(bars, settings.benchmark) if benchmark is None else benchmark
    )
    indicators = with_indicators(equities(bars, settings.benchmark), settings.spans)
    return _evaluate_against_benchmark(indicators, benchmark, settings)


def with_outcome(bars: DataFrame, horizon: int = OUTCOME_BARS) -> DataFrame:
    """Add ``exit_date``, ``exit_close`` and ``won`` from ``horizon`` bars ahead; null if absent."""
    exit_close = lead_by_ticker("close_px", horizon)
    return bars.withColumns(
        {
            "exit_date": lead_by_ticker("bar_date", horizon),
            "exit_close": exit_close,
            "won": exit_close > F.col("close_px"),
        }
    )


def rank_signals(evaluated_bars: DataFrame) -> DataFrame:
    """Return the passing bars with their metrics, ranked within each day by relative strength."""
    columns = ["close_px", "volume", "resistance_50", *METRICS]
    signals = with_metrics(evaluated_bars.where("passes")).select(*BAR_KEY, *columns)
    order = [-F.col("relative_strength"), "ticker"]
    ranked = skew.with_window_measures(
        signals, ["bar_date"], order, day_rank=skew.row_number()
    )
    return ranked.select(*BAR_KEY, F.col("day_rank").cast("int"), *columns)


def compute_forward_returns(
    bars: DataFrame,
    settings: ScreenSettings = DEFAULTS,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Compute the return per signal and horizon, and the benchmark return over the same period."""
    benchmark = benchmark_closes(bars, settings.benchmark)
    exits = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            lead_by_ticker("bar_date", horizon).alias("exit_date"),
            percent_change(lead_by_ticker("close_px", horizon), "close_px").alias(
                "return_pct"
            ),
        )
        for horizon in horizons
    ]
    returns = (
        evaluate_all_bars(bars, settings, benchmark)
        .withColumn("exits", F.array(*exits))
        .where("passes")
        .select(*BAR_KEY, "benchmark_close", F.inline("exits"))
    )
    benchmark_pct = percent_change("benchmark_exit", "benchmark_close")
    return join_as_of(
        returns, benchmark, "exit_date", benchmark_exit=F.col("close_px")
    ).select(
        *BAR_KEY,
        "horizon",
        "exit_date",
        "return_pct",
        benchmark_pct.alias("benchmark_pct"),
        (F.col("return_pct") - benchmark_pct).alias("excess_pct"),
    )


def summarize_forward_returns(returns: DataFrame) -> DataFrame:
    """Aggregate forward returns per horizon by month, by year and overall (``all``)."""
    date_str = F.col("bar_date").cast("string")
    return_pct = F.col("return_pct")
    period = F.explode(
        F.array(date_str.substr(1, 7), date_str.substr(1, 4), F.lit("all"))
    )
    period_returns = returns.select(
        "horizon", period.alias("period"), return_pct, "excess_pct"
    )
    return (
        skew.with_median_flag(period_returns, ["horizon", "period"], "return_pct")
        .groupBy("horizon", "period")
        .agg(
            F.count("*").alias("signals"),
            F.count(return_pct).alias("evaluated"),
            F.count_if(return_pct > 0).alias("wins"),
            F.count_if(F.col("excess_pct") > 0).alias("beat_benchmark"),
            F.avg(return_pct).alias("mean_return"),
            F.avg(F.when(F.col("is_middle"), return_pct)).alias("median_return"),
            F.min(return_pct).alias("worst_return"),
        )
    )


def flag_failed_breakouts(
    evaluated_bars: DataFrame, window_bars: int = FAILURE_WINDOW_BARS
) -> DataFrame:
    """Flag signals that close back below the broken resistance within ``window_bars`` bars."""
    offsets = range(1, window_bars + 1)
    with_lookahead = evaluated_bars.withColumns(
        {
            "closes": F.array_compact(
                F.array(*(lead_by_ticker("close_px", offset) for offset in offsets))
            ),
            "dates": F.array(
                *(lead_by_ticker("bar_date", offset) for offset in offsets)
            ),
        }
    )
    below_resistance = F.transform(
        "closes", lambda close: close < F.col("resistance_50")
    )
    bars_to_failure = F.nullif(F.array_position(below_resistance, True), F.lit(0)).cast(
        "int"
    )
    outcome = (
        F.when(F.col("bars_to_failure").isNotNull(), "failed")
        .when(F.size("closes") == window_bars, "held")
        .otherwise("open")
    )
    return (
        with_lookahead.where("passes")
        .withColumn("bars_to_failure", bars_to_failure)
        .select(
            *BAR_KEY,
            outcome.alias("outcome"),
            F.try_element_at("dates", F.col("bars_to_failure")).alias("failed_date"),
            "bars_to_failure",
            percent_change(F.array_max("closes"), "close_px").alias("best_pct"),
            percent_change(F.array_min("closes"), "close_px").alias("worst_pct"),
        )
    )


def find_trailing_stop_exits(
    evaluated_bars: DataFrame, atr_multiple: float = STOP_ATR_MULTIPLE
) -> DataFrame:
    """Find each signal's first close more than ``atr_multiple`` ATRs below the peak since entry.

    Each signal scans an array of its ticker's bars, whose size is bounded by the calendar. Joining
    signals to all later bars would multiply the row count instead. ``F.aggregate`` cannot exit
    early, so the scan uses chunks of increasing size and skips the rest once the stop is hit.
    """

    def build_state(bars_held: Column, peak: Column, stopped: Column) -> Column:
        return F.struct(
            bars_held.alias("held"), peak.alias("peak"), stopped.alias("stopped")
        )

    def find_exit(signal: Column, index: Column) -> Column:
        def update_state(state: Column, bar: Column) -> Column:
            stop_hit = bar["close_px"] < state["peak"] - signal["distance"]
            next_state = build_state(
                state["held"] + 1, F.greatest(state["peak"], bar["close_px"]), stop_hit
            )
            return F.when(state["stopped"], state).otherwise(next_state)

        def scan_chunk(state: Column, chunk_size: Column) -> Column:
            chunk = F.slice("path", index + state["held"] + 2, chunk_size)
            return F.when(state["stopped"], state).otherwise(
                F.aggregate(chunk, state, update_state)
            )

        def build_exit(final_state: Column) -> Column:
            exit_bar = F.get("path", index + final_state["held"])
            return F.struct(
                signal["bar_date"].alias("bar_date"),
                exit_bar["bar_date"].alias("exit_date"),
                final_state["stopped"].alias("stopped"),
                final_state["held"].alias("bars_held"),
                final_state["peak"].alias("peak_close"),
                percent_change(exit_bar["close_px"], signal["close_px"]).alias(
                    "return_pct"
                ),
            )

        chunk_sizes = F.array_append(F.lit(list(_STOP_SEARCH_SPANS)), F.size("path"))
        initial_state = build_state(F.lit(0), signal["close_px"], F.lit(False))
        return F.when(
            signal["distance"].isNotNull(),
            F.aggregate(chunk_sizes, initial_state, scan_chunk, build_exit),
        )

    stop_distance = F.when(F.col("passes"), F.col("prior_atr_50") * atr_multiple).alias(
        "distance"
    )
    return (
        evaluated_bars.where("seasoned")
        .groupBy("ticker")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("bar_date", "close_px", stop_distance))
            ).alias("path")
        )
        .select("ticker", F.inline(F.array_compact(F.transform("path", find_exit))))
    )


def apply_cooldown(signals: DataFrame, cooldown_days: int = COOLDOWN_DAYS) -> DataFrame:
    """Map each signal to an alert, suppressing a ticker's repeat alerts for ``cooldown_days``."""

    def append_if_due(alerts: Column, day: Column) -> Column:
        is_due = F.datediff(day, F.element_at(alerts, -1)) > cooldown_days
        return F.when(is_due, F.array_append(alerts, day)).otherwise(alerts)

    first_alert = F.slice("days", 1, 1).cast("array<date>")
    alert_no = F.size(F.filter("alerts", lambda day: day <= F.col("bar_date")))
    alert_date = F.element_at("alerts", F.col("alert_no"))
    return (
        signals.groupBy("ticker")
        .agg(F.sort_array(F.collect_list("bar_date")).alias("days"))
        .withColumn("alerts", F.aggregate("days", first_alert, append_if_due))
        .withColumn("bar_date", F.explode("days"))
        .withColumn("alert_no", alert_no)
        .select(
            *BAR_KEY,
            (alert_date == F.col("bar_date")).alias("alerted"),
            alert_date.alias("alert_date"),
            "alert_no",
        )
    )


def compare_adjusted_signals(
    bars: DataFrame, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Return the bars that pass as delivered, after ``adjust_prices``, or both.

    Indicators are recomputed only for tickers that have an adjusted close. For other tickers only
    the benchmark can differ, which matters only for bars above their resistance.
    """
    has_adj_close = F.count("adj_close").over(whole(ticker_window())) > 0
    flagged = bars.withColumn("states_factor", has_adj_close)
    input_cols = ["close_px", *INDICATORS]
    adjusted = with_indicators(
        adjust_prices(flagged.where("states_factor")), settings.spans
    ).select(*BAR_KEY, "factor", F.struct(*input_cols).alias("rescaled"))
    benchmark = materialize(bars.where(F.col("ticker") == settings.benchmark))
    candidates = (
        evaluate_all_bars(flagged, settings, benchmark)
        .where("seasoned and (states_factor or breakout_ok)")
        .withColumnsRenamed({"passes": "delivered", "gates_passed": "delivered_gates"})
        .join(adjusted, list(BAR_KEY), "left")
        .withColumns(
            {
                name: F.expr(f"nvl2(factor, rescaled.{name}, {name})")
                for name in input_cols
            }
        )
    )
    return (
        _evaluate_against_benchmark(candidates, adjust_prices(benchmark), settings)
        .where("delivered or passes")
        .selectExpr(
            *BAR_KEY,
            "if(delivered, if(passes, 'both', 'only_delivered'), 'only_adjusted') as change",
            "coalesce(factor, 1d) as factor",
            "delivered_gates",
            "gates_passed as adjusted_gates",
        )
    )


def _evaluate_against_benchmark(
    indicators: DataFrame, benchmark: DataFrame, settings: ScreenSettings
) -> DataFrame:
    aligned = join_as_of(
        indicators,
        benchmark,
        "bar_date",
        benchmark_date=F.col("bar_date"),
        benchmark_close=F.col("close_px"),
        benchmark_return_50d=trailing_return(settings.spans.return_bars),
    )
    has_min_history = F.col("bar_no") >= settings.min_bars
    return with_gates(aligned, settings.thresholds).withColumns(
        {
            "seasoned": has_min_history,
            "ready": has_min_history & F.col("ready"),
            "passes": has_min_history & F.col("passes"),
        }
    )
