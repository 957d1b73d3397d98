"""Gate ablation and parameter sweeps over the full price history.

Indicators are computed once. Bars that cannot pass under any setting are filtered out before the
rest are exploded per setting, and counts are pre-aggregated per ticker before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import asdict
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilwatch.functions.literals import records, create_literal_df
from coilwatch.functions.numbers import all_of, clamp, percent_change, sum_columns
from coilwatch.operators.bars import BAR_KEY
from coilwatch.operators.benchmark import benchmark_closes, join_as_of
from coilwatch.operators.gates import (
    GATE_FLAGS,
    GATES,
    THRESHOLDS,
    gate_quantities,
    with_gates,
    with_per_row_gates,
)
from coilwatch.operators.indicators import (
    resistance,
    count_tight_bars,
    trailing_return,
    with_seeded_ranges,
)
from coilwatch.operators.series import before, earlier, rolling_mean
from coilwatch.operators.signals import evaluate_all_bars, with_outcome
from coilwatch.settings import DEFAULTS, ScreenSettings, Thresholds


class WindowLengths(NamedTuple):
    """Lookback lengths, in bars, for resistance, average volume and trailing return."""

    resistance_bars: int
    volume_bars: int
    return_bars: int


THRESHOLD_GRID = tuple(
    Thresholds(*values)
    for values in product((1.5, 1.8, 2.5), (1.05, 1.08), (0, 1_000_000), (1, 3, 5))
)
WINDOW_GRID = tuple(
    WindowLengths(*values)
    for values in product((20, 50, 200), (10, 20, 50), (20, 50, 100))
)
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
CASE_RETURN_LIMIT = 50.0

_THRESHOLD_SCHEMA = (
    "volume_multiple double, chase_limit double, volume_floor bigint, min_streak int"
)
_WINDOW_SCHEMA = "resistance_bars int, volume_bars int, return_bars int"
_QUANTILE_ACCURACY = 1_000


def compute_gate_funnel(evaluated_bars: DataFrame) -> DataFrame:
    """Count ready bars per day and gate: total, passing, passing cumulatively, failing only it."""
    flags = [F.col(flag) for flag in GATE_FLAGS]
    fails_one_gate = F.col("gates_passed") == len(GATES) - 1
    stages = [
        F.struct(
            F.lit(gate_no).alias("gate_no"),
            F.lit(gate).alias("gate"),
            F.count("*").alias("judged"),
            F.count_if(flag).alias("passing"),
            F.count_if(all_of(flags[:gate_no])).alias("surviving"),
            F.count_if(fails_one_gate & ~flag).alias("sole_blocker"),
        )
        for gate_no, (gate, flag) in enumerate(zip(GATES, flags), start=1)
    ]
    daily_stages = (
        evaluated_bars.where("ready")
        .groupBy("bar_date")
        .agg(F.array(*stages).alias("stages"))
    )
    return daily_stages.select("bar_date", F.inline("stages"))


def compute_gate_ablation(evaluated_bars: DataFrame) -> DataFrame:
    """Aggregate outcomes of the bars passing each gate subset; gate n is bit n - 1 of the mask."""
    num_subsets = 2 ** len(GATES)
    passed_mask = sum_columns(
        F.col(flag).cast("int") * 2**bit for bit, flag in enumerate(GATE_FLAGS)
    )
    return_pct = percent_change("exit_close", "close_px")
    sums = [F.sum(name).alias(name) for name in ("cases", "wins", "gains")]
    subset_totals = (
        with_outcome(evaluated_bars)
        .where(
            F.col("ready") & (F.col("close_px") > 0) & F.col("exit_close").isNotNull()
        )
        .groupBy("ticker", passed_mask.alias("pattern"))
        .agg(
            F.count("*").alias("cases"),
            F.count_if(return_pct > 0).alias("wins"),
            F.sum(clamp(return_pct, CASE_RETURN_LIMIT)).alias("gains"),
        )
        .withColumn(
            "gate_mask", F.explode(F.sequence(F.lit(0), F.lit(num_subsets - 1)))
        )
        .where("pattern & gate_mask = gate_mask")
        .groupBy("ticker", "gate_mask")
        .agg(*sums)
        .groupBy("gate_mask")
        .agg(F.count("*").alias("tickers"), *sums)
    )
    masks = evaluated_bars.sparkSession.range(num_subsets, numPartitions=1)
    count_columns = ["cases", "tickers", "wins"]
    return (
        masks.select(F.col("id").cast("int").alias("gate_mask"))
        .join(subset_totals, "gate_mask", "left")
        .select(
            "gate_mask",
            *count_columns,
            F.try_divide("gains", "cases").alias("mean_return"),
        )
        .fillna(0, count_columns)
    )


def sweep_thresholds(
    evaluated_bars: DataFrame, grid: Sequence[Thresholds] = THRESHOLD_GRID
) -> DataFrame:
    """Count signals, distinct tickers, signals with an outcome and wins per threshold setting."""
    grid_rows = [asdict(setting) for setting in dict.fromkeys(grid)]
    signals = _evaluate_per_setting(
        with_outcome(evaluated_bars).where(_is_candidate()), grid
    ).where("passes")
    count_exprs = {
        "signals": F.count("*"),
        "evaluated": F.count("won"),
        "wins": F.count_if("won"),
    }
    totals = _aggregate_per_setting(signals, grid_rows, _THRESHOLD_SCHEMA, count_exprs)
    return totals.select(*THRESHOLDS, "signals", "tickers", "evaluated", "wins")


def run_walk_forward(
    evaluated_bars: DataFrame, grid: Sequence[Thresholds] = THRESHOLD_GRID
) -> DataFrame:
    """Pick each quarter's best setting by prior smoothed win rate and score it out of sample.

    A signal is counted in its entry quarter, and again as training data in its exit quarter.
    Each ticker's first bar of a quarter is kept too, so that quarters without signals appear.
    """
    quarter = F.trunc("bar_date", "quarter")
    candidates = (
        with_outcome(evaluated_bars.where("seasoned"))
        .withColumn(
            "opens_quarter",
            ~quarter.eqNullSafe(F.trunc(earlier("bar_date"), "quarter")),
        )
        .where(_is_candidate() | F.col("opens_quarter"))
    )
    quarter_events = _evaluate_per_setting(candidates, grid).select(
        "*", F.posexplode(F.array(quarter, F.trunc("exit_date", "quarter")))
    )
    is_entry = F.col("passes") & (F.col("pos") == 0)
    is_exit = F.col("passes") & (F.col("pos") == 1)
    training_window = before(Window.partitionBy(*THRESHOLDS).orderBy("quarter_start"))
    win_rate = (F.col("train_wins") + 1) / (F.col("train_signals") + 2)
    rank_window = Window.partitionBy("quarter_start").orderBy(
        win_rate.desc(), *THRESHOLDS
    )
    return (
        quarter_events.where(F.col("col").isNotNull())
        .groupBy(F.col("col").alias("quarter_start"), *THRESHOLDS)
        .agg(
            F.count_if(is_exit).alias("train_signals"),
            F.count_if(is_exit & F.col("won")).alias("train_wins"),
            F.count_if(is_entry).alias("signals"),
            F.count_if(is_entry & F.col("won").isNotNull()).alias("evaluated"),
            F.count_if(is_entry & F.col("won")).alias("wins"),
        )
        .withColumns(
            {
                name: F.sum(name).over(training_window)
                for name in ("train_signals", "train_wins")
            }
        )
        .fillna(0, ["train_signals", "train_wins"])
        .withColumn("choice_no", F.row_number().over(rank_window))
        .where(F.col("choice_no") == 1)
        .drop("choice_no")
    )


def sweep_windows(
    bars: DataFrame,
    settings: ScreenSettings = DEFAULTS,
    grid: Sequence[WindowLengths] = WINDOW_GRID,
) -> DataFrame:
    """Count signals, tickers and signals shared with the configured lengths per window setting."""
    if not grid:
        raise ValueError("the grid needs at least one setting")
    grid_rows = [setting._asdict() for setting in dict.fromkeys(grid)]
    # Map each swept column to its window length field and the function that computes it.
    swept_columns = {
        "resistance_50": ("resistance_bars", resistance),
        "vol_sma_20": ("volume_bars", lambda span: rolling_mean("volume", span)),
        "return_50d": ("return_bars", trailing_return),
        "benchmark_return_50d": ("return_bars", trailing_return),
    }
    map_columns, lookup_columns = {}, {}
    for name, (field, compute) in swept_columns.items():
        lengths = sorted({row[field] for row in grid_rows})
        values = F.array(*map(compute, lengths))
        map_columns[f"{name}_by_length"] = F.map_from_arrays(F.lit(lengths), values)
        lookup_columns[name] = F.col(f"{name}_by_length")[F.col(field)]
    benchmark_columns = {
        name: map_columns.pop(name) for name in ["benchmark_return_50d_by_length"]
    }

    benchmark_prices = benchmark_closes(bars, settings.benchmark)
    candidates = (
        evaluate_all_bars(bars, settings, benchmark_prices)
        .withColumns({**map_columns, "by_default": F.col("passes")})
        .where("seasoned and trend_ok and contraction_ok")
        .where(F.col("volume") > settings.thresholds.volume_floor)
    )
    candidates_per_setting = (
        join_as_of(candidates, benchmark_prices, "bar_date", **benchmark_columns)
        .select("*", F.inline(records(grid_rows, _WINDOW_SCHEMA)))
        .withColumns(lookup_columns)
    )
    signals = with_gates(candidates_per_setting, settings.thresholds).where("passes")
    count_exprs = {
        "signals": F.count("*"),
        "shared_with_default": F.count_if("by_default"),
    }
    totals = _aggregate_per_setting(signals, grid_rows, _WINDOW_SCHEMA, count_exprs)
    return totals.select(
        *WindowLengths._fields, "signals", "tickers", "shared_with_default"
    )


def compare_contraction_definitions(
    bars: DataFrame, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Evaluate four definitions of volatility contraction on bars passing the other five gates."""
    min_streak = settings.thresholds.min_streak
    span = settings.spans.streak_bars
    definitions = {
        "three_of_five": F.col("contraction_ok"),
        "latest_only": count_tight_bars(1) == 1,
        "three_in_a_row": count_tight_bars(max(min_streak, 1)) >= min_streak,
        "seeded_three_of_five": count_tight_bars(span, "seeded_atr_10", "seeded_atr_50")
        >= min_streak,
    }
    other_gates_pass = all_of(
        F.col(flag) for flag in GATE_FLAGS if flag != "contraction_ok"
    )
    benchmark_prices = benchmark_closes(bars, settings.benchmark)
    return (
        evaluate_all_bars(
            with_seeded_ranges(bars, settings.spans), settings, benchmark_prices
        )
        .withColumns(definitions)
        .where(F.col("ready") & other_gates_pass)
        .select(*BAR_KEY, *definitions)
    )


def estimate_metric_quantiles(evaluated_bars: DataFrame) -> DataFrame:
    """Approximate the gate metrics' quantiles per month and for ``all``, to 0.1% rank error."""
    metrics = gate_quantities()
    month = F.col("bar_date").cast("string").substr(1, 7)
    sketches = [
        F.struct(
            F.lit(name).alias("metric"),
            F.count(name).alias("n"),
            F.percentile_approx(
                name, list(QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("found"),
        )
        for name in metrics
    ]
    quantile_columns = [
        F.col("found")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        evaluated_bars.where("ready")
        .withColumns(metrics)
        .withColumn("period", F.explode(F.array(month, F.lit("all"))))
        .groupBy("period")
        .agg(F.array(*sketches).alias("sketches"))
        .select("period", F.inline("sketches"))
        .where(F.col("n") > 0)
        .select("metric", "period", "n", *quantile_columns)
    )


def _is_candidate() -> Column:
    """Return whether a bar passes the gates that have no threshold."""
    return F.expr("ready and trend_ok and strength_ok and breakout_ok")


def _evaluate_per_setting(
    candidates: DataFrame, grid: Sequence[Thresholds]
) -> DataFrame:
    grid_array = records(map(asdict, dict.fromkeys(grid)), _THRESHOLD_SCHEMA)
    return with_per_row_gates(candidates.select("*", F.inline(grid_array)))


def _aggregate_per_setting(
    signals: DataFrame,
    grid_rows: Sequence[dict],
    schema: str,
    count_exprs: dict[str, Column],
) -> DataFrame:
    """Aggregate ``count_exprs`` and distinct ``tickers`` per setting; zero if it has no signals."""
    grid_df = create_literal_df(signals.sparkSession, grid_rows, schema)
    setting_columns = grid_df.columns
    totals = (
        signals.groupBy("ticker", *setting_columns)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .groupBy(*setting_columns)
        .agg(
            F.count("*").alias("tickers"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
    )
    return grid_df.join(totals, setting_columns, "left").fillna(
        0, ["tickers", *count_exprs]
    )
