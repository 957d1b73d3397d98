"""The six gates a bar must pass to qualify as a breakout, and the reported breakout metrics."""

from collections.abc import Mapping
from dataclasses import asdict, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilwatch.functions.numbers import ratio
from coilwatch.operators.indicators import INDICATORS
from coilwatch.settings import Thresholds

# SQL predicate template for each gate. Placeholders are fields of ``Thresholds``.
GATE_RULES = {
    "trend": "close_px > sma_200 and sma_50 > sma_200",
    "contraction": "vcp_streak >= {min_streak}",
    "strength": "return_50d > benchmark_return_50d",
    "volume": "volume > {volume_floor} and volume > vol_sma_20 * {volume_multiple}",
    "breakout": "close_px > resistance_50",
    "chase": "close_px <= resistance_50 * {chase_limit}",
}

GATES = tuple(GATE_RULES)
GATE_FLAGS = tuple(f"{gate}_ok" for gate in GATES)
GATE_RESULT_COLUMNS = (*GATE_FLAGS, "gates_passed", "ready", "passes")
METRICS = (
    "volume_spike_pct",
    "distance_from_resistance_pct",
    "atr_ratio",
    "relative_strength",
)
THRESHOLDS = tuple(field.name for field in fields(Thresholds))


def with_gates(df: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Add ``GATE_RESULT_COLUMNS`` to bars that have the indicators and ``benchmark_return_50d``.

    A gate with a null input fails, so the result columns are never null.
    """
    return _with_gate_results(df, asdict(thresholds))


def with_per_row_gates(df: DataFrame) -> DataFrame:
    """Like ``with_gates``, but read the thresholds from each row's ``THRESHOLDS`` columns."""
    return _with_gate_results(df, {name: name for name in THRESHOLDS})


def gate_margins(
    thresholds: Thresholds = Thresholds(),
) -> dict[str, tuple[Column, Column]]:
    """Return each gate's tested value and threshold expressions, valid for ``ready`` bars."""
    close = F.col("close_px")
    resistance = F.col("resistance_50")
    spike_threshold = F.col("vol_sma_20") * thresholds.volume_multiple
    return {
        "trend": (F.least(close, "sma_50"), F.col("sma_200")),
        "contraction": (
            F.col("vcp_streak").cast("double"),
            F.lit(float(thresholds.min_streak)),
        ),
        "strength": (F.col("return_50d"), F.col("benchmark_return_50d")),
        "volume": (
            F.col("volume"),
            F.greatest(F.lit(float(thresholds.volume_floor)), spike_threshold),
        ),
        "breakout": (close, resistance),
        "chase": (close, resistance * thresholds.chase_limit),
    }


def gate_quantities() -> dict[str, Column]:
    """Return the gate inputs normalized for ticker scale. Ratios require a positive denominator."""
    return {
        "volume_ratio": ratio("volume", "vol_sma_20"),
        "resistance_ratio": ratio("close_px", "resistance_50"),
        "atr_ratio": ratio("prior_atr_10", "prior_atr_50"),
        "relative_strength": F.expr("return_50d - benchmark_return_50d"),
    }


def with_metrics(df: DataFrame) -> DataFrame:
    """Add the four ``METRICS`` columns without rounding."""
    quantities = gate_quantities()
    return df.withColumns(
        {
            "volume_spike_pct": (quantities["volume_ratio"] - 1) * 100,
            "distance_from_resistance_pct": (quantities["resistance_ratio"] - 1) * 100,
            "atr_ratio": quantities["atr_ratio"],
            "relative_strength": quantities["relative_strength"],
        }
    )


def _with_gate_results(df: DataFrame, thresholds: Mapping[str, object]) -> DataFrame:
    rules = (rule.format(**thresholds) for rule in GATE_RULES.values())
    flags = {flag: f"(({rule}) is true)" for flag, rule in zip(GATE_FLAGS, rules)}
    not_null_checks = [
        f"{name} is not null" for name in (*INDICATORS, "benchmark_return_50d")
    ]
    is_ready = " and ".join([*not_null_checks, "(resistance_50 > 0) is true"])
    result_exprs = {
        **flags,
        "gates_passed": " + ".join(f"int({flag})" for flag in flags.values()),
        "ready": is_ready,
        "passes": " and ".join([*flags.values(), is_ready]),
    }
    return df.withColumns({name: F.expr(expr) for name, expr in result_exprs.items()})
