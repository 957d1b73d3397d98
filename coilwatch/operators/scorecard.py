"""Core screening logic: evaluate every usable ticker on its latest bar."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwatch.operators.benchmark import benchmark_closes, equities, join_as_of
from coilwatch.operators.gates import GATE_RESULT_COLUMNS, gate_margins, with_gates
from coilwatch.operators.history import (
    SOURCE_KEY,
    clean_history,
    select_preferred_source,
    usable_history,
    with_origin,
)
from coilwatch.operators.indicators import (
    lookback_expr,
    highest_high_expr,
    last_bar_indicators,
    trailing_return,
)
from coilwatch.session import materialize
from coilwatch.settings import DEFAULTS, ScreenSettings
from coilwatch.sources.tables import BAR_VALUES

SCORECARD_COLUMNS = (
    "ticker",
    "bar_date",
    "close_px",
    "return_50d",
    "benchmark_return_50d",
    *GATE_RESULT_COLUMNS,
)


def last_bars(
    bars: DataFrame, settings: ScreenSettings = DEFAULTS, **extra_aggs: str
) -> DataFrame:
    """Return the latest bar and indicators for each usable ticker, including the benchmark.

    ``bars`` should come from ``clean_history``.
    """
    per_source = last_bar_indicators(bars, ["origin"], settings.spans, **extra_aggs)
    preferred = select_preferred_source(per_source, "bars", settings.min_bars)
    return preferred.withColumn("run_date", F.lit(settings.run_date))


def compute_benchmark_return(
    latest_bars: DataFrame, benchmark: str, run_key: Sequence[str] = ("run_date",)
) -> DataFrame:
    """Return ``benchmark_return_50d`` and ``benchmark_rows`` per run with a usable benchmark."""
    benchmark_bars = latest_bars.where(F.col("ticker") == benchmark)
    return benchmark_bars.selectExpr(
        *run_key, "return_50d as benchmark_return_50d", "bars as benchmark_rows"
    )


def judge(
    latest_bars: DataFrame,
    settings: ScreenSettings = DEFAULTS,
    run_key: Sequence[str] = ("run_date",),
) -> DataFrame:
    """Apply the gates to each latest bar, against the benchmark's latest bar in the same run.

    The dates may differ: a halted ticker is evaluated on its stale bar. ``latest_bars`` is read
    twice, so it should be materialized. The broadcast contains one row per run.
    """
    benchmark = F.broadcast(
        compute_benchmark_return(latest_bars, settings.benchmark, run_key)
    )
    joined = equities(latest_bars, settings.benchmark).join(
        benchmark, list(run_key), "left"
    )
    return with_gates(joined, settings.thresholds)


def scorecard(
    deliveries: DataFrame, settings: ScreenSettings = DEFAULTS, **extra_aggs: str
) -> DataFrame:
    """Return each usable equity's latest bar with indicators, ``extra_aggs`` and gate results."""
    latest_bars = last_bars(clean_history(deliveries, settings), settings, **extra_aggs)
    return judge(materialize(latest_bars), settings)


def find_single_gate_failures(
    scores: DataFrame, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Return ``failed_gate``, ``actual`` and ``bound`` for ready tickers failing only one gate."""
    margins = gate_margins(settings.thresholds)
    failures = [
        F.when(
            ~F.col(f"{gate}_ok"),
            F.struct(
                F.lit(gate).alias("failed_gate"),
                actual.alias("actual"),
                bound.alias("bound"),
            ),
        )
        for gate, (actual, bound) in margins.items()
    ]
    return (
        scores.where(F.col("ready") & (F.col("gates_passed") == len(margins) - 1))
        .withColumn("miss", F.coalesce(*failures))
        .select("ticker", "bar_date", "miss.*")
    )


def compute_breakout_triggers(
    deliveries: DataFrame, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Compute the next bar's trigger price and volume for tickers that only lack a breakout.

    The next volume V is included in its own moving average. With S the sum of the previous n - 1
    volumes, the gate ``V > m * (S + V) / n`` becomes ``V > m * S / (n - m)``. No volume passes
    when m >= n.
    """
    spans = settings.spans
    thresholds = settings.thresholds
    scores = scorecard(
        deliveries,
        settings,
        trigger_price=highest_high_expr(0, spans.resistance_bars - 1),
        prior_volume=f"sum({lookback_expr('volume', 0, spans.volume_bars - 2)})",
    )
    denominator = F.lit(spans.volume_bars - thresholds.volume_multiple)
    spike_volume = F.try_divide(
        F.col("prior_volume") * thresholds.volume_multiple, denominator
    )
    trigger_volume = F.when(
        denominator > 0, F.greatest(F.lit(float(thresholds.volume_floor)), spike_volume)
    )
    return (
        scores.where("ready and trend_ok and contraction_ok and strength_ok")
        .where(F.col("trigger_price").isNotNull())
        .select(
            "ticker",
            "bar_date",
            "close_px",
            "trigger_price",
            (F.col("trigger_price") * thresholds.chase_limit).alias("limit_price"),
            trigger_volume.alias("trigger_volume"),
        )
    )


def build_provisional_scorecard(
    deliveries: DataFrame, tape_bars: DataFrame, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Build the scorecard for usable tickers that have bars in ``tape_bars`` after the run date.

    These bars are appended to both sources but do not count towards source selection.
    """
    columns = [*SOURCE_KEY, *BAR_VALUES]
    is_new = f"bar_date > date '{settings.run_date}'"
    new_bars = materialize(equities(tape_bars, settings.benchmark).where(is_new))
    appended = with_origin(new_bars, new_bars).select(*columns)
    extended = (
        clean_history(deliveries, settings).select(*columns).unionByName(appended)
    )
    per_source = last_bar_indicators(
        extended, ["origin"], settings.spans, downloaded=f"count_if(not {is_new})"
    )
    latest_bars = select_preferred_source(per_source, "downloaded", settings.min_bars)
    with_run_date = latest_bars.withColumn("run_date", F.lit(settings.run_date))
    return judge(materialize(with_run_date), settings).where(is_new)


def reevaluate_stale_bars(
    deliveries: DataFrame, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Re-evaluate stale tickers against the benchmark as of their own latest bar date.

    A ticker is stale if its latest bar predates the benchmark's. Both results are returned.
    """
    aligned = join_as_of(
        scorecard(deliveries, settings),
        benchmark_closes(usable_history(deliveries, settings), settings.benchmark),
        "bar_date",
        session_no=F.col("session_no"),
        aligned_return_50d=trailing_return(settings.spans.return_bars),
    )
    sessions_behind = F.col("benchmark_rows") - F.coalesce("session_no", F.lit(0))
    stale_bars = aligned.where(sessions_behind > 0).withColumns(
        {
            "first_verdict": F.struct("benchmark_return_50d", "passes"),
            "benchmark_return_50d": F.col("aligned_return_50d"),
        }
    )
    return with_gates(stale_bars, settings.thresholds).select(
        "ticker",
        "bar_date",
        sessions_behind.cast("int").alias("sessions_behind"),
        "first_verdict.benchmark_return_50d",
        "aligned_return_50d",
        "first_verdict.passes",
        F.col("passes").alias("passes_aligned"),
    )
