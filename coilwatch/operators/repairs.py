"""Detect issues in cleaned bars that distort screening filters, and plan refetches to fix them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwatch.functions.numbers import is_true
from coilwatch.operators import skew
from coilwatch.operators.bars import BAR_KEY, latest_adjustment_factor
from coilwatch.operators.quality import bad_prints, missed_sessions
from coilwatch.operators.series import (
    ticker_window,
    repartition_by_ticker,
    earlier,
    lead_by_ticker,
    segment_number,
)

# New shares per old share in a split; reverse splits use the reciprocals.
SPLIT_RATIOS = (1.5, 2, 3, 4, 5, 10, 20)
SPLIT_TOLERANCE = 0.1
SPLIT_CONFIRMATION_BARS = 3
MIN_STALE_PRICE_BARS = 10

_MAX_STABLE_PRICE_RATIO = 1.25
_ISSUE_COLUMNS = ("missed_sessions", "bad_prints", "partial_bars")


def detect_splits(bars: DataFrame, tolerance: float = SPLIT_TOLERANCE) -> DataFrame:
    """Find sustained jumps in the close that approximately match a common ``split_ratio``.

    To rule out bad prints, the ``SPLIT_CONFIRMATION_BARS`` closes on each side must be stable. A
    jump is ``announced`` if the source's adjustment factor offsets it.
    """
    jump = F.col("jump")
    ratios = [
        ratio
        for forward_ratio in SPLIT_RATIOS
        for ratio in (float(forward_ratio), 1 / forward_ratio)
    ]
    matches = (F.when(F.abs(jump / ratio - 1) <= tolerance, ratio) for ratio in ratios)
    split_ratio = F.coalesce(*matches)
    trailing_window = ticker_window().rowsBetween(1 - SPLIT_CONFIRMATION_BARS, 0)
    has_narrow_range = (
        F.max("close_px").over(trailing_window)
        <= F.min("close_px").over(trailing_window) * _MAX_STABLE_PRICE_RATIO
    )
    is_stable = has_narrow_range & (
        F.count("*").over(trailing_window) == SPLIT_CONFIRMATION_BARS
    )
    return (
        repartition_by_ticker(bars.where("close_px > 0"))
        .withColumns({"settled": is_stable, "factor": latest_adjustment_factor()})
        .withColumns(
            {
                "jump": earlier("close_px") / F.col("close_px"),
                "made_up_for": F.try_divide(earlier("factor"), "factor"),
                "lasts": earlier("settled")
                & lead_by_ticker("settled", SPLIT_CONFIRMATION_BARS - 1),
            }
        )
        .where(F.col("lasts") & split_ratio.isNotNull())
        .select(
            *BAR_KEY,
            jump,
            split_ratio.alias("split_ratio"),
            (F.abs(jump * F.col("made_up_for") - 1) <= tolerance).alias("announced"),
        )
    )


def find_stale_price_runs(
    bars: DataFrame, min_bars: int = MIN_STALE_PRICE_BARS
) -> DataFrame:
    """Return one row per run of at least ``min_bars`` consecutive bars with an identical close."""
    price_changed = is_true(F.col("close_px") != earlier("close_px"))
    is_single_bar_run = price_changed & is_true(
        F.col("close_px") != lead_by_ticker("close_px")
    )
    return (
        repartition_by_ticker(bars)
        .withColumns(
            {
                "run": segment_number(price_changed),
                "next_date": lead_by_ticker("bar_date"),
                "lone": is_single_bar_run,
            }
        )
        .where(~F.col("lone") | F.lit(min_bars <= 1))
        .groupBy("ticker", "run", "close_px")
        .agg(
            F.min("bar_date").alias("start_date"),
            F.max("bar_date").alias("end_date"),
            F.count("*").alias("bars"),
            F.count_if(F.col("volume") == 0).alias("idle_bars"),
            F.bool_or(F.isnull("next_date")).alias("ongoing"),
        )
        .where(F.col("bars") >= min_bars)
        .select(
            "ticker",
            "start_date",
            "end_date",
            "close_px",
            "bars",
            "idle_bars",
            "ongoing",
        )
    )


def plan_refetch_batches(
    bars: DataFrame, benchmark: str, since: date, batch_size: int
) -> DataFrame:
    """Return counts, date range and ``batch_no`` per ticker with issues on or after ``since``.

    A batch is requested from its earliest date, so tickers are batched in order of that date.
    ``bars`` is scanned several times and should be materialized.
    """
    single_day_exprs = ["ticker", "bar_date as first_date", "bar_date as last_date"]
    gaps = missed_sessions(bars, benchmark).selectExpr(
        "ticker",
        "gap_start as first_date",
        "gap_end as last_date",
        "sessions as missed_sessions",
    )
    outliers = bad_prints(bars).selectExpr(*single_day_exprs, "1 as bad_prints")
    partial_bars = bars.where("high_px + low_px is null").selectExpr(
        *single_day_exprs, "1 as partial_bars"
    )
    ticker_issues = (
        gaps.unionByName(outliers, allowMissingColumns=True)
        .unionByName(partial_bars, allowMissingColumns=True)
        .where(F.col("last_date") >= since)
        .groupBy("ticker")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _ISSUE_COLUMNS),
        )
    )
    refetch_queue = ticker_issues.withColumn("queue", F.lit(1))
    numbered = skew.with_window_measures(
        refetch_queue, ["queue"], ["first_date", "ticker"], pos=skew.row_number()
    )
    batch_no = F.ceil(F.col("pos") / batch_size).cast("int")
    return numbered.select(*ticker_issues.columns, batch_no.alias("batch_no"))
