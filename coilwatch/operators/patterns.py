"""Event and chart pattern detection within each ticker's time series."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coilwatch.functions.numbers import is_true, percent_change
from coilwatch.operators.bars import BAR_KEY, bar_adjustment_factor
from coilwatch.operators.indicators import is_tight
from coilwatch.operators.series import (
    ticker_window,
    earlier,
    lead_by_ticker,
    rolling_max,
    cumulative_window,
    segment_number,
    whole,
)

ADJUSTMENT_TOLERANCE = 0.002
DIVIDEND_RATIO_BOUNDS = (0.8, 1.25)


@dataclass(frozen=True)
class BasePatternCriteria:
    """Thresholds for detecting a contracting base. Depths and peak drift are percentages."""

    peak_bars: int = 3
    min_pullbacks: int = 3
    max_first_depth: float = 35.0
    max_last_depth: float = 10.0
    max_peak_drift: float = 5.0


def detect_adjustment_events(bars: DataFrame) -> DataFrame:
    """Find adjustment factor changes, labelling small ones dividends and large ones splits."""
    ratio = F.col("ratio")
    event_type = F.when(ratio.between(*DIVIDEND_RATIO_BOUNDS), "dividend").otherwise(
        "split"
    )
    return (
        bars.withColumn("factor", bar_adjustment_factor())
        .where(F.col("factor").isNotNull())
        .select(
            *BAR_KEY,
            earlier("bar_date").alias("previous_date"),
            F.try_divide(earlier("factor"), "factor").alias("ratio"),
        )
        .where(F.abs(ratio - 1) > ADJUSTMENT_TOLERANCE)
        .withColumn("kind", event_type)
    )


def detect_ma_crossovers(indicators: DataFrame) -> DataFrame:
    """Return crossovers of the 50-bar and 200-bar SMAs, with the number of bars each lasted."""
    end_bar_no = F.coalesce(lead_by_ticker("bar_no"), F.col("last_bar_no") + 1)
    return (
        indicators.where(F.col("sma_200").isNotNull())
        .withColumn("direction", F.expr("if(sma_50 > sma_200, 'up', 'down')"))
        .withColumns(
            {
                "crossed": F.col("direction") != earlier("direction"),
                "last_bar_no": F.max("bar_no").over(whole(ticker_window())),
            }
        )
        .where("crossed")
        .select(
            *BAR_KEY,
            "direction",
            "sma_50",
            "sma_200",
            (end_bar_no - F.col("bar_no")).alias("bars_lasted"),
            lead_by_ticker("bar_date").alias("next_cross_date"),
        )
    )


def find_contraction_periods(indicators: DataFrame) -> DataFrame:
    """Return each run of consecutive tight bars, with its minimum ATR ratio and first breakout."""
    is_breakout = F.col("close_px") > F.col("resistance_50")
    return (
        indicators.withColumn("tight", is_tight("prior_atr_10", "prior_atr_50"))
        .withColumns(
            {
                "episode": segment_number(~F.col("tight")),
                "next_date": lead_by_ticker("bar_date"),
            }
        )
        .where("tight")
        .groupBy("ticker", "episode")
        .agg(
            F.min("bar_date").alias("start_date"),
            F.max("bar_date").alias("end_date"),
            F.count("*").cast("int").alias("bars"),
            F.min(F.try_divide("prior_atr_10", "prior_atr_50")).alias("tightest_ratio"),
            F.min(F.when(is_breakout, F.col("bar_date"))).alias("breakout_date"),
            F.bool_or(F.isnull("next_date")).alias("ongoing"),
        )
        .drop("episode")
    )


def pullbacks(bars: DataFrame, peak_bars: int) -> DataFrame:
    """Return each peak-to-peak segment, with its depth and mean volume from peak to trough.

    A peak is a positive close above the previous ``peak_bars`` closes and no lower than the next
    ``peak_bars``. ``bar_date`` is the peak date, and ``regained_on`` is the first date that closes
    above the peak, if no later than the next peak. The recovery is excluded from the mean volume
    because that is where breakout volume surges.
    """
    close = F.col("close_px")
    max_before = rolling_max("close_px", peak_bars, skip=1)
    max_after = F.max(close).over(ticker_window().rowsBetween(1, peak_bars))
    has_full_lookahead = lead_by_ticker("bar_date", peak_bars).isNotNull()
    is_peak = is_true((close > max_before) & (close >= max_after) & has_full_lookahead)
    peak = F.last(F.when(F.col("is_peak"), close), ignorenulls=True).over(
        cumulative_window(ticker_window())
    )
    higher_peak_date = F.when(
        lead_by_ticker("peak") > F.col("peak"), lead_by_ticker("bar_date")
    )
    pullback_window = Window.partitionBy("ticker", "pullback")
    trough_date = F.min(F.struct(close, "bar_date")).over(pullback_window)["bar_date"]
    return (
        bars.where(close > 0)
        .withColumn("is_peak", is_peak)
        .withColumns({"pullback": segment_number(F.col("is_peak")), "peak": peak})
        .where(F.col("pullback") > 0)
        .withColumn("falling", F.col("bar_date") <= trough_date)
        .groupBy("ticker", "pullback", "peak")
        .agg(
            F.min("bar_date").alias("bar_date"),
            F.max("bar_date").alias("end_date"),
            ((1 - F.min(close) / F.col("peak")) * 100).alias("depth"),
            F.avg(F.when(F.col("falling"), F.col("volume"))).alias("volume"),
            F.min(F.when(close > F.col("peak"), F.col("bar_date"))).alias(
                "regained_on"
            ),
        )
        .withColumn("regained_on", F.coalesce("regained_on", higher_peak_date))
    )


def find_contracting_bases(
    bars: DataFrame, criteria: BasePatternCriteria = BasePatternCriteria()
) -> DataFrame:
    """Find runs of pullbacks with similar peak prices and decreasing depth and volume."""
    is_contracting = (
        (F.col("depth") < earlier("depth"))
        & (earlier("depth") <= criteria.max_first_depth)
        & (F.col("volume") < earlier("volume"))
        & (F.abs(percent_change("peak", earlier("peak"))) <= criteria.max_peak_drift)
    )
    pullback_struct = F.struct(
        "bar_date", "end_date", "depth", "volume", "peak", "regained_on", "is_last"
    )
    first = F.get("steps", 0)
    last = F.element_at("steps", -1)
    status = (
        F.when(last["regained_on"].isNotNull(), "broke_out")
        .when(last["is_last"], "forming")
        .otherwise("faded")
    )
    return (
        pullbacks(bars, criteria.peak_bars)
        .withColumns(
            {
                "base": segment_number(~is_true(is_contracting)),
                "is_last": lead_by_ticker("peak").isNull(),
            }
        )
        .groupBy("ticker", "base")
        .agg(F.sort_array(F.collect_list(pullback_struct)).alias("steps"))
        .where(
            (F.size("steps") >= criteria.min_pullbacks)
            & (last["depth"] <= criteria.max_last_depth)
        )
        .select(
            "ticker",
            first["bar_date"].alias("start_date"),
            last["end_date"].alias("end_date"),
            F.size("steps").alias("pullbacks"),
            first["depth"].alias("first_depth_pct"),
            last["depth"].alias("last_depth_pct"),
            F.try_divide(last["volume"], first["volume"]).alias("volume_ratio"),
            last["peak"].alias("pivot_price"),
            status.alias("status"),
            last["regained_on"].alias("breakout_date"),
        )
    )
