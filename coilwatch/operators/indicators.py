"""Compute the eight screening indicators for every bar, or for each series' last bar only."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilwatch.functions.numbers import percent_change
from coilwatch.operators.series import (
    bar_no,
    ticker_window,
    earlier,
    ticker_window_desc,
    rolling_max,
    rolling_mean,
    cumulative_window,
)
from coilwatch.operators.smoothing import EwmaSpec, with_ewmas
from coilwatch.settings import Spans

INDICATORS = (
    "sma_50",
    "sma_200",
    "prior_atr_10",
    "prior_atr_50",
    "vcp_streak",
    "vol_sma_20",
    "resistance_50",
    "return_50d",
)

# The largest of the high-low range and the gaps to the previous close; null for the first bar.
_TRUE_RANGE = """
    if(previous_close is null, null, greatest(
        abs(high_px - low_px), abs(high_px - previous_close), abs(previous_close - low_px)))
"""

# A constant true range gives equal ATRs; floating-point error must not count as a contraction.
_SUMMATION_TOLERANCE = 1e-13


def is_tight(fast_atr: str, slow_atr: str) -> Column:
    """Return whether the fast ATR is below the slow ATR; false if either is null."""
    return F.expr(f"({fast_atr} < {slow_atr} * {1 - _SUMMATION_TOLERANCE}d) is true")


def count_tight_bars(
    span: int, fast_atr: str = "atr_10", slow_atr: str = "atr_50"
) -> Column:
    """Count how many of the previous ``span`` bars had a fast ATR below the slow ATR.

    The current bar is excluded: a breakout day has a wide range, and only the contraction leading
    up to it matters.
    """
    lookback_window = ticker_window().rowsBetween(-span, -1)
    return F.count_if(is_tight(fast_atr, slow_atr)).over(lookback_window).cast("int")


def resistance(span: int) -> Column:
    """Return the highest high of the previous ``span`` bars, excluding the current bar."""
    return rolling_max("high_px", span, skip=1)


def trailing_return(span: int) -> Column:
    """Return the percent change in the close over ``span`` bars."""
    return percent_change("close_px", earlier("close_px", span))


def with_average_ranges(bars: DataFrame, spans: Spans = Spans()) -> DataFrame:
    """Add ``bar_no``, ``true_range``, ``atr_10`` and ``atr_50``.

    An n-period ATR is the exponentially weighted mean of all true ranges to date, with weight
    ``(1 - 1/n) ** k`` at lag k. It requires n non-null true ranges. Bars with a null true range
    advance the decay but add no weight.
    """
    return _with_ranges(bars, _range_lengths(spans), seeded=False)


def with_seeded_ranges(bars: DataFrame, spans: Spans = Spans()) -> DataFrame:
    """Add ``seeded_atr_10`` and ``seeded_atr_50``: Wilder's ATR, seeded with a simple mean.

    In closed form, the recurrence is a weighted mean in which the first n true ranges have equal
    weight and bars with a null true range are skipped.
    """
    periods = {
        f"seeded_{name}": period for name, period in _range_lengths(spans).items()
    }
    return _with_ranges(bars, periods, seeded=True)


def with_indicators(bars: DataFrame, spans: Spans = Spans()) -> DataFrame:
    """Add the eight ``INDICATORS`` and the columns of ``with_average_ranges`` to cleaned bars.

    Spark prunes the window expressions for any columns the caller does not use.
    """
    has_streak_history = F.col("bar_no") >= spans.streak_bars
    return with_average_ranges(bars, spans).withColumns(
        {
            "sma_50": rolling_mean("close_px", spans.fast_mean_bars),
            "sma_200": rolling_mean("close_px", spans.slow_mean_bars),
            "prior_atr_10": earlier("atr_10"),
            "prior_atr_50": earlier("atr_50"),
            "vcp_streak": F.when(
                has_streak_history, count_tight_bars(spans.streak_bars)
            ),
            "vol_sma_20": rolling_mean("volume", spans.volume_bars),
            "resistance_50": resistance(spans.resistance_bars),
            "return_50d": trailing_return(spans.return_bars),
        }
    )


def last_bar_indicators(
    bars: DataFrame,
    group_cols: Sequence[str] = (),
    spans: Spans = Spans(),
    partition_cols: Sequence[str] = (),
    **extra_aggs: str,
) -> DataFrame:
    """Return the last bar, its indicators and the ``bars`` count per ticker and ``group_cols``.

    The values match ``with_indicators``, but come from a single aggregation on ``age`` (the offset
    from the last bar) instead of sliding windows. ``extra_aggs`` adds named SQL aggregates, which
    can use ``lookback_expr``. ``partition_cols`` is the subset of ``group_cols`` added to the
    repartition key to distribute a ticker's series across tasks.
    """
    periods = _range_lengths(spans)
    streak_bars = spans.streak_bars
    weights = {
        name: f"exp(age * {math.log1p(-1 / period)}d)"
        for name, period in periods.items()
    }
    # ATRs in the streak window differ only in a few recent true ranges, so older sums are reused.
    recent_ranges = {f"_range_{age}": age for age in range(1, streak_bars)}
    older_filter = f"filter (where age >= {streak_bars} and true_range is not null)"
    atr_partials = {
        **{
            name: f"max({lookback_expr('true_range', age)})"
            for name, age in recent_ranges.items()
        },
        **{
            f"_{name}_amount": f"sum({name} * true_range) {older_filter}"
            for name in periods
        },
        **{f"_{name}_mass": f"sum({name}) {older_filter}" for name in periods},
        "_ranges": f"count(*) {older_filter}",
    }

    def sma_expr(column: str, span: int) -> str:
        return f"if(count(*) >= {span}, sum({lookback_expr(column, 0, span - 1)}) / {span}, null)"

    def atr_expr(name: str, lag: int) -> str:
        weighted_sum = f"nvl(_{name}_amount, 0)"
        total_weight = f"nvl(_{name}_mass, 0)"
        count = "_ranges"
        for column, age in list(recent_ranges.items())[lag - 1 :]:
            weight = (1 - 1 / periods[name]) ** age
            weighted_sum += f" + nvl({column}, 0) * {weight}d"
            total_weight += f" + if({column} is null, 0, {weight}d)"
            count += f" + if({column} is null, 0, 1)"
        return f"if({count} >= {periods[name]}, try_divide({weighted_sum}, {total_weight}), null)"

    last_close, base_close = (
        f"max({lookback_expr('close_px', age)})" for age in (0, spans.return_bars)
    )
    aggregates = {
        "bars": "count(*)",
        "bar_date": "max(bar_date)",
        "close_px": last_close,
        "volume": f"max({lookback_expr('volume', 0)})",
        "sma_50": sma_expr("close_px", spans.fast_mean_bars),
        "sma_200": sma_expr("close_px", spans.slow_mean_bars),
        "vol_sma_20": sma_expr("volume", spans.volume_bars),
        "resistance_50": highest_high_expr(1, spans.resistance_bars),
        "return_50d": f"(try_divide({last_close}, {base_close}) - 1) * 100",
        **atr_partials,
        **extra_aggs,
    }
    streak = sum(
        is_tight(atr_expr("atr_10", lag), atr_expr("atr_50", lag)).cast("int")
        for lag in range(1, streak_bars + 1)
    )
    volatility_cols = {
        "prior_atr_10": F.expr(atr_expr("atr_10", 1)),
        "prior_atr_50": F.expr(atr_expr("atr_50", 1)),
        "vcp_streak": F.when(F.col("bars") >= streak_bars, streak),
    }
    window_desc = ticker_window_desc(*group_cols)
    window_cols = {
        "age": F.row_number().over(window_desc) - 1,
        "previous_close": F.lead("close_px").over(window_desc),
    }
    return (
        bars.repartition("ticker", *partition_cols)
        .withColumns(window_cols)
        .selectExpr("*", *_alias_expressions({"true_range": _TRUE_RANGE, **weights}))
        .groupBy("ticker", *group_cols)
        .agg(*map(F.expr, _alias_expressions(aggregates)))
        .withColumns(volatility_cols)
        .drop(*atr_partials)
    )


def lookback_expr(column: str, min_age: int, max_age: int | None = None) -> str:
    """Build SQL that returns ``column`` within the inclusive age range and null outside it.

    For use in ``last_bar_indicators``, where the last bar has age 0.
    """
    max_age = min_age if max_age is None else max_age
    return f"if(age >= {min_age} and age <= {max_age}, {column}, null)"


def highest_high_expr(min_age: int, max_age: int) -> str:
    """Build a SQL aggregate for the highest high in the age range; null if any high is missing.

    For use in ``last_bar_indicators``.
    """
    highs = lookback_expr("high_px", min_age, max_age)
    return f"if(count({highs}) = {max_age - min_age + 1}, max({highs}), null)"


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} as {name}" for name, expression in expressions.items()]


def _range_lengths(spans: Spans) -> dict[str, int]:
    return {"atr_10": spans.fast_range_bars, "atr_50": spans.slow_range_bars}


def _with_ranges(
    bars: DataFrame, periods: Mapping[str, int], *, seeded: bool
) -> DataFrame:
    # Count true ranges directly from the prices to save a window pass: every bar after the first
    # has a true range if its high or low is non-null.
    has_price = F.expr("int(coalesce(high_px, low_px) is not null)")
    range_count = F.sum(has_price).over(cumulative_window(ticker_window())) - F.first(
        has_price
    ).over(cumulative_window(ticker_window()))
    true_ranges = bars.withColumns(
        {
            "bar_no": bar_no(),
            "previous_close": earlier("close_px"),
            "_ranges": range_count,
        }
    ).withColumn("true_range", F.expr(_TRUE_RANGE))
    ewma_specs = [
        EwmaSpec(name, n, ages_from=n if seeded else 0) for name, n in periods.items()
    ]
    smoothed = with_ewmas(
        true_ranges, "true_range", "_ranges" if seeded else "bar_no", ewma_specs
    )
    masked_atrs = {
        name: F.expr(f"if(_ranges >= {n}, {name}, null)") for name, n in periods.items()
    }
    return smoothed.withColumns(masked_atrs).drop("_ranges")
