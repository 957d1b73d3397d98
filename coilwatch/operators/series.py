"""Window helpers for time series with at most one row per ticker and date.

Every window here is partitioned by ticker first, so any number of them share a single shuffle.
Values are given as column names or SQL expressions.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coilwatch.functions.numbers import clamp, percent_change
from coilwatch.sources import files

DAILY_RETURN_LIMIT = 20.0

TASK_BYTES_CONF_KEY = "spark.coilwatch.seriesTaskBytes"
DEFAULT_TASK_BYTES = 6 << 20

_TICKER_WINDOW_SQL = "partition by ticker order by bar_date"
_SUBFRAME_BARS = 10


def repartition_by_ticker(bars: DataFrame) -> DataFrame:
    """Repartition by ticker, with one partition for every few megabytes of input files.

    The windows share this shuffle. Sorts and windows buffer a task's rows several times, using
    tens of times their on-disk size. Spark would otherwise size the partitions by compressed
    bytes, and they would grow with the input.
    """
    spark = bars.sparkSession
    task_bytes = int(spark.conf.get(TASK_BYTES_CONF_KEY, str(DEFAULT_TASK_BYTES)))
    num_partitions = math.ceil(files.estimate_input_bytes(bars) / task_bytes)
    return bars.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), "ticker"
    )


def ticker_window(*partition_cols: str) -> WindowSpec:
    """Return a window partitioned by ticker and ``partition_cols``, oldest bar first."""
    return Window.partitionBy("ticker", *partition_cols).orderBy("bar_date")


def ticker_window_desc(*partition_cols: str) -> WindowSpec:
    """Return a window partitioned by ticker and ``partition_cols``, newest bar first."""
    return Window.partitionBy("ticker", *partition_cols).orderBy(F.desc("bar_date"))


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Set the frame to all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def whole(window: WindowSpec) -> WindowSpec:
    """Set the frame to the entire partition.

    Keeping the ordering lets Spark compute it in the same pass as the other ordered windows.
    """
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def bar_no() -> Column:
    """Return the 1-based row number of a bar within its ticker."""
    return F.expr(f"row_number() over ({_TICKER_WINDOW_SQL})")


def earlier(value: str, offset: int = 1) -> Column:
    """Return the lag of ``value`` by ``offset`` bars within each ticker."""
    return F.expr(f"lag({value}, {offset}) over ({_TICKER_WINDOW_SQL})")


def lead_by_ticker(value: str, offset: int = 1) -> Column:
    """Return the lead of ``value`` by ``offset`` bars within each ticker."""
    return F.expr(f"lead({value}, {offset}) over ({_TICKER_WINDOW_SQL})")


def segment_number(is_start: Column) -> Column:
    """Number each ticker's segments of bars, starting a new one wherever ``is_start`` is true."""
    return F.count_if(is_start).over(cumulative_window(ticker_window()))


def with_daily_returns(bars: DataFrame, **close_cols: str) -> DataFrame:
    """Add the percent change since the ticker's previous bar for each ``name=close_column`` pair.

    Both closes must be positive. Returns are clamped so that one bad print cannot dominate.
    """
    lagged = bars.withColumns(
        {name: earlier(close) for name, close in close_cols.items()}
    )
    return lagged.withColumns(
        {
            name: F.when(
                F.expr(f"{close} > 0 and {name} > 0"),
                clamp(percent_change(close, name), DAILY_RETURN_LIMIT),
            )
            for name, close in close_cols.items()
        }
    )


def rolling_sum(value: str, span: int, skip: int = 0) -> Column:
    """Return the rolling sum of a non-null ``value`` over ``span`` bars, ending ``skip`` bars back.

    The result is null if the window is incomplete.
    """
    partial_sums = " + ".join(_build_subframe_aggregates("sum", value, span, skip))
    return F.expr(_null_if_incomplete(partial_sums, span + skip))


def rolling_mean(value: str, span: int) -> Column:
    """Return the rolling mean of a non-null ``value`` over ``span`` bars, or null if incomplete."""
    return rolling_sum(value, span) / span


def rolling_max(value: str, span: int, skip: int = 0) -> Column:
    """Return the rolling maximum over ``span`` bars, ending ``skip`` bars back.

    The result is null if the window is incomplete or contains a null.
    """
    # NaN sorts above every number, so encoding nulls as NaN propagates them through max.
    partial_maxes = ", ".join(
        _build_subframe_aggregates(
            "max", f"coalesce({value}, double('nan'))", span, skip
        )
    )
    return F.expr(
        _null_if_incomplete(
            f"nanvl(greatest({partial_maxes}, null), null)", span + skip
        )
    )


def _build_subframe_aggregates(
    agg_func: str, value: str, span: int, skip: int
) -> list[str]:
    """Build SQL for partial aggregates that cover ``span`` with lagged copies of a short frame.

    Spark recomputes a sliding frame for every row, so this reduces 200 operations per row to 30.
    Subtracting cumulative sums would be as fast, but one huge outlier would then degrade the
    precision of every later value.
    """
    size = _SUBFRAME_BARS * math.ceil(math.sqrt(span) / _SUBFRAME_BARS)
    if span <= size:
        frame = f"rows between {skip + span - 1} preceding and {skip} preceding"
        return [f"{agg_func}({value}) over ({_TICKER_WINDOW_SQL} {frame})"]
    return [
        f"lag({agg_func}({value}) over ({_TICKER_WINDOW_SQL} rows {min(size, span - start) - 1} preceding), "
        f"{skip + start}) over ({_TICKER_WINDOW_SQL})"
        for start in range(0, span, size)
    ]


def _null_if_incomplete(expr: str, min_bars: int) -> str:
    return f"if(row_number() over ({_TICKER_WINDOW_SQL}) >= {min_bars}, {expr}, null)"
