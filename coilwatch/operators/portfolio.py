"""An equal-weight portfolio that holds every signal until its exit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coilwatch.functions.numbers import percent_change
from coilwatch.operators.bars import BAR_KEY
from coilwatch.operators.series import (
    before,
    ticker_window,
    cumulative_window,
    with_daily_returns,
)


def compute_equity_curve(
    bars: DataFrame, exits: DataFrame, benchmark: str
) -> DataFrame:
    """Compute daily portfolio and benchmark equity, both rebased to 100 at the first signal.

    A ticker is held from the bar after a signal through its ``exit_date``, and overlapping signals
    count as one position. Holdings use a running maximum, which avoids joining signals to their
    later bars. The cumulative product is computed after aggregation, over one row per day.
    """
    is_held = F.col("bar_date") <= F.max("exit_date").over(before(ticker_window()))
    close = F.col("close_px")
    benchmark_close = F.when((F.col("ticker") == benchmark) & (close > 0), close)
    bars_with_exits = bars.join(
        exits.select(*BAR_KEY, "exit_date"), list(BAR_KEY), "left"
    )
    daily_returns = (
        with_daily_returns(bars_with_exits, gain="close_px")
        .withColumn("held", is_held)
        .groupBy("bar_date")
        .agg(
            F.count_if("held").alias("positions"),
            F.expr("nvl(avg(if(held, nvl(gain, 0), null)), 0)").alias("return_pct"),
            F.count("exit_date").alias("signals"),
            F.max(benchmark_close).alias("market"),
        )
    )
    running_window = cumulative_window(Window.orderBy("bar_date"))
    return (
        daily_returns.withColumn(
            "market", F.last("market", ignorenulls=True).over(running_window)
        )
        .withColumn("signals", F.sum("signals").over(running_window))
        .where(F.col("signals") > 0)
        .withColumn(
            "equity",
            100 * F.product(1 + F.col("return_pct") / 100).over(running_window),
        )
        .select(
            "bar_date",
            "positions",
            "return_pct",
            "equity",
            percent_change("equity", F.max("equity").over(running_window)).alias(
                "drawdown_pct"
            ),
            (F.col("market") / F.first("market").over(running_window) * 100).alias(
                "benchmark_equity"
            ),
        )
    )
