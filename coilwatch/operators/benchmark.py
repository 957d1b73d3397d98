"""Use the benchmark as the trading calendar and performance baseline.

The clean benchmark series has at most one row per calendar day, regardless of the number of
tickers. It can therefore be broadcast, so joins preserve the bars' partitioning by ticker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilwatch.operators.series import bar_no, lead_by_ticker
from coilwatch.session import materialize


def equities(bars: DataFrame, benchmark: str) -> DataFrame:
    """Return the rows for all tickers except the benchmark."""
    return bars.where(F.col("ticker") != benchmark)


def benchmark_closes(bars: DataFrame, benchmark: str) -> DataFrame:
    """Return the benchmark's closes with a 1-based ``session_no``, materialized for reuse."""
    closes = bars.where(F.col("ticker") == benchmark).select(
        "ticker", "bar_date", "close_px"
    )
    return materialize(closes.repartition("ticker").withColumn("session_no", bar_no()))


def join_as_of(
    rows: DataFrame, series: DataFrame, day: str, **values: Column
) -> DataFrame:
    """Add ``values`` from the latest bar of a single-ticker ``series`` on or before ``day``.

    Each bar is forward-filled until the next one, which turns the as-of join into an equi-join.
    Dates after the last bar match that bar. Dates before the first bar get nulls.
    """
    valid_from = F.unix_date("bar_date")
    valid_to = F.coalesce(lead_by_ticker("unix_date(bar_date) - 1"), valid_from)
    daily_lookup = series.select(
        F.sequence(valid_from, valid_to).alias("_days"),
        *(value.alias(name) for name, value in values.items()),
    ).selectExpr("explode(_days) as _day", *values)
    max_day = series.agg(F.max(valid_from)).scalar()
    join_key = F.when(F.isnotnull(day), F.least(F.unix_date(day), max_day))
    keyed_rows = rows.drop(*values).withColumn("_day", join_key)
    return keyed_rows.join(F.broadcast(daily_lookup), "_day", "left").drop("_day")


def with_session_no(bars: DataFrame, benchmark_series: DataFrame) -> DataFrame:
    """Add ``session_no`` (session count through the bar's date) and an ``on_session`` flag."""
    joined_bars = join_as_of(
        bars,
        benchmark_series,
        "bar_date",
        session_no=F.col("session_no"),
        session_date=F.col("bar_date"),
    )
    on_session = F.col("bar_date").eqNullSafe(F.col("session_date"))
    flagged_bars = joined_bars.withColumn("on_session", on_session).drop("session_date")
    return flagged_bars.fillna(0, ["session_no"])
