"""Validation, deduplication and aggregation of the trade feed.

The feed can be heavily skewed by ticker. Trades are deduplicated on all their columns and then
aggregated, so neither step shuffles all of a ticker's trades into one task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilwatch.functions.numbers import finite, is_true
from coilwatch.functions.times import to_micros, time_bucket, utc_date
from coilwatch.operators.bars import BAR_KEY
from coilwatch.operators.series import before, lead_by_ticker, cumulative_window
from coilwatch.operators.skew import salted_join

TRADE_ORDER = ("traded_at", "trade_id", "price", "qty")
TRADE_KEY = ("ticker", *TRADE_ORDER)
TRADING_DAY_KEY = ("ticker", "trade_date")

MAX_DELAY = timedelta(hours=1)
SESSION_GAP = timedelta(minutes=30)
PRICE_TOLERANCE = 0.01
MIN_ACTIVE_SHARE = 0.005


def invalid_reason() -> Column:
    """Return the reason a tick fails validation, or null if it is valid."""
    invalid_price = ~is_true(finite(F.col("price")) > 0)
    return F.when(invalid_price, "invalid_price").when(
        ~is_true(F.col("qty") > 0), "invalid_qty"
    )


def is_late() -> Column:
    """Return whether a tick was received more than ``MAX_DELAY`` after its trade time."""
    return F.unix_micros("received_at") - F.unix_micros("traded_at") > to_micros(
        MAX_DELAY
    )


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return the valid ticks with their ``trade_date``, without removing duplicates."""
    valid_ticks = ticks.where(invalid_reason().isNull())
    return valid_ticks.select(*TRADE_KEY, utc_date("traded_at").alias("trade_date"))


def deduplicate_valid_trades(ticks: DataFrame) -> DataFrame:
    """Return the valid trades with duplicates removed."""
    return filter_valid_ticks(ticks).distinct()


def trade_aggregates(*names: str) -> list[Column]:
    """Return the named trade aggregate expressions, or all of them if no names are given."""
    sort_key = F.struct(*TRADE_ORDER)
    aggregates = {
        "open_px": F.min(sort_key)["price"],
        "high_px": F.max("price"),
        "low_px": F.min("price"),
        "close_px": F.max(sort_key)["price"],
        "volume": F.sum("qty"),
        "trades": F.count("*"),
        "vwap": F.sum(F.col("price") * F.col("qty")) / F.sum("qty"),
    }
    return [aggregates[name].alias(name) for name in names or aggregates]


def aggregate_daily_bars(trades: DataFrame) -> DataFrame:
    """Aggregate trades into one OHLCV bar per ticker and UTC day, with trade count and VWAP."""
    return trades.groupBy("ticker", F.col("trade_date").alias("bar_date")).agg(
        *trade_aggregates()
    )


def reconcile_trades_with_bars(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare each day's trades with the downloaded bar for volume share and out-of-range prices.

    ``trades`` should be materialized. Only the bars within its date range are read.
    """
    min_date, max_date = trades.agg(F.min("trade_date"), F.max("trade_date")).first()
    reference_bars = bars.where(
        F.col("bar_date").between(min_date, max_date)
    ).selectExpr(
        *BAR_KEY,
        "high_px as bar_high",
        "low_px as bar_low",
        "close_px as bar_close",
        "volume as bar_volume",
    )
    price = F.col("price")
    above_high = price > F.col("bar_high") + PRICE_TOLERANCE
    below_low = price < F.col("bar_low") - PRICE_TOLERANCE
    return (
        salted_join(
            trades.withColumnRenamed("trade_date", "bar_date"),
            reference_bars,
            BAR_KEY,
            "left",
        )
        .groupBy(*BAR_KEY, "bar_close", "bar_volume")
        .agg(
            *trade_aggregates("close_px", "volume"),
            F.count_if(above_high | below_low).alias("outside"),
        )
        .selectExpr(
            *BAR_KEY,
            "close_px as tape_close",
            "volume as tape_volume",
            "bar_close",
            "bar_volume",
            "try_divide(volume, bar_volume) as volume_share",
            "if(bar_close is null, null, outside) as trades_outside",
        )
    )


def find_most_active_tickers(
    trades: DataFrame, min_share: float = MIN_ACTIVE_SHARE
) -> DataFrame:
    """Return the tickers that account for at least ``min_share`` of a day's trades.

    Partial aggregation shuffles one count per ticker, day and task, which is no more than an
    approximate sketch would, so exact counts are used. The broadcast side has one row per day.
    """
    ticker_counts = trades.groupBy("trade_date", "ticker").agg(
        F.count("*").alias("trades")
    )
    daily_totals = ticker_counts.groupBy("trade_date").agg(
        F.sum("trades").alias("day_trades")
    )
    joined = ticker_counts.join(F.broadcast(daily_totals), "trade_date")
    return joined.where(F.col("trades") / F.col("day_trades") >= min_share)


def compute_price_levels(bars: DataFrame, level: Column) -> DataFrame:
    """Compute a ``level`` per bar, effective from the next day through ``valid_until``."""
    valid_until = F.coalesce(
        lead_by_ticker("bar_date"), F.lit("9999-12-31").cast("date")
    )
    levels = bars.select(
        *BAR_KEY, valid_until.alias("valid_until"), level.alias("level")
    )
    return levels.where(F.col("level").isNotNull())


def join_price_levels(ticker_days: DataFrame, levels: DataFrame) -> DataFrame:
    """As-of join the ``level`` of the last bar before ``trade_date``, dropping unmatched rows."""
    trade_date = F.col("trade_date")
    return (
        ticker_days.join(levels, "ticker")
        .where((F.col("bar_date") < trade_date) & (trade_date <= F.col("valid_until")))
        .select(*ticker_days.columns, "level")
    )


def aggregate_time_buckets(
    trades: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate trades into time buckets of width ``gap``, which cannot span two sessions."""
    return (
        trades.groupBy("ticker", time_bucket("traded_at", gap).alias("slot"))
        .agg(
            F.min("traded_at").alias("first_trade_at"),
            F.max("traded_at").alias("last_trade_at"),
            *trade_aggregates("trades", "volume"),
        )
        .drop("slot")
    )


def merge_into_sessions(
    intervals: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize time buckets or existing sessions by merging intervals at most ``gap`` apart.

    A ticker has only a few intervals per ``gap`` of time, regardless of its trade count.
    """
    ticker_window = Window.partitionBy("ticker").orderBy(
        "first_trade_at", "last_trade_at"
    )
    previous_end = F.max("last_trade_at").over(before(ticker_window))
    idle_micros = F.unix_micros("first_trade_at") - F.unix_micros(previous_end)
    session_start = F.when(
        ~is_true(idle_micros <= to_micros(gap)), F.col("first_trade_at")
    )
    return (
        intervals.withColumn(
            "spell", F.max(session_start).over(cumulative_window(ticker_window))
        )
        .groupBy("ticker", "spell")
        .agg(
            F.max("last_trade_at").alias("last_trade_at"),
            F.sum("trades").alias("trades"),
            F.sum("volume").alias("volume"),
        )
        .withColumnRenamed("spell", "first_trade_at")
    )
