"""Select a run's price history: a fixed lookback window of months, from one source per ticker."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilwatch.functions.tickers import display_symbol
from coilwatch.functions.times import is_between
from coilwatch.operators.bars import adjust_prices, clean_bars
from coilwatch.operators.series import repartition_by_ticker, ticker_window_desc
from coilwatch.settings import DEFAULTS, ScreenSettings

SOURCE_KEY = ("ticker", "origin", "bar_date")


def with_origin(batch: DataFrame, retry: DataFrame) -> DataFrame:
    """Union batch downloads and single-ticker retries, tagging each row with its ``origin``."""
    return batch.withColumn("origin", F.lit("batch")).unionByName(
        retry.withColumn("origin", F.lit("retry"))
    )


def history_start_date(run_date: date, settings: ScreenSettings) -> date:
    """Return the history window's start date. ATRs start from this date, so it affects results."""
    year, month = divmod(
        run_date.year * 12 + run_date.month - 1 - settings.history_months, 12
    )
    if year < date.min.year:
        return date.min
    return date(year, month + 1, min(run_date.day, monthrange(year, month + 1)[1]))


def in_history_window(settings: ScreenSettings) -> Column:
    """Return a date predicate for the run's history window, which Spark pushes down to the scan."""
    return is_between(
        "bar_date", history_start_date(settings.run_date, settings), settings.run_date
    )


def clean_history(
    raw_bars: DataFrame, settings: ScreenSettings = DEFAULTS, adjusted: bool = False
) -> DataFrame:
    """Return each source's cleaned bars in the history window, optionally with adjusted prices."""
    if not adjusted:
        return clean_bars(raw_bars.where(in_history_window(settings)), SOURCE_KEY)
    # The adjustment factor for the first bars may come from a row before the window.
    bars_to_date = raw_bars.where(is_between("bar_date", date.min, settings.run_date))
    bars = clean_bars(bars_to_date, SOURCE_KEY).repartition("ticker")
    return (
        adjust_prices(bars, "origin").drop("factor").where(in_history_window(settings))
    )


def select_preferred_source(
    df: DataFrame, bar_count_expr: str, min_bars: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep each ticker's rows from the first source with at least ``min_bars``: batch, then retry.

    ``bar_count_expr`` is a SQL expression for the number of bars a row represents. Sources are
    never mixed, because they may have been adjusted for splits at different times.
    """
    window = Window.partitionBy("ticker", *group_cols)

    def origin_if_eligible(origin: str) -> Column:
        bar_count = F.sum(F.expr(f"if(origin = '{origin}', {bar_count_expr}, 0)")).over(
            window
        )
        return F.when(bar_count >= min_bars, origin)

    tagged = df.withColumn(
        "_chosen", F.coalesce(origin_if_eligible("batch"), origin_if_eligible("retry"))
    )
    return tagged.where("origin = _chosen").drop("_chosen")


def usable_history(
    raw_bars: DataFrame, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Return the cleaned history of every ticker that has enough bars in a single source."""
    return select_preferred_source(
        repartition_by_ticker(clean_history(raw_bars, settings)), "1", settings.min_bars
    )


def count_bars_by_source(
    raw_bars: DataFrame, bars: DataFrame, min_bars: int
) -> DataFrame:
    """Return each input ticker's ``batch_bars``, ``retry_bars`` and usable ``origin``, if any."""
    tickers = raw_bars.select("ticker")
    combined = tickers.unionByName(
        bars.select("ticker", "origin"), allowMissingColumns=True
    )
    origins = ("batch", "retry")
    bar_counts = (
        F.count_if(F.col("origin") == origin).alias(f"{origin}_bars")
        for origin in origins
    )
    eligible_origins = (
        F.when(F.col(f"{origin}_bars") >= min_bars, origin) for origin in origins
    )
    return (
        combined.groupBy("ticker")
        .agg(*bar_counts)
        .withColumn("origin", F.coalesce(*eligible_origins))
    )


def build_close_charts(bars: DataFrame, num_bars: int) -> DataFrame:
    """Return each ticker's ``symbol`` and most recent ``dates`` and ``closes``, oldest first."""
    points = F.sort_array(F.collect_list(F.struct("bar_date", "close_px")))
    return (
        bars.withColumn("_from_end", F.row_number().over(ticker_window_desc()))
        .where(F.col("_from_end") <= num_bars)
        .groupBy("ticker")
        .agg(points.alias("points"))
        .select(
            "ticker",
            display_symbol(F.col("ticker")).alias("symbol"),
            F.col("points.bar_date").alias("dates"),
            F.col("points.close_px").alias("closes"),
        )
    )
