"""Clean and deduplicate raw deliveries into one daily bar per ticker and date.

Deliveries can be heavily skewed because every download refetches the benchmark. Deduplication
therefore uses an aggregation, which combines duplicates before the shuffle. Afterwards a ticker has
at most one row per calendar day, which makes per-ticker windows safe at any scale.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilwatch.functions.numbers import finite
from coilwatch.functions.times import utc_date
from coilwatch.operators.series import ticker_window, cumulative_window
from coilwatch.operators.skew import sift
from coilwatch.session import stage
from coilwatch.sources.tables import BAR_VALUES, PRICES

BAR_KEY = ("ticker", "bar_date")
CROWDED_TICKER_ROWS = 20_000


def with_finite_values(deliveries: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices and volumes with null."""
    numeric_columns = [
        name for name in (*BAR_VALUES, "adj_close") if name in deliveries.columns
    ]
    return deliveries.withColumns(
        {name: finite(F.col(name)) for name in numeric_columns}
    )


def is_blank() -> Column:
    """Check for a null close or volume. A blank latest delivery is a tombstone for its bar."""
    return F.col("close_px").isNull() | F.col("volume").isNull()


def traded_volume() -> Column:
    """Return the volume with negative values clamped to zero."""
    return F.when(F.col("volume") < 0, 0.0).otherwise(F.col("volume"))


def latest_delivery_aggs(value_columns: Sequence[str]) -> list[Column]:
    """Build aggregates selecting ``value_columns`` and ``ingest_seq`` from a group's latest row.

    ``ingest_seq`` is unique, so all values come from the same row. Aggregating each column rather
    than a struct lets Spark use hash aggregation instead of sort aggregation.
    """
    value_aggs = [F.max_by(name, "ingest_seq").alias(name) for name in value_columns]
    return [*value_aggs, F.max("ingest_seq").alias("ingest_seq")]


def get_latest_deliveries(
    deliveries: DataFrame, key_columns: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Return the latest delivery per key, including blanks, with non-finite values set to null."""
    value_columns = [
        name for name in (*BAR_VALUES, "adj_close") if name in deliveries.columns
    ]
    return with_finite_values(
        deliveries.groupBy(*key_columns).agg(*latest_delivery_aggs(value_columns))
    )


def drop_blanks(deliveries: DataFrame) -> DataFrame:
    """Drop rows with a null close or volume, and clamp negative volumes to zero."""
    return deliveries.where(~is_blank()).withColumn("volume", traded_volume())


def clean_bars(
    deliveries: DataFrame, key_columns: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Return the latest bar per key, dropping keys whose latest delivery is blank."""
    return drop_blanks(get_latest_deliveries(deliveries, key_columns))


def deduplicate_hot_tickers(
    deliveries: DataFrame,
    key_columns: Sequence[str] = BAR_KEY,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Keep only the latest delivery per key for hot tickers, and all rows for other tickers.

    This removes the skew, so one shuffle by ticker can serve both cleaning and windows. The
    deduplicated rows are staged, so each use of the result scans ``deliveries`` once. Pass
    ``counts`` with a precomputed ``count`` per ticker to avoid an additional scan.
    """
    if counts is None:
        counts = deliveries.groupBy("ticker").count()
    hot_tickers = stage(
        counts.where(F.col("count") > CROWDED_TICKER_ROWS).select("ticker")
    )
    hot_rows, other_rows = sift(
        deliveries, hot_tickers, ["ticker"], hot_tickers.count()
    )
    deduped_rows = stage(get_latest_deliveries(hot_rows, key_columns))
    return other_rows.select(deduped_rows.columns).union(deduped_rows)


def get_bars_for_tickers(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Filter clean bars to the given ``tickers``.

    If ``tickers`` is small enough to broadcast, Spark filters during the scan. Otherwise the join
    runs after deduplication, when the data is no longer skewed.
    """
    return bars.join(stage(tickers.select("ticker").distinct()), "ticker", "left_semi")


def distinct_dates(df: DataFrame, date_expr: Column) -> list[date]:
    """Collect the sorted distinct values of a date expression (at most one per calendar day)."""
    return sorted(
        row.day for row in df.select(date_expr.alias("day")).distinct().collect()
    )


def get_download_dates(deliveries: DataFrame, until: date | None = None) -> list[date]:
    """Return UTC download dates in ascending order, optionally up to and including ``until``."""
    days = distinct_dates(deliveries, utc_date("fetched_at"))
    return [day for day in days if until is None or day <= until]


def bar_adjustment_factor() -> Column:
    """Return ``adj_close / close_px`` if both are positive, otherwise null."""
    has_positive_closes = (F.col("adj_close") > 0) & (F.col("close_px") > 0)
    return F.when(has_positive_closes, F.try_divide("adj_close", "close_px"))


def latest_adjustment_factor(*partition_columns: str) -> Column:
    """Forward-fill the adjustment factor per ticker, defaulting to 1."""
    latest_factor = F.last(bar_adjustment_factor(), ignorenulls=True).over(
        cumulative_window(ticker_window(*partition_columns))
    )
    return F.coalesce(latest_factor, F.lit(1.0))


def adjust_prices(bars: DataFrame, *partition_columns: str) -> DataFrame:
    """Scale prices by ``latest_adjustment_factor`` and add it as the ``factor`` column."""
    adjusted_prices = {name: F.col(name) * F.col("factor") for name in PRICES}
    return bars.withColumn(
        "factor", latest_adjustment_factor(*partition_columns)
    ).withColumns(adjusted_prices)


def resample(bars: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Aggregate to one bar per ticker and calendar period (week, month, quarter or year)."""
    period_starts = [
        F.struct(
            F.lit(period).alias("period"),
            F.trunc("bar_date", period).alias("period_start"),
        )
        for period in periods
    ]
    date_with_open = F.when(F.col("open_px").isNotNull(), F.col("bar_date"))
    return (
        bars.repartition("ticker")
        .select("*", F.inline(F.array(*period_starts)))
        .groupBy("ticker", "period", "period_start")
        .agg(
            F.min_by("open_px", date_with_open).alias("open_px"),
            F.max("high_px").alias("high_px"),
            F.min("low_px").alias("low_px"),
            F.max_by("close_px", "bar_date").alias("close_px"),
            F.sum("volume").alias("volume"),
            F.count("*").cast("int").alias("bars"),
            F.max("bar_date").alias("last_date"),
        )
    )
