"""Apply redelivered bars to stored data: row merges, version history and indicator updates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilwatch.operators import skew
from coilwatch.operators.bars import (
    BAR_KEY,
    clean_bars,
    is_blank,
    latest_delivery_aggs,
    traded_volume,
    with_finite_values,
)
from coilwatch.operators.indicators import with_indicators
from coilwatch.operators.series import repartition_by_ticker, whole
from coilwatch.settings import Spans
from coilwatch.sources.tables import BAR_VALUES, PRICES

BAR_STORE_SCHEMA = (
    "ticker string, bar_date date, ingest_seq bigint, open_px double, high_px double, "
    "low_px double, close_px double, volume double, withdrawn boolean, deliveries bigint, "
    "first_fetched_at timestamp"
)

INDICATOR_INPUTS = ("high_px", "low_px", "close_px", "volume")
INDICATOR_STORE_SCHEMA = (
    "ticker string, bar_date date, high_px double, low_px double, close_px double, volume double, "
    "sma_50 double, sma_200 double, prior_atr_10 double, prior_atr_50 double, vcp_streak int, "
    "vol_sma_20 double, resistance_50 double, return_50d double, action string"
)

_MAX_UNIX_DATE = 2**31 - 1


def to_bar_store_rows(deliveries: DataFrame) -> DataFrame:
    """Convert deliveries to the bar store schema.

    Blank deliveries are kept as ``withdrawn`` tombstones, so that a late-arriving older delivery
    cannot restore the bar.
    """
    return with_finite_values(deliveries).select(
        *BAR_KEY,
        "ingest_seq",
        *PRICES,
        traded_volume().alias("volume"),
        is_blank().alias("withdrawn"),
        F.lit(1).cast("bigint").alias("deliveries"),
        F.col("fetched_at").alias("first_fetched_at"),
    )


def combine_store_rows(rows: DataFrame) -> DataFrame:
    """Merge store rows into one per ticker and date. The result is independent of merge order."""
    return rows.groupBy(*BAR_KEY).agg(
        *latest_delivery_aggs([*BAR_VALUES, "withdrawn"]),
        F.sum("deliveries").alias("deliveries"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )


def versions(deliveries: DataFrame) -> DataFrame:
    """Return each bar's version history, with the ``ingest_seq`` validity range of each version.

    Consecutive identical deliveries form one version. The number of deliveries per bar is
    unbounded, so oversized groups are split into slices.
    """
    with_content = with_finite_values(deliveries).withColumn(
        "content", F.struct(*BAR_VALUES)
    )
    version_starts = (
        skew.SlicedGroups.of(with_content, BAR_KEY, ["ingest_seq"])
        .add(
            replaced=skew.previous(F.col("content")),
            copy_no=skew.row_number(),
            all_copies=skew.group_size(),
        )
        .where(~F.col("content").eqNullSafe(F.col("replaced")))
        .add(
            version_no=skew.row_number(),
            next=skew.following(F.struct("ingest_seq", "copy_no")),
        )
        .result()
    )
    end_copy_no = F.coalesce("next.copy_no", F.col("all_copies") + 1)
    return version_starts.select(
        *BAR_KEY,
        F.col("version_no").cast("int"),
        F.col("ingest_seq").alias("from_seq"),
        F.col("next.ingest_seq").alias("to_seq"),
        F.col("fetched_at").alias("known_at"),
        "content.close_px",
        "content.volume",
        (end_copy_no - F.col("copy_no")).alias("copies"),
    )


def compute_indicator_changes(
    stored: DataFrame, deliveries: DataFrame, spans: Spans = Spans()
) -> tuple[DataFrame, Column]:
    """Compute the changes that sync ``stored`` with the cleaned bars.

    Returns the change rows, each with an ``action``, and a predicate that identifies the deletes.

    Indicators only look backwards, so rows before a ticker's first changed bar are untouched and
    unchanged tickers are skipped. Cleaning, comparison and indicator computation share one shuffle
    by ticker, so ``deliveries`` should come from ``deduplicate_hot_tickers``.
    """
    columns = [*BAR_KEY, *INDICATOR_INPUTS]
    combined = stored.selectExpr(*columns, "0L as ingest_seq", "false as is_new").union(
        deliveries.selectExpr(*columns, "ingest_seq", "true as is_new")
    )
    bars = clean_bars(repartition_by_ticker(combined), [*BAR_KEY, "is_new"])

    # This ordering puts the stored and incoming versions of a bar on adjacent rows.
    window = Window.partitionBy("ticker").orderBy("bar_date", "is_new")
    is_new = F.col("is_new")
    current = F.struct("bar_date", *INDICATOR_INPUTS)
    adjacent = F.when(is_new, F.lag(current).over(window)).otherwise(
        F.lead(current).over(window)
    )
    is_matched = F.col("other.bar_date") == F.col("bar_date")
    change_date = F.when(~current.eqNullSafe(F.col("other")), F.col("bar_date"))
    is_deleted = F.col("action") == "delete"
    changed = (
        bars.withColumn("other", adjacent)
        .withColumn(
            "action",
            F.when(is_matched, "update").when(is_new, "insert").otherwise("delete"),
        )
        .where(is_new | is_deleted)
        .withColumn("first_change", F.min(change_date).over(whole(window)))
        .where("first_change is not null")
        .select(*columns, "action", "first_change", F.col("bar_date").alias("own_date"))
    )

    # A sentinel date sorts deleted bars last, so they cannot affect the remaining bars' indicators.
    # Splitting them into a separate DataFrame would run the whole comparison twice.
    sentinel_date = F.when(is_deleted, F.date_from_unix_date(F.lit(_MAX_UNIX_DATE)))
    redated = changed.withColumn("bar_date", sentinel_date.otherwise(F.col("bar_date")))
    recomputed = (
        with_indicators(redated, spans)
        .withColumn("bar_date", F.col("own_date"))
        .drop("own_date")
    )
    return recomputed.where(is_deleted | F.expr("bar_date >= first_change")), is_deleted
