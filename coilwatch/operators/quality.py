"""Data quality checks on downloaded bars: rows dropped by cleaning, gaps and anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilwatch.functions.times import run_start, utc_date
from coilwatch.operators.bars import (
    BAR_KEY,
    clean_bars,
    is_blank,
    latest_delivery_aggs,
    get_bars_for_tickers,
    with_finite_values,
)
from coilwatch.operators.benchmark import benchmark_closes, equities, with_session_no
from coilwatch.operators.history import in_history_window
from coilwatch.operators.series import bar_no, lead_by_ticker, cumulative_window
from coilwatch.settings import DEFAULTS, ScreenSettings
from coilwatch.sources.tables import BAR_VALUES

NEIGHBOUR_BARS = 5
BAD_PRINT_FACTOR = 3.0

# 2 ** 14 registers give a standard error of 0.8% in at most 16 KB.
_HLL_PRECISION_BITS = 14


def compute_ticker_quality(
    deliveries: DataFrame, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Count each ticker's superseded, blank and clean rows, and anomalies in the clean rows."""
    is_clean = ~is_blank()
    anomaly_checks = {
        "negative_volume": F.col("volume") < 0,
        "partial_rows": F.isnull("open_px") | F.isnull("high_px") | F.isnull("low_px"),
        "inverted_rows": F.col("high_px") < F.col("low_px"),
        "nonpositive_close": F.col("close_px") <= 0,
    }
    clean_date = F.when(is_clean, F.col("bar_date"))
    deduplicated = deliveries.groupBy(*BAR_KEY).agg(
        *latest_delivery_aggs(BAR_VALUES), F.count("*").alias("copies")
    )
    return (
        with_finite_values(deduplicated)
        .groupBy("ticker")
        .agg(
            F.sum("copies").alias("raw_rows"),
            (F.sum("copies") - F.count("*")).alias("superseded_rows"),
            F.count_if(~is_clean).alias("blank_rows"),
            F.count_if(is_clean).alias("clean_rows"),
            *(
                F.count_if(is_clean & condition).alias(name)
                for name, condition in anomaly_checks.items()
            ),
            F.min(clean_date).alias("first_date"),
            F.max(clean_date).alias("last_date"),
            (
                F.count_if(is_clean & in_history_window(settings)) < settings.min_bars
            ).alias("short_history"),
        )
    )


def compute_batch_health(deliveries: DataFrame, benchmark: str) -> DataFrame:
    """Count total, blank, new and late rows per batch, and flag whether it has the benchmark."""
    finite_deliveries = with_finite_values(deliveries)
    totals = finite_deliveries.groupBy("batch_id").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.count("*").alias("row_count"),
        F.count_distinct("ticker").alias("tickers"),
        F.count_if(is_blank()).alias("blank_rows"),
        F.bool_or((F.col("ticker") == benchmark) & ~is_blank()).alias("has_benchmark"),
    )
    new_row_counts = (
        finite_deliveries.where(~is_blank())
        .groupBy(*BAR_KEY)
        .agg(
            *(
                F.min_by(name, "ingest_seq").alias(name)
                for name in ("batch_id", "fetched_at")
            )
        )
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("new_rows"),
            F.count_if(F.col("fetched_at") > run_start("bar_date")).alias("late_rows"),
        )
    )
    return (
        totals.join(new_row_counts, "batch_id", "left")
        .fillna(0, ["new_rows", "late_rows"])
        .select(*totals.columns[:-1], "new_rows", "late_rows", "has_benchmark")
    )


def estimate_coverage(deliveries: DataFrame) -> DataFrame:
    """Estimate distinct tickers, bars and cumulative bars per fetch date using HyperLogLog.

    Only sketches are shuffled, and the cumulative union runs over one row per day.
    """

    def build_sketch(*columns: str) -> Column:
        return F.hll_sketch_agg(
            F.when(~is_blank(), F.xxhash64(*columns)), _HLL_PRECISION_BITS
        )

    cumulative_sketch = F.hll_union_agg("bars").over(
        cumulative_window(Window.orderBy("fetch_date"))
    )
    return (
        with_finite_values(deliveries)
        .groupBy(utc_date("fetched_at").alias("fetch_date"))
        .agg(
            F.count("*").alias("row_count"),
            build_sketch("ticker").alias("tickers"),
            build_sketch(*BAR_KEY).alias("bars"),
        )
        .select(
            "fetch_date",
            "row_count",
            F.hll_sketch_estimate("tickers").alias("tickers"),
            F.hll_sketch_estimate("bars").alias("bars"),
            F.hll_sketch_estimate(cumulative_sketch).alias("bars_so_far"),
        )
    )


def find_source_mismatches(batch_df: DataFrame, retry_df: DataFrame) -> DataFrame:
    """Return clean bars that differ between the two sources within their overlapping date range."""

    def prepare_source(deliveries: DataFrame, source: str) -> DataFrame:
        return clean_bars(deliveries).select(
            *BAR_KEY,
            F.col("close_px").alias(f"{source}_close"),
            F.col("volume").alias(f"{source}_volume"),
        )

    def in_source_range(source: str) -> Column:
        dates = F.when(F.isnotnull(f"{source}_close"), F.col("bar_date"))
        window = Window.partitionBy("ticker")
        return F.col("bar_date").between(
            F.min(dates).over(window), F.max(dates).over(window)
        )

    mismatch_type = (
        F.when(F.isnull("retry_close"), "only_batch")
        .when(F.isnull("batch_close"), "only_retry")
        .when(F.col("batch_close") != F.col("retry_close"), "close_differs")
        .when(F.col("batch_volume") != F.col("retry_volume"), "volume_differs")
    )
    return (
        get_bars_for_tickers(prepare_source(batch_df, "batch"), retry_df)
        .join(prepare_source(retry_df, "retry"), list(BAR_KEY), "full")
        .withColumn(
            "finding",
            F.when(in_source_range("batch") & in_source_range("retry"), mismatch_type),
        )
        .where(F.isnotnull("finding"))
        .select(
            *BAR_KEY,
            "finding",
            "batch_close",
            "retry_close",
            "batch_volume",
            "retry_volume",
        )
    )


def missed_sessions(bars: DataFrame, benchmark: str) -> DataFrame:
    """Find runs of benchmark sessions missing from a ticker's series after its first bar.

    Gaps are detected from jumps in session number, so rows for missing days are never generated.
    """
    sessions = benchmark_closes(bars, benchmark)
    last_session_no = sessions.agg(F.max("session_no")).scalar()

    def build_date_lookup(session_col: str, date_col: str) -> DataFrame:
        return F.broadcast(
            sessions.selectExpr(
                f"session_no as {session_col}", f"bar_date as {date_col}"
            )
        )

    return (
        with_session_no(equities(bars, benchmark), sessions)
        .withColumn("counts", F.col("on_session") | (bar_no() == 1))
        .where("counts")
        .select(
            "ticker",
            (F.col("session_no") + 1).alias("first_no"),
            F.coalesce(lead_by_ticker("session_no") - 1, last_session_no).alias(
                "last_no"
            ),
            lead_by_ticker("session_no").isNull().alias("ongoing"),
        )
        .where(F.col("first_no") <= F.col("last_no"))
        .join(build_date_lookup("first_no", "gap_start"), "first_no")
        .join(build_date_lookup("last_no", "gap_end"), "last_no")
        .withColumn("sessions", F.expr("last_no - first_no + 1"))
        .select("ticker", "gap_start", "gap_end", "sessions", "ongoing")
    )


def bad_prints(
    bars: DataFrame,
    neighbour_bars: int = NEIGHBOUR_BARS,
    factor: float = BAD_PRINT_FACTOR,
) -> DataFrame:
    """Find closes that are non-positive or over ``factor`` times above or below the local median.

    The median is computed only for the few closes that fail the same check against a neighbour.
    """
    close = F.col("close_px")
    median = F.col("local_median")
    window_size = F.size("around")

    def classify_outlier(min_price: Column, max_price: Column) -> Column:
        return (
            F.when(close <= 0, "nonpositive")
            .when(close > min_price * factor, "spike")
            .when(close * factor < max_price, "dip")
        )

    window_closes = F.array(
        *(
            lead_by_ticker("close_px", offset)
            for offset in range(-neighbour_bars, neighbour_bars + 1)
        )
    )
    median_low, median_high = (
        F.get("around", F.shiftright(n, 1)) for n in (window_size - 1, window_size)
    )
    return (
        bars.withColumn("around", window_closes)
        .where(
            classify_outlier(F.array_min("around"), F.array_max("around")).isNotNull()
        )
        # The explode stops Spark from merging the expensive filter below into the cheap one above.
        .withColumn(
            "around", F.explode(F.array(F.sort_array(F.array_compact("around"))))
        )
        .withColumn("local_median", (median_low + median_high) / 2)
        .withColumn("finding", classify_outlier(median, median))
        .where((window_size >= 3) & F.isnotnull("finding"))
        .select(*BAR_KEY, close, median, "finding")
    )
