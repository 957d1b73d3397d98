"""Jobs that build bar series from downloaded bars and the trade feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilwatch.errors import report_failure
from coilwatch.functions.times import utc_date
from coilwatch.operators import history, trades
from coilwatch.operators.bars import BAR_KEY, adjust_prices, distinct_dates, resample
from coilwatch.operators.benchmark import equities
from coilwatch.operators.patterns import detect_adjustment_events
from coilwatch.operators.renames import resolve_rename_chains, merge_renamed_history
from coilwatch.plans import inputs
from coilwatch.session import resolve_output_dir, stage
from coilwatch.settings import CHART_BARS, DEFAULTS, ScreenSettings
from coilwatch.sources import outputs
from coilwatch.sources.tables import BAR_VALUES, read_table

_CHART_SCHEMA = "ticker string, symbol string, dates array<date>, closes array<double>"


def bars_clean(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Clean the batch downloads, deduplicate by ticker and date, and write ``clean_bars``."""
    path = f"{resolve_output_dir(spark, output_dir)}/clean_bars"
    return outputs.write_table(inputs.bars(spark, data_dir), path)


def history_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: ScreenSettings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Load clean history for screening, falling back to retry data where the batch is too short.

    Tickers with too few bars in both sources are written to ``unusable_tickers``. The run fails if
    the benchmark is one of them or is missing from the input.
    """
    deliveries = inputs.read_bar_deliveries(spark, data_dir)
    bars = stage(
        history.clean_history(deliveries, settings).select(
            *BAR_KEY, "origin", *BAR_VALUES
        )
    )
    bar_counts = stage(
        history.count_bars_by_source(deliveries, bars, settings.min_bars)
    )
    outputs.report_findings(
        bar_counts.where("origin is null").drop("origin"),
        f"{resolve_output_dir(spark, output_dir)}/unusable_tickers",
        "history is too short",
    )
    selected_sources = bar_counts.where("origin is not null")
    if selected_sources.where(F.col("ticker") == settings.benchmark).isEmpty():
        report_failure(
            f"the benchmark {settings.benchmark} has no usable history", strict=strict
        )
    return bars.join(selected_sources, ["ticker", "origin"], "left_semi").select(
        *bars.columns
    )


def price_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    chart_bars: int = CHART_BARS,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Write each usable equity's latest closes to ``charts``, for lookup by ``read_chart``."""
    bars = history.usable_history(inputs.read_bar_deliveries(spark, data_dir), settings)
    charts = history.build_close_charts(equities(bars, settings.benchmark), chart_bars)
    path = f"{resolve_output_dir(spark, output_dir)}/charts"
    return outputs.write_lookup_table(charts, path, "ticker")


def read_chart(spark: SparkSession, output_dir: str, ticker: str) -> DataFrame:
    """Read the chart that ``price_history`` wrote for a ticker; empty if the ticker is unknown."""
    return outputs.read_by_key(
        spark, f"{output_dir}/charts", _CHART_SCHEMA, "ticker", ticker
    )


def adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust OHLC prices for splits and dividends that the source has reported but not applied."""
    return adjust_prices(inputs.bars(spark, data_dir)).select(
        *BAR_KEY, "factor", *BAR_VALUES
    )


def adjustment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect split and dividend dates from jumps in the adjustment factor."""
    return detect_adjustment_events(inputs.bars(spark, data_dir))


def weekly_monthly_bars(
    spark: SparkSession, data_dir: str, *, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Resample the daily bars to calendar weeks and months, for screens on longer timeframes."""
    return resample(inputs.bars(spark, data_dir), periods)


def renamed_history_stitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge former tickers' bars into the current ticker to preserve history across renames."""
    return merge_renamed_history(
        inputs.bars(spark, data_dir),
        resolve_rename_chains(inputs.load_corrections(spark, data_dir)),
    )


def ticks_to_daily_bars(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build daily bars from the trade feed and write them to ``tape_bars``, partitioned by date.

    Resent trades are deduplicated. Invalid rows are written to ``quarantined_ticks`` with the
    reason. In both tables, a rerun overwrites only the date partitions that its feed covers.
    """
    output_root = resolve_output_dir(spark, output_dir)
    ticks = read_table(spark, data_dir, "trade_ticks")
    invalid_ticks = ticks.withColumn("reason", trades.invalid_reason()).dropna(
        subset="reason"
    )
    feed_dates = distinct_dates(ticks, utc_date("traded_at"))
    quarantined_ticks = invalid_ticks.withColumn("trade_date", utc_date("traded_at"))
    outputs.write_date_partitions(
        quarantined_ticks, f"{output_root}/quarantined_ticks", "trade_date", feed_dates
    )
    bars = trades.aggregate_daily_bars(trades.deduplicate_valid_trades(ticks))
    return outputs.write_date_partitions(
        bars, f"{output_root}/tape_bars", "bar_date", feed_dates
    )
