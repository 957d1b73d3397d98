"""Jobs that download daily bars and parse the source's responses."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilwatch.operators import downloads
from coilwatch.operators.bars import clean_bars
from coilwatch.operators.history import in_history_window, history_start_date
from coilwatch.operators.skew import salted_join
from coilwatch.operators.universe import DOWNLOAD_BATCH_SIZE, plan_download_batches
from coilwatch.plans import inputs
from coilwatch.session import materialize, resolve_output_dir, stage
from coilwatch.settings import DEFAULTS, ScreenSettings
from coilwatch.sources import wide_csv
from coilwatch.sources.outputs import report_findings
from coilwatch.sources.quotes import (
    PLANNED_BATCH_KEY,
    LiveQuotes,
    QuoteClient,
    QuoteSource,
    RecordedQuotes,
)
from coilwatch.sources.tables import append_downloaded_bars


def history_download(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    client: QuoteClient | None = None,
    symbol_folder: str | None = None,
    batch_size: int = DOWNLOAD_BATCH_SIZE,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Download history for every planned batch, then retry tickers with too few bars individually.

    Responses are appended to ``raw_bars.parquet`` and ``retry_bars.parquet`` for downstream jobs;
    existing rows are always preserved. With a ``client``, responses come from a live source and are
    also archived verbatim in ``answers``; otherwise they are replayed from ``quote_answers``.
    Returns one row per list and ticker with the bar count of each attempt.
    """
    output_root = resolve_output_dir(spark, output_dir)
    start_date = history_start_date(settings.run_date, settings)
    source: QuoteSource = RecordedQuotes(data_dir)
    if client:
        source = LiveQuotes(
            client, f"{output_root}/answers/{settings.run_date}-{uuid.uuid4().hex}"
        )

    def ingest_bars(
        requests: DataFrame, batch_key: list[str], table: str, count_column: str
    ) -> DataFrame:
        """Fetch bars into ``table`` and count each ticker's new clean bars as ``count_column``."""
        batched_requests = requests.withColumn(
            "batch_id", F.xxhash64(F.lit(settings.run_date), *batch_key)
        )
        responses = stage(
            source.fetch(batched_requests, table, start_date, settings.run_date)
        )
        append_downloaded_bars(responses, output_root, table)
        bars = clean_bars(responses.where(in_history_window(settings)))
        return bars.groupBy("ticker").agg(F.count("*").alias(count_column))

    entries = inputs.load_all_lists(spark, data_dir, symbol_folder)
    plan = materialize(plan_download_batches(entries, settings.benchmark, batch_size))
    batch_counts = materialize(
        plan.select("ticker")
        .distinct()
        .join(
            ingest_bars(plan, PLANNED_BATCH_KEY, "raw_bars", "batch_bars"),
            "ticker",
            "left",
        )
        .fillna(0)
        .withColumn("retried", F.col("batch_bars") < settings.min_bars)
    )
    retry_counts = ingest_bars(
        batch_counts.where("retried"), ["ticker"], "retry_bars", "retry_bars"
    )
    is_usable = F.greatest("batch_bars", "retry_bars") >= settings.min_bars
    ticker_status = (
        batch_counts.join(retry_counts, "ticker", "left")
        .fillna(0)
        .withColumn("usable", is_usable)
    )
    return salted_join(
        plan.select("ticker", *PLANNED_BATCH_KEY), ticker_status, ["ticker"]
    )


def wide_to_long(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Unpivot wide multi-ticker files into clean bars, one row per file, ticker and date.

    Tickers with missing fields are written to ``incomplete_tickers``, and lines without a valid
    date to ``rejected_lines``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    files = inputs.load_wide_files(spark, data_dir)
    incomplete_tickers = wide_csv.parse_ticker_columns(files).where(
        F.size("missing_fields") > 0
    )
    report_findings(
        incomplete_tickers.select("download_id", "ticker", "missing_fields"),
        f"{output_root}/incomplete_tickers",
        "ticker lacks fields",
    )
    rejected_lines = wide_csv.parse_data_lines(files).where(F.col("bar_date").isNull())
    report_findings(
        rejected_lines.select("download_id", "line_no", "line"),
        f"{output_root}/rejected_lines",
        "line has no valid date",
    )
    return downloads.parse_wide_bars(files).drop("run_id")


def wide_batch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the batches of each download run on the union of their dates.

    Each ticker gets a row for every date in its run, so data missing from a batch appears as nulls.
    """
    return downloads.merge_batches(inputs.load_wide_files(spark, data_dir))
