"""Multi-date screening jobs: scheduled runs, month-end runs and hindsight comparisons."""

import logging
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilwatch.errors import report_failure
from coilwatch.functions.literals import create_literal_df
from coilwatch.operators import past_runs
from coilwatch.operators.bars import distinct_dates, get_download_dates
from coilwatch.operators.gates import with_metrics
from coilwatch.operators.lists import RESULT_COLUMNS, RESULT_SCHEMA
from coilwatch.operators.past_runs import Run
from coilwatch.operators.universe import get_list_equities, aggregate_ticker_requests
from coilwatch.plans import inputs
from coilwatch.session import materialize, resolve_output_dir
from coilwatch.settings import DEFAULTS, ScreenSettings
from coilwatch.sources import files
from coilwatch.sources.outputs import write_date_partitions
from coilwatch.sources.stored import StoredTable

log = logging.getLogger(__name__)

RUNS_PER_PASS = 32

_RUN_LOG_SCHEMA = (
    "run_date date, status string, symbols_screened bigint, breakouts bigint, error string, "
    "logged_at timestamp"
)


def run_log(spark: SparkSession, output_dir: str) -> StoredTable:
    """Open the table of each scheduled run's latest outcome; ``failed`` rows include the error."""
    return StoredTable(spark, f"{output_dir}/run_log", _RUN_LOG_SCHEMA, ["run_date"])


def scheduled_screen_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    symbol_file: str | None = None,
    until: date | None = None,
    settings: ScreenSettings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Process pending daily runs, each using the data fetched by 16:00 India time that day.

    A run is pending for every download date through ``until``, unless ``run_log`` shows it as
    completed. Breakouts are written to ``results``. A failed run is logged, does not block other
    runs and is retried on the next invocation, so any scheduler can trigger this job and missed
    days are backfilled. Returns one row per run with its breakouts and which of them are new.
    """
    output_root = resolve_output_dir(spark, output_dir)
    raw_bars = inputs.read_bar_deliveries(spark, data_dir)
    run_dates = get_download_dates(raw_bars.where(F.col("origin") == "batch"), until)
    log_table = run_log(spark, output_root)
    completed_dates = distinct_dates(
        log_table.read().where(F.col("status") != "failed"), F.col("run_date")
    )
    pending_dates = sorted(set(run_dates) - set(completed_dates))
    if pending_dates:
        entries = inputs.load_default_list(spark, data_dir, symbol_file)
        runner = _BacklogRunner(raw_bars, entries, output_root, settings)
        failed_dates = runner.work_off(pending_dates)
        if failed_dates:
            report_failure(
                f"the runs of {', '.join(map(str, failed_dates))} failed", strict=strict
            )

    files.make_folder(spark, f"{output_root}/results")
    results = spark.read.schema(f"{RESULT_SCHEMA}, run_date date").parquet(
        f"{output_root}/results"
    )
    return past_runs.with_winners(
        log_table.read().drop("error", "logged_at"), results, run_dates
    )


def month_end_screens(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dates: Sequence[date] | None = None,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Screen the whole market as of each of ``run_dates``, by default every month end with bars.

    Each run has its own lookback window and source selection, and includes late-arriving data.
    """
    raw_bars = inputs.read_bar_deliveries(spark, data_dir)
    if run_dates is None:
        batch_bars = raw_bars.where(F.col("origin") == "batch")
        run_dates = distinct_dates(batch_bars, F.last_day("bar_date"))
    runs = [Run(day, in_hindsight=True) for day in run_dates]
    return with_metrics(past_runs.past_winners(raw_bars, runs, settings)).select(
        "run_date",
        "ticker",
        "bar_date",
        "origin",
        "close_px",
        "relative_strength",
        "atr_ratio",
    )


def repainted_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    symbol_file: str | None = None,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Compare scheduled runs with hindsight reruns to show the effect of late and corrected bars.

    A breakout is ``confirmed`` if both runs find it, ``withdrawn`` if only the point-in-time run
    does, or ``missed`` if only the hindsight run does.
    """
    raw_bars = inputs.read_bar_deliveries(spark, data_dir)
    run_dates = get_download_dates(raw_bars.where(F.col("origin") == "batch"))
    runs = [
        Run(day, in_hindsight) for day in run_dates for in_hindsight in (False, True)
    ]
    list_equities = get_list_equities(
        inputs.load_default_list(spark, data_dir, symbol_file), settings.benchmark
    )
    breakouts = past_runs.past_winners(raw_bars, runs, settings).join(
        list_equities, "ticker", "left_semi"
    )
    return past_runs.compare_with_hindsight(breakouts)


class _BacklogRunner:
    """Screens pending dates in batches, retrying dates individually to isolate a failure."""

    def __init__(
        self,
        deliveries: DataFrame,
        entries: DataFrame,
        folder: str,
        settings: ScreenSettings,
    ) -> None:
        self.spark = deliveries.sparkSession
        self.deliveries = deliveries
        self.listed = materialize(
            aggregate_ticker_requests(entries, settings.benchmark)
        )
        self.folder = folder
        self.settings = settings

    def work_off(self, run_dates: Sequence[date]) -> list[date]:
        """Screen and log all ``run_dates``, and return the dates that failed."""
        batches = (
            run_dates[start : start + RUNS_PER_PASS]
            for start in range(0, len(run_dates), RUNS_PER_PASS)
        )
        return [
            failed_date for batch in batches for failed_date in self._attempt(batch)
        ]

    def _attempt(self, run_dates: Sequence[date]) -> list[date]:
        try:
            self._record(self._screen(run_dates))
        except Exception as error:
            log.exception(
                "the runs from %s to %s did not finish", run_dates[0], run_dates[-1]
            )
            if len(run_dates) > 1:
                return [
                    failed_date
                    for day in run_dates
                    for failed_date in self._attempt([day])
                ]
            failure = {
                "run_date": run_dates[0],
                "status": "failed",
                "error": str(error),
            }
            self._record(create_literal_df(self.spark, [failure], _RUN_LOG_SCHEMA))
            return list(run_dates)
        return []

    def _screen(self, run_dates: Sequence[date]) -> DataFrame:
        """Screen ``run_dates``, write the results and return their run log rows."""
        runs = [Run(day) for day in run_dates]
        ranked, counts = past_runs.screen_list(
            self.deliveries, self.listed, runs, self.settings
        )
        results = ranked.select("run_date", *RESULT_COLUMNS)
        write_date_partitions(
            results, f"{self.folder}/results", "run_date", covered=run_dates
        )
        return counts.withColumn("error", F.lit(None).cast("string"))

    def _record(self, outcomes: DataFrame) -> None:
        log_entries = outcomes.withColumn("logged_at", F.current_timestamp())
        run_log(self.spark, self.folder).upsert(f"runs-{uuid.uuid4().hex}", log_entries)
