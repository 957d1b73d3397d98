"""End-of-day screening jobs for the default list, all lists and the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilwatch.errors import report_failure
from coilwatch.operators.gates import METRICS
from coilwatch.operators.lists import RESULT_COLUMNS, RESULT_SCHEMA, ListScreen
from coilwatch.plans import inputs
from coilwatch.plans.alerts import queue_alerts, write_reports
from coilwatch.session import resolve_output_dir
from coilwatch.settings import CHART_BARS, DEFAULTS, ScreenSettings
from coilwatch.sources import outputs
from coilwatch.sources.stored import FIRST_COMMIT, CommitLog

_HEADLINE_COUNTS = ("universe_size", "symbols_screened", "breakouts")


def daily_screen_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    symbol_file: str | None = None,
    settings: ScreenSettings = DEFAULTS,
    alert: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Run the full end-of-day job for one symbol list and return its breakouts, strongest first.

    Uses the UTF-8 ``symbol_file`` if given, otherwise the default list, and falls back to the
    bundled symbols if that list is missing or empty. Overwrites the run date's partition of
    ``results``, ``reports``, ``summaries`` and ``missing_symbols``. If ``alert`` is set, also queues
    the report for subscribers. Symbols without usable history are reported and skipped. The run
    fails if there are no symbols, no usable data or no benchmark.
    """
    screen = inputs.screen_default_list(spark, data_dir, settings, symbol_file)
    alert_targets = inputs.load_default_targets(spark, data_dir) if alert else None
    return _publish_run(
        screen, alert_targets, resolve_output_dir(spark, output_dir), strict
    )


def adjusted_screen_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    symbol_file: str | None = None,
    settings: ScreenSettings = DEFAULTS,
    alert: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Run the end-of-day job on prices adjusted for splits and dividends, which distort breakouts.

    Otherwise identical to ``daily_screen_run``. Writes to the ``adjusted`` subdirectory so both
    jobs can share an output directory.
    """
    screen = inputs.screen_default_list(
        spark, data_dir, settings, symbol_file, adjusted=True
    )
    alert_targets = inputs.load_default_targets(spark, data_dir) if alert else None
    return _publish_run(
        screen,
        alert_targets,
        f"{resolve_output_dir(spark, output_dir)}/adjusted",
        strict,
    )


def watchlist_screen_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    symbol_folder: str | None = None,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Screen all lists at once and write their ranked breakouts for ``read_list_results``.

    Reads the lists from the UTF-8 files in ``symbol_folder`` if given, otherwise from ``data_dir``.
    """
    screen = inputs.screen_all_lists(spark, data_dir, settings, symbol_folder)
    path = outputs.run_partition_path(
        f"{resolve_output_dir(spark, output_dir)}/list_results", settings.run_date
    )
    return outputs.write_lookup_table(screen.winners.drop("ticker"), path, "list_name")


def read_list_results(
    spark: SparkSession,
    output_dir: str,
    list_name: str,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Read one list's ``watchlist_screen_runs`` results without scanning the other lists."""
    path = outputs.run_partition_path(f"{output_dir}/list_results", settings.run_date)
    schema = f"list_name string, {RESULT_SCHEMA}"
    return outputs.read_by_key(spark, path, schema, "list_name", list_name)


def run_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    symbol_folder: str | None = None,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Return each list's symbol counts per stage and the check, if any, that stopped its run."""
    return inputs.screen_all_lists(spark, data_dir, settings, symbol_folder).summary


def missing_symbols(
    spark: SparkSession,
    data_dir: str,
    *,
    symbol_folder: str | None = None,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Report the symbols in each list that have no usable history, even after the retry."""
    return inputs.screen_all_lists(
        spark, data_dir, settings, symbol_folder
    ).missing_overview()


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    symbol_file: str | None = None,
    chart_bars: int = CHART_BARS,
    settings: ScreenSettings = DEFAULTS,
    alert: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Publish the dashboard's ``headline``, ``winners`` and ``chart_points`` from a single run.

    The three tables become visible to ``read_dashboard`` atomically, and a failed run leaves the
    previous version in place. Returns them joined, one row per breakout and chart point.
    """
    output_root = resolve_output_dir(spark, output_dir)
    screen = inputs.screen_default_list(spark, data_dir, settings, symbol_file)
    tables = {
        "headline": screen.summary,
        "winners": screen.winners,
        "chart_points": screen.chart_points(chart_bars),
    }
    summary = screen.summary.first()
    if summary.status == "ok":
        with _open_dashboard_log(spark, output_root).publish(
            str(settings.run_date), FIRST_COMMIT
        ) as commit:
            for name, df in tables.items():
                tables[name] = outputs.write_table(df, f"{commit.folder}/{name}")
        if alert:
            queue_alerts(
                screen, inputs.load_default_targets(spark, data_dir), output_root
            )
    else:
        report_failure(
            f"the dashboard was not refreshed: {summary.status}", strict=strict
        )

    count_columns = [
        F.lit(summary[name]).cast("bigint").alias(name) for name in _HEADLINE_COUNTS
    ]
    chart_points = tables["winners"].join(tables["chart_points"], "ticker")
    return chart_points.select(
        "rank_no",
        "point_no",
        "symbol",
        "chart_date",
        "chart_close",
        *METRICS,
        *count_columns,
    )


def read_dashboard(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Return the last successful ``dashboard_refresh`` tables by name, or an empty dict if none."""
    return {
        name: spark.read.parquet(f"{commit.folder}/{name}")
        for commit in _open_dashboard_log(spark, output_dir).current()
        for name in ("headline", "winners", "chart_points")
    }


def _publish_run(
    screen: ListScreen, alert_targets: DataFrame | None, output_dir: str, strict: bool
) -> DataFrame:
    run_date = screen.settings.run_date
    breakouts = screen.winners.select(*RESULT_COLUMNS)
    results = outputs.write_run_partition(breakouts, f"{output_dir}/results", run_date)
    status = (
        outputs.write_run_partition(screen.summary, f"{output_dir}/summaries", run_date)
        .first()
        .status
    )
    outputs.report_findings(
        screen.missing.select("symbol"),
        outputs.run_partition_path(f"{output_dir}/missing_symbols", run_date),
        "no usable history",
    )
    if alert_targets is not None:
        queue_alerts(screen, alert_targets, output_dir)
    else:
        write_reports(screen, output_dir)
    if status != "ok":
        report_failure(f"the screen of {run_date} stopped with {status}", strict=strict)
    return results


def _open_dashboard_log(spark: SparkSession, output_dir: str) -> CommitLog:
    return CommitLog(spark, f"{output_dir}/dashboard")
