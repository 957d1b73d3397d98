"""Shared input loaders that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilwatch.functions.literals import create_literal_df
from coilwatch.operators import universe
from coilwatch.operators.bars import clean_bars
from coilwatch.operators.benchmark import equities
from coilwatch.operators.history import with_origin
from coilwatch.operators.indicators import with_indicators
from coilwatch.operators.lists import ListScreen
from coilwatch.operators.series import repartition_by_ticker
from coilwatch.operators.signals import evaluate_all_bars
from coilwatch.operators.skew import ensure_parallelism
from coilwatch.session import resolve_output_dir, stage
from coilwatch.settings import DEFAULT_LIST, ScreenSettings
from coilwatch.sources.constituent_csv import validate_files, parse_files
from coilwatch.sources.outputs import report_findings
from coilwatch.sources.symbol_files import read_symbol_file, read_symbol_folder
from coilwatch.sources.tables import read_downloaded_bars, read_table


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the batch-downloaded bars for all dates."""
    return clean_bars(read_downloaded_bars(spark, data_dir))


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned ``bars``, repartitioned by ticker for window functions."""
    return repartition_by_ticker(bars(spark, data_dir))


def read_bar_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bars from batch downloads and retries, tagged with their ``origin``."""
    batch_bars = read_downloaded_bars(spark, data_dir, "raw_bars")
    return with_origin(batch_bars, read_downloaded_bars(spark, data_dir, "retry_bars"))


def load_equity_indicators(
    spark: SparkSession, data_dir: str, settings: ScreenSettings
) -> DataFrame:
    """Load cleaned bars with indicators, excluding the benchmark."""
    return with_indicators(
        equities(series(spark, data_dir), settings.benchmark), settings.spans
    )


def load_evaluated_bars(
    spark: SparkSession, data_dir: str, settings: ScreenSettings
) -> DataFrame:
    """Load cleaned bars with indicators and gate results, excluding the benchmark."""
    return evaluate_all_bars(series(spark, data_dir), settings)


def constituent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the constituent files, setting ``problem`` on unreadable ones."""
    return validate_files(
        ensure_parallelism(read_table(spark, data_dir, "constituent_files"), "file_id")
    )


def load_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the constituent files, one row per file."""
    return parse_files(constituent_files(spark, data_dir))


def load_wide_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide-format multi-ticker downloads, one row per file."""
    return ensure_parallelism(
        read_table(spark, data_dir, "wide_downloads"), "run_id", "download_id"
    )


def load_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load symbol aliases and exclusions as a single lookup table."""
    aliases = read_table(spark, data_dir, "symbol_aliases")
    return universe.build_corrections(
        aliases, read_table(spark, data_dir, "excluded_symbols")
    )


def load_list_entries(
    spark: SparkSession,
    data_dir: str,
    lines: DataFrame,
    extra_lists: DataFrame | None = None,
) -> DataFrame:
    """Resolve the entries of the default list and the lists in ``lines`` and ``extra_lists``."""
    list_names = create_literal_df(
        spark, [{"list_name": DEFAULT_LIST}], "list_name string"
    )
    if extra_lists is not None:
        list_names = list_names.unionByName(extra_lists.select("list_name"))
    bundled_symbols = read_table(spark, data_dir, "bundled_symbols")
    return universe.build_list_entries(
        lines, list_names, bundled_symbols, load_corrections(spark, data_dir)
    )


def load_default_list(
    spark: SparkSession, data_dir: str, symbol_file: str | None = None
) -> DataFrame:
    """Load the default list's entries from ``symbol_file`` if given, else from ``symbol_lines``."""
    if symbol_file:
        lines = read_symbol_file(spark, symbol_file, DEFAULT_LIST)
    else:
        lines = read_table(spark, data_dir, "symbol_lines")
    return load_list_entries(
        spark, data_dir, lines.where(F.col("list_name") == DEFAULT_LIST)
    )


def load_default_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the alert targets subscribed to the default list."""
    return read_table(spark, data_dir, "alert_targets").where(
        F.col("list_name") == DEFAULT_LIST
    )


def load_all_lists(
    spark: SparkSession, data_dir: str, symbol_folder: str | None = None
) -> DataFrame:
    """Load entries for every list that exists or has subscribers, from text files or the table."""
    if symbol_folder:
        lines = stage(read_symbol_folder(spark, symbol_folder))
        unreadable_lists = lines.where(F.col("line_text").isNull()).select("list_name")
        report_findings(
            unreadable_lists,
            resolve_output_dir(spark, None),
            "symbol file cannot be read",
        )
    else:
        lines = read_table(spark, data_dir, "symbol_lines")
    return load_list_entries(
        spark, data_dir, lines, read_table(spark, data_dir, "alert_targets")
    )


def screen_default_list(
    spark: SparkSession,
    data_dir: str,
    settings: ScreenSettings,
    symbol_file: str | None = None,
    adjusted: bool = False,
) -> ListScreen:
    """Build a ``ListScreen`` for the default list."""
    entries = load_default_list(spark, data_dir, symbol_file)
    raw_bars = read_bar_deliveries(spark, data_dir)
    listed_only = bool(symbol_file)
    return ListScreen(
        entries, raw_bars, settings, listed_only=listed_only, adjusted=adjusted
    )


def screen_all_lists(
    spark: SparkSession,
    data_dir: str,
    settings: ScreenSettings,
    symbol_folder: str | None = None,
) -> ListScreen:
    """Build a ``ListScreen`` covering all lists."""
    entries = load_all_lists(spark, data_dir, symbol_folder)
    raw_bars = read_bar_deliveries(spark, data_dir)
    return ListScreen(entries, raw_bars, settings, listed_only=bool(symbol_folder))
