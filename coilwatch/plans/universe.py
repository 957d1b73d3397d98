"""Jobs that resolve symbol lists into ordered symbols, applying renames and exclusions."""

import logging

from pyspark.sql import DataFrame, SparkSession

from coilwatch.operators import universe
from coilwatch.operators.renames import resolve_rename_chains
from coilwatch.plans import inputs
from coilwatch.session import materialize, resolve_output_dir
from coilwatch.settings import DEFAULT_LIST, DEFAULTS, ScreenSettings
from coilwatch.sources.outputs import report_findings
from coilwatch.sources.symbol_files import write_symbol_file
from coilwatch.sources.tables import SCHEMAS, empty_table, read_table

log = logging.getLogger(__name__)

_BOOTSTRAP_COMMENTS = (
    "One symbol per line, without the exchange suffix.",
    "Made from the bundled list, with renamed symbols corrected and dead ones removed.",
)


def symbol_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how renames, exclusions and deduplication affect each token in each symbol list.

    Use this to diagnose why a symbol was not screened.
    """
    lines_df = read_table(spark, data_dir, "symbol_lines")
    return universe.explain_tokens(lines_df, inputs.load_corrections(spark, data_dir))


def universe_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    symbol_folder: str | None = None,
) -> DataFrame:
    """Load every list as ordered, corrected symbols, each with its original name.

    Missing or empty lists use the bundled symbols and are logged and written to ``fallback_lists``.
    """
    entries_df = materialize(
        inputs.load_all_lists(spark, data_dir, symbol_folder).drop("ticker")
    )
    report_findings(
        entries_df.where("from_bundle").select("list_name").distinct(),
        f"{resolve_output_dir(spark, output_dir)}/fallback_lists",
        "list is missing or empty and uses the bundled symbols",
    )
    return universe.get_ordered_symbols(entries_df)


def universe_bootstrap(
    spark: SparkSession, data_dir: str, *, symbol_file: str | None = None
) -> DataFrame:
    """Write an initial, user-editable symbol file from the bundled list, with corrections applied.

    Creates the parent directory if needed. A rerun overwrites the file.
    """
    path = symbol_file or f"{resolve_output_dir(spark, None)}/{DEFAULT_LIST}.txt"
    entries_df = inputs.load_list_entries(
        spark, data_dir, empty_table(spark, SCHEMAS["symbol_lines"])
    )
    symbols_df = universe.get_ordered_symbols(entries_df).select(
        "symbol", "pos", "original"
    )
    write_symbol_file(symbols_df, path, _BOOTSTRAP_COMMENTS)
    log.info("wrote %d symbols to %s", symbols_df.count(), path)
    return symbols_df


def download_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    symbol_folder: str | None = None,
    batch_size: int = universe.DOWNLOAD_BATCH_SIZE,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Split each list's tickers into size-limited download batches, with the benchmark last."""
    entries_df = inputs.load_all_lists(spark, data_dir, symbol_folder)
    return universe.plan_download_batches(entries_df, settings.benchmark, batch_size)


def alias_chain_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each rename chain to its current symbol, reporting cycles and excluded chains."""
    return resolve_rename_chains(inputs.load_corrections(spark, data_dir))
