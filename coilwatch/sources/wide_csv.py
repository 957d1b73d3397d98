"""Parse wide multi-ticker CSVs, with one line per date and one ``TICKER|Field`` column per value.

Tickers and column order vary by file. Headers and data lines are exploded into separate rows and
joined on the file key, so no header needs to be known when the query is planned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilwatch.functions.text import parse_leading_date, parse_number

# Maps each OHLCV column to its field name in the CSV header.
OHLCV_FIELDS = {
    "open_px": "Open",
    "high_px": "High",
    "low_px": "Low",
    "close_px": "Close",
    "volume": "Volume",
}

FILE_KEY = ["run_id", "download_id"]


def parse_ticker_columns(downloads: DataFrame) -> DataFrame:
    """Return the OHLCV column indexes and ``missing_fields`` for each file and ticker."""
    cell = F.col("cell")
    field = F.substring_index(cell, "|", -1)
    ticker = F.left(cell, F.length(cell) - F.length(field) - 1)
    column_indexes = [
        F.min(F.when(F.col("field") == header, F.col("column_no"))).alias(name)
        for name, header in OHLCV_FIELDS.items()
    ]
    missing = F.array(
        *(F.when(F.isnull(name), header) for name, header in OHLCV_FIELDS.items())
    )
    header_cells = F.posexplode(F.split(F.get(_split_body_lines(), 0), ",")).alias(
        "column_no", "cell"
    )
    return (
        downloads.select(*FILE_KEY, header_cells)
        .where((F.col("column_no") > 0) & cell.contains("|"))
        .withColumns({"ticker": ticker, "field": field})
        .groupBy(*FILE_KEY, "ticker")
        .agg(*column_indexes)
        .withColumn("missing_fields", F.array_compact(missing))
    )


def get_complete_tickers(downloads: DataFrame) -> DataFrame:
    """Return the ``parse_ticker_columns`` rows for tickers that have all five OHLCV fields."""
    return parse_ticker_columns(downloads).where(F.size("missing_fields") == 0)


def parse_data_lines(downloads: DataFrame) -> DataFrame:
    """Return each data ``line`` with its ``line_no`` and ``bar_date`` (null for rejected lines)."""
    return (
        downloads.select(
            *FILE_KEY, F.posexplode(_split_body_lines()).alias("line_no", "line")
        )
        .where(F.col("line_no") > 0)
        .withColumn("bar_date", parse_leading_date(F.col("line")))
    )


def unpivot_downloads(downloads: DataFrame) -> DataFrame:
    """Unpivot to one OHLCV row per file, complete ticker and date, using each date's last line."""
    layouts = (
        get_complete_tickers(downloads)
        .groupBy(*FILE_KEY)
        .agg(F.collect_list(F.struct("ticker", *OHLCV_FIELDS)).alias("layout"))
    )
    value_cols = [
        parse_number(F.get("cells", F.col(name))).alias(name) for name in OHLCV_FIELDS
    ]
    return (
        parse_data_lines(downloads)
        .where(F.col("bar_date").isNotNull())
        .groupBy(*FILE_KEY, "bar_date")
        .agg(F.split(F.max_by("line", "line_no"), ",").alias("cells"))
        .join(layouts, FILE_KEY)
        .select(*FILE_KEY, "bar_date", "cells", F.inline("layout"))
        # The generator blocks predicate pushdown, so filters on the values do not re-parse cells.
        .select(
            *FILE_KEY, "ticker", "bar_date", F.inline(F.array(F.struct(*value_cols)))
        )
    )


def _split_body_lines() -> Column:
    return F.array_remove(F.split("body", r"\r?\n"), "")
