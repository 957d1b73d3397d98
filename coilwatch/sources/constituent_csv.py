"""Parse downloaded index constituent lists, whose CSV layout varies by file.

Spark's CSV reader expects all files to share a header, so the bodies are parsed with regular
expressions instead. Each file is processed as a single row, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilwatch.functions.text import drop_byte_order_mark, trim_space
from coilwatch.functions.tickers import tidy_symbol

SYMBOL_HEADERS = ("symbol", "symbols")
INDUSTRY_HEADERS = ("industry",)
NULL_SYMBOL_VALUES = ("", "NAN")

# A quote is special only at the start of a field. The quantifiers are possessive, so matching
# neither backtracks nor recurses, regardless of body length.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,\n]*+'
_RECORD_PATTERN = rf'\G([^"\n]*+|(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN})(?:\n|\z)'
_CELL_PATTERN = rf"\G({_FIELD_PATTERN}),"
_WELL_FORMED_PATTERN = rf'\A(?:[^"]++|(?<=[^,\n])"|"{_QUOTED_TEXT_PATTERN}")*+\z'


def validate_files(files_df: DataFrame) -> DataFrame:
    """Add a ``problem`` column with the reason a file cannot be parsed, or null if it is valid."""
    body = F.col("body")
    error_reason = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") != 200, F.format_string("http_%d", "http_status"))
        .when(body.isNull(), "no_body")
        .when(~body.rlike(_WELL_FORMED_PATTERN), "unclosed_quote")
        .when(~body.rlike(r"[^\r\n]"), "no_header")
    )
    return files_df.withColumn("body", drop_byte_order_mark(body)).withColumn(
        "problem", error_reason
    )


def parse_files(validated_df: DataFrame) -> DataFrame:
    """Parse ``body`` into ``members``, an array of (symbol, industry); null for invalid files."""
    all_records = F.regexp_extract_all("body", F.lit(_RECORD_PATTERN), 1)
    records = F.array_remove(F.array_remove(all_records, ""), "\r")
    raw_header = _split_record(F.get("records", 0))
    header = F.transform(raw_header, lambda name: F.lower(trim_space(name)))
    fallback_position = F.when(F.array_size("header") >= 3, 3).otherwise(1)
    layout = F.struct(
        F.coalesce(_find_column_position(SYMBOL_HEADERS), fallback_position).alias(
            "symbol_column"
        ),
        _find_column_position(INDUSTRY_HEADERS).alias("industry_column"),
    )
    rows = F.transform(F.slice("records", 2, F.array_size("records")), _split_record)
    members = F.filter(
        F.transform(rows, _parse_member),
        lambda member: ~member["symbol"].isin(*NULL_SYMBOL_VALUES),
    )
    # Generator output (inline, explode) is evaluated once per file. With plain columns, Spark would
    # recompute the layout for every record, and the members in every filter that references them.
    return (
        validated_df.withColumn("records", F.when(F.col("problem").isNull(), records))
        .withColumn("header", header)
        .select("*", F.inline(F.array(layout)))
        .select(
            *validated_df.drop("body").columns,
            F.explode(F.array(members)).alias("members"),
        )
    )


def explode_members(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed files into one row per member, with its 1-based position in ``pos``."""
    return parsed_df.select("*", F.posexplode("members")).selectExpr(
        "file_id", "bigint(pos + 1) as pos", "index_name", "fetched_at", "col.*"
    )


def _split_record(record: Column) -> Column:
    quoted_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CELL_PATTERN), 1
    )
    plain_cells = F.split(record, ",")
    return F.when(record.contains('"'), F.transform(quoted_cells, _unquote)).otherwise(
        plain_cells
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.regexp_replace(cell, rf'\A"({_QUOTED_TEXT_PATTERN})"', "$1")
    return F.when(
        cell.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def _find_column_position(candidate_names: tuple[str, ...]) -> Column:
    matches = F.transform("header", lambda name: name.isin(*candidate_names))
    return F.nullif(F.array_position(matches, True), F.lit(0)).cast("int")


def _parse_member(cells: Column) -> Column:
    symbol = F.try_element_at(cells, "symbol_column")
    industry = F.try_element_at(cells, "industry_column")
    return F.struct(
        tidy_symbol(symbol).alias("symbol"),
        F.nullif(trim_space(industry), F.lit("")).alias("industry"),
    )
