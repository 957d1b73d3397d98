"""Parse the lines of symbol files into ordered ticker lists.

A token's ``place`` (line, then word) preserves the source order through every step, so row numbers
are computed only where the output includes them. Corrections are joined without a broadcast hint;
Spark broadcasts them automatically as long as their measured size is below the threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilwatch.functions.numbers import is_true
from coilwatch.functions.text import has_words, words
from coilwatch.functions.tickers import add_suffix, drop_suffix, is_index, tidy_symbol
from coilwatch.operators import skew
from coilwatch.session import materialize
from coilwatch.settings import EXCHANGE_SUFFIX

DOWNLOAD_BATCH_SIZE = 80

# Every list that falls back needs all bundled symbols. Joining on a hash bucket (``page``)
# distributes that work across tasks.
_BUNDLE_PAGES = 64


def build_corrections(aliases: DataFrame, excluded: DataFrame) -> DataFrame:
    """Map each ``name`` to its ``successor`` and set ``excluded`` if either symbol is excluded."""
    exclusions = excluded.select(
        F.col("symbol").alias("name"), F.lit(True).alias("excluded")
    )
    renames = aliases.select(
        F.col("symbol").alias("name"), F.col("resolved").alias("successor")
    )
    return (
        renames.join(
            exclusions.withColumnRenamed("name", "successor"), "successor", "left"
        )
        .unionByName(exclusions, allowMissingColumns=True)
        .groupBy("name")
        .agg(
            F.max("successor").alias("successor"),
            F.bool_or("excluded").alias("excluded"),
        )
    )


def resolve_symbols(
    df: DataFrame, corrections: DataFrame, token: Column, output_column: str
) -> DataFrame:
    """Resolve ``token`` to a symbol, applying at most one rename; null if excluded or empty.

    Also adds the flags ``excluded`` and ``aliased``. Index symbols are never corrected.
    """
    keyed = df.drop("excluded").withColumn(
        "name", F.when(~is_index(token), drop_suffix(token))
    )
    is_excluded = is_true(F.col("excluded"))
    symbol = F.coalesce("successor", "name", token)
    result_columns = {
        output_column: F.when(~is_excluded & (symbol != ""), symbol),
        "excluded": is_excluded,
        "aliased": is_true(F.col("successor") != F.col("name")),
    }
    return (
        keyed.join(corrections, "name", "left")
        .withColumns(result_columns)
        .drop("name", "successor")
    )


def tokens(lines: DataFrame) -> DataFrame:
    """Tokenize non-comment lines into rows of ``list_name``, ``place`` and upper-case ``token``."""
    return (
        lines.where(has_words(F.col("line_text")))
        .select("list_name", "line_id", F.posexplode(words(F.col("line_text"))))
        .select(
            "list_name", _place("line_id", F.col("pos")), F.upper("col").alias("token")
        )
    )


def explain_tokens(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return every token, numbered within its list, with its symbol and resolution outcome."""
    all_tokens = materialize(tokens(lines))
    distinct_tokens = materialize(
        resolve_symbols(
            _get_first_positions(all_tokens), corrections, F.col("token"), "symbol"
        )
    )
    # Use place as the join key, because all excluded tokens of a list share the same null symbol.
    first_occurrences = distinct_tokens.groupBy("list_name", "symbol").agg(
        F.min("place").alias("place")
    )
    resolutions = distinct_tokens.join(
        first_occurrences.selectExpr("list_name", "place", "place as first_place"),
        ["list_name", "place"],
        "left",
    )
    outcome = (
        F.when(F.col("excluded"), "excluded")
        .when(F.col("symbol").isNull(), "empty")
        .when(~F.col("place").eqNullSafe(F.col("first_place")), "repeat")
        .when(F.col("aliased"), "aliased")
        .otherwise("kept")
    )
    resolved_tokens = skew.salted_join(
        all_tokens, resolutions.drop("place"), ["list_name", "token"]
    )
    numbered = skew.with_window_measures(
        resolved_tokens, ["list_name"], ["place"], token_no=skew.row_number()
    )
    return numbered.select(
        "list_name", "token_no", "token", "symbol", outcome.alias("outcome")
    )


def build_list_entries(
    lines: DataFrame,
    requested_lists: DataFrame,
    bundle: DataFrame,
    corrections: DataFrame,
) -> DataFrame:
    """Return one row per list and distinct token, with its resolved ``symbol`` and ``ticker``.

    Covers the lists in ``lines`` and ``requested_lists``. A list with no tokens falls back to the
    bundle and is marked ``from_bundle``; rows with a null token are placeholders for their list.
    A null line marks an unreadable list, which gets no fallback and a null ``from_bundle``.
    Deriving the ticker resolves the symbol again, so a second rename applies at that step.
    """
    file_tokens = _get_first_positions(tokens(lines))
    bucket = F.pmod(F.xxhash64("entry_id"), F.lit(_BUNDLE_PAGES)).alias("page")
    bundle_tokens = bundle.select(
        bucket,
        tidy_symbol(F.col("symbol")).alias("token"),
        _place("entry_id", F.lit(0)),
    )
    all_buckets = F.sequence(F.lit(0), F.lit(_BUNDLE_PAGES - 1))
    fallback_entries = (
        _find_empty_lists(lines, requested_lists)
        .withColumn("page", F.explode_outer(F.when(F.col("from_bundle"), all_buckets)))
        .join(bundle_tokens, "page", "left")
        .select("list_name", "token", "place", "from_bundle")
    )
    entries = file_tokens.withColumn("from_bundle", F.lit(False)).unionByName(
        fallback_entries
    )
    symbol = F.col("symbol")
    first_pass = resolve_symbols(entries, corrections, F.col("token"), "symbol")
    second_pass = resolve_symbols(
        first_pass, corrections, drop_suffix(symbol), "traded_as"
    )
    ticker = F.when(is_index(symbol), symbol).otherwise(add_suffix(F.col("traded_as")))
    return second_pass.select(*entries.columns, "symbol", ticker.alias("ticker"))


def get_ordered_symbols(entries: DataFrame) -> DataFrame:
    """Return each list's symbols with ``pos`` by first occurrence and the ``original`` token."""
    first_occurrences = (
        entries.where(F.col("symbol").isNotNull())
        .groupBy("list_name", "from_bundle", "symbol")
        .agg(F.min("place").alias("place"), F.min_by("token", "place").alias("token"))
    )
    is_unchanged = F.replace(F.col("token"), F.lit(EXCHANGE_SUFFIX)) == F.col("symbol")
    original = F.when(is_unchanged, F.col("symbol")).otherwise(F.col("token"))
    return skew.with_window_measures(
        first_occurrences, ["list_name"], ["place"], pos=skew.row_number()
    ).select("list_name", "symbol", "pos", original.alias("original"), "from_bundle")


def aggregate_ticker_requests(entries: DataFrame, benchmark: str) -> DataFrame:
    """Aggregate entries to one row per list and equity ticker, with its first ``place``.

    ``tokens`` and ``symbols`` count the entries that resolve to the ticker. Non-equity entries are
    grouped under a null ticker, so every list has a row and the counts sum to the list's totals.
    """
    return (
        entries.withColumn(
            "ticker", F.when(F.col("ticker") != benchmark, F.col("ticker"))
        )
        .groupBy("list_name", "from_bundle", "ticker")
        .agg(
            F.min("place").alias("place"),
            F.count("token").alias("tokens"),
            F.count_distinct("symbol").alias("symbols"),
        )
    )


def get_list_equities(entries: DataFrame, benchmark: str) -> DataFrame:
    """Return ``list_name``, ``ticker`` and first ``place`` for every equity in each list."""
    equity_requests = aggregate_ticker_requests(entries, benchmark).where(
        F.col("ticker").isNotNull()
    )
    return equity_requests.select("list_name", "ticker", "place")


def plan_download_batches(
    entries: DataFrame, benchmark: str, batch_size: int = DOWNLOAD_BATCH_SIZE
) -> DataFrame:
    """Split each list's ordered equities, followed by the benchmark, into numbered batches."""
    numbered = skew.with_window_measures(
        get_list_equities(entries, benchmark),
        ["list_name"],
        ["place"],
        pos=skew.row_number(),
        equities=skew.group_size(),
    )
    is_last = F.col("pos") == F.col("equities")
    benchmark_flags = F.when(is_last, F.lit([False, True])).otherwise(F.lit([False]))
    is_benchmark = F.col("is_benchmark")
    pos = F.col("pos") + is_benchmark.cast("int")
    return numbered.withColumn("is_benchmark", F.explode(benchmark_flags)).select(
        "list_name",
        F.when(is_benchmark, benchmark).otherwise(F.col("ticker")).alias("ticker"),
        pos.alias("pos"),
        F.ceil(pos / batch_size).cast("int").alias("batch_no"),
        is_benchmark,
    )


def _get_first_positions(all_tokens: DataFrame) -> DataFrame:
    return all_tokens.groupBy("list_name", "token").agg(F.min("place").alias("place"))


def _find_empty_lists(lines: DataFrame, requested_lists: DataFrame) -> DataFrame:
    text = F.col("line_text")
    return (
        lines.select("list_name", is_true(has_words(text)), text.isNotNull())
        .union(requested_lists.select("list_name", F.lit(False), F.lit(True)))
        .toDF("list_name", "filled", "readable")
        .groupBy("list_name")
        .agg(
            F.bool_or("filled").alias("filled"),
            F.bool_and("readable").alias("readable"),
        )
        .where("not filled")
        .select("list_name", F.when(F.col("readable"), True).alias("from_bundle"))
    )


def _place(line_column: str, word_index: Column) -> Column:
    return F.struct(F.col(line_column).alias("line"), word_index.alias("word")).alias(
        "place"
    )
