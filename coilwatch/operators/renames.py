"""Resolve symbol rename chains and remap historical bars to the current ticker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwatch.functions.numbers import is_true
from coilwatch.functions.tickers import add_suffix
from coilwatch.operators.skew import salted_join
from coilwatch.session import materialize, stage
from coilwatch.sources.tables import BAR_VALUES


def resolve_rename_chains(symbol_fixes: DataFrame) -> DataFrame:
    """Resolve each renamed ``symbol`` to its ``final_symbol``, with ``hops`` and a ``status``.

    Uses pointer jumping: each iteration joins every unresolved path to the path starting at its
    endpoint, doubling its length, so a chain of length n takes log n iterations. While an acyclic
    path is unresolved, every iteration resolves at least one path. Any left once progress stops
    are part of a cycle or lead into one.
    """
    renames = symbol_fixes.where(F.col("successor").isNotNull())
    is_renamed = F.col("name") != F.col("successor")
    renamed_symbols = renames.where(is_renamed).select(
        F.col("name").alias("successor"), is_renamed.alias("on")
    )
    paths = materialize(
        salted_join(renames, renamed_symbols, ["successor"], "left").select(
            F.col("name").alias("symbol"),
            F.col("successor").alias("reached"),
            is_renamed.cast("bigint").alias("hops"),
            is_true(F.col("excluded")).alias("excluded"),
            F.col("on").isNull().alias("ended"),
        )
    )
    unresolved_count = paths.where("not ended").count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        paths = materialize(
            paths.where("ended").unionByName(_apply_pointer_jump(paths))
        )
        unresolved_count, previous_count = (
            paths.where("not ended").count(),
            unresolved_count,
        )

    is_resolved = F.col("ended")
    status = (
        F.when(~is_resolved, "cycle")
        .when(F.col("excluded"), "excluded")
        .otherwise("ok")
    )
    return paths.select(
        "symbol",
        F.when(is_resolved, F.col("reached")).alias("final_symbol"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
        status.alias("status"),
    )


def merge_renamed_history(bars: DataFrame, rename_chains: DataFrame) -> DataFrame:
    """Remap bars to current tickers, keeping the entire row with the fewest hops for each date.

    Only the bars of former tickers and their successors are re-aggregated.
    """
    ticker_mapping = stage(
        rename_chains.where(F.col("status") == "ok").select(
            add_suffix(F.col("symbol")).alias("ticker"),
            add_suffix(F.col("final_symbol")).alias("current"),
            "hops",
        )
    )
    affected_tickers = stage(
        ticker_mapping.selectExpr(
            "explode(array(ticker, current)) as ticker"
        ).distinct()
    )
    candidate = F.struct(
        F.coalesce("hops", F.lit(0)).alias("hops"), "ticker", *BAR_VALUES
    )
    merged_bars = (
        bars.join(affected_tickers, "ticker", "left_semi")
        .join(ticker_mapping, "ticker", "left")
        .groupBy(F.coalesce("current", "ticker").alias("current"), "bar_date")
        .agg(F.min(candidate).alias("winner"))
        .select("current", "bar_date", "winner.*")
    )
    unaffected_bars = bars.join(affected_tickers, "ticker", "left_anti").selectExpr(
        "ticker as current", "bar_date", "0 as hops", "ticker", *BAR_VALUES
    )
    return merged_bars.unionByName(unaffected_bars).selectExpr(
        "current as ticker", "bar_date", "ticker as source_ticker", "hops", *BAR_VALUES
    )


def _apply_pointer_jump(paths: DataFrame) -> DataFrame:
    next_paths = paths.select(
        F.col("symbol").alias("reached"), F.struct("*").alias("tail")
    )
    return salted_join(paths.where("not ended"), next_paths, ["reached"]).selectExpr(
        "symbol",
        "tail.reached",
        "hops + tail.hops as hops",
        "excluded or tail.excluded as excluded",
        "tail.ended",
    )
