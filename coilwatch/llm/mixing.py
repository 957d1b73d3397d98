"""Mix sources to target weights with a low-discrepancy schedule, using only built-in functions.

The mix is a sequence of slots, each holding one fixed-size block of words. Slot ``i`` gets the
``i``-th point of the golden-ratio sequence and is assigned to the source whose cumulative weight
interval contains that point. As a result, both the whole mix and every part of it closely match the
target proportions. A source's ``k``-th slot holds the ``k``-th block of its shuffled documents.

Ranks and running totals are computed in slices, so a dominant source is never sorted in one task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilwatch.llm.batches import WORD_PATTERN
from coilwatch.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    materialize_to_storage,
    stash_columns,
    restore_columns,
)
from coilwatch.operators import skew

_ROW_KEY = [*DOCUMENT_KEY, "source_key"]
_GRID_CELLS = 1 << 12


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Column:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(default_weight))


def cyclic_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources in order."""
    return F.get(
        F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights)).cast("int")
    )


@dataclass(frozen=True)
class Mix:
    """A plan for mixing sources.

    ``rows`` has each input row's ``size``, and its source's ``source_size`` and ``target``.
    ``schedule`` defines the mix, in order of ``slot`` and ``slot_offset``: each entry takes
    ``words`` words from ``doc_id`` in the given ``epoch``, starting at ``first_word``.
    """

    rows: DataFrame
    schedule: DataFrame

    def taken(self) -> DataFrame:
        """Return ``rows`` with ``taken``, the number of words sampled per row, including repeats."""
        word_counts = self.schedule.groupBy("row_no").agg(F.sum("words").alias("taken"))
        return self.rows.join(word_counts, "row_no", "left").fillna({"taken": 0})

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` (the input the mix was planned for) once per time it is sampled.

        Texts are never truncated: the document that crosses a source's target is included if at
        least half of it is sampled.
        """
        repeat_count = F.round(F.try_divide("taken", "size")).cast("bigint")
        copy_counts = (
            self.taken().groupBy(*_ROW_KEY).agg(F.sum(repeat_count).alias("copies"))
        )
        df = stash_columns(docs, *document_key(), _source_key()).dropDuplicates(
            _ROW_KEY
        )
        df = df.join(
            materialize_to_storage(copy_counts.where(F.col("copies") > 0)), _ROW_KEY
        )
        return restore_columns(
            df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))), docs
        )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_repeats: float = 4.0,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Allocate ``budget`` times the total word count across sources in proportion to ``weight``.

    ``weight`` may reference ``source``, ``source_size`` and ``source_no``, the zero-based source
    index in code point order. Null is treated as a separate source and sorts last. Each source is
    capped at ``max_repeats`` times its word count, and any shortfall is redistributed among the
    others by weight. Each source contributes its target rounded down to a whole word. The result is
    deterministic.

    Null or empty texts and sources without a positive weight are never sampled. Duplicate rows
    count as separate documents.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    doc_sizes = docs.select(
        "doc_id", *document_key(), _source_key(), word_count.alias("size")
    )
    doc_sizes = materialize_to_storage(
        doc_sizes.withColumn("row_no", F.monotonically_increasing_id())
    )
    sources = materialize_to_storage(
        _with_targets(_with_source_weights(doc_sizes, weight), budget, max_repeats)
    )
    rows = materialize_to_storage(skew.salted_join(doc_sizes, sources, ["source_key"]))

    segments = _split_into_blocks(rows, block_words, seed)
    schedule = segments.join(
        _ranked_slots(sources, block_words), ["source_no", "block"]
    )
    columns = [
        "slot",
        "slot_offset",
        "source",
        "doc_id",
        "row_no",
        "epoch",
        "first_word",
        "words",
    ]
    return Mix(rows, schedule.select(*columns))


def golden_stride(n_points: int) -> int:
    """Return a stride near ``n_points`` / golden ratio that visits each of ``n_points`` positions once.

    This rational approximation of the sequence gives every source its exact number of slots. Among
    nearby strides, the one with the smallest sum of continued fraction terms is the most uniform.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, n_points
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal_stride = (math.isqrt(5 * n_points**2) - n_points) // 2
    candidates = range(max(1, ideal_stride - 100), ideal_stride + 101)
    return min(
        (stride for stride in candidates if math.gcd(stride, n_points) == 1),
        key=sum_partial_quotients,
    )


def _source_key() -> Column:
    """Return a non-null join key for ``source`` that sorts the null source last."""
    prefixed_source = F.concat(F.lit("+"), F.col("source").cast("string"))
    return F.coalesce(prefixed_source, F.lit("-")).alias("source_key")


def _window_over_sources(
    sources: DataFrame, order_cols: list[str], **measures: skew.WindowMeasure
) -> DataFrame:
    df = sources.withColumn("together", F.lit(0))
    return skew.with_window_measures(df, ["together"], order_cols, **measures).drop(
        "together"
    )


def _with_source_weights(doc_sizes: DataFrame, weight: Column) -> DataFrame:
    sources = doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = _window_over_sources(
        sources, ["source_key"], place=skew.row_number()
    ).select(
        "source_key",
        F.expr("if(source_key = '-', null, substring(source_key, 2))").alias("source"),
        (F.col("place") - 1).alias("source_no"),
        "source_size",
    )
    return sources.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))


def _with_targets(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Compute targets by water-filling: equal words per unit of weight, capped at each source's limit.

    For each source in saturation order, assume that all earlier sources are capped and the rest
    share the remaining budget. Every such estimate is a lower bound on the true level and one of
    them is exact, so the true level is their maximum.
    """
    sources = sources.withColumn("limit", F.col("source_size") * float(max_repeats))
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    words_per_weight = 0.0
    if total_weight:
        active_sources = sources.where("weight > 0").withColumn(
            "full_at", F.expr("limit / weight")
        )
        running_sums = {
            "limits": skew.running_sum("limit"),
            "weights": skew.running_sum("weight"),
        }
        active_sources = _window_over_sources(
            active_sources, ["full_at", "source_no"], **running_sums
        )
        remaining_words = budget * total_words - (F.col("limits") - F.col("limit"))
        remaining_weight = F.greatest(
            total_weight - (F.col("weights") - F.col("weight")), F.col("weight")
        )
        words_per_weight = active_sources.agg(
            F.max(remaining_words / remaining_weight)
        ).first()[0]
    return (
        sources.withColumn(
            "target", F.least("limit", words_per_weight * F.col("weight"))
        )
        .withColumn("quota", F.floor(F.round("target", 6)))
        .drop("limit")
    )


def _ranked_slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Return every ``slot`` with its ``source_no`` and its rank within that source as ``block``."""
    block_count = F.expr(f"(quota + {block_words - 1}) div {block_words}").alias(
        "blocks"
    )
    intervals = sources.where("quota > 0").select("source_no", block_count)
    intervals = _window_over_sources(
        intervals, ["source_no"], high=skew.running_sum("blocks")
    )
    intervals = intervals.withColumn("low", F.expr("high - blocks"))
    n_sources, n_slots = intervals.agg(
        F.count("*"), F.coalesce(F.max("high"), F.lit(1))
    ).first()

    # Bin the points into grid cells to turn the point-in-interval range join into an equi-join.
    cell_width = 1 + n_slots // (n_sources + _GRID_CELLS)
    cells = F.explode(
        F.expr(f"sequence(low div {cell_width}, (high - 1) div {cell_width})")
    )
    point = F.col("slot").cast("decimal(19, 0)") * golden_stride(n_slots) % n_slots
    slots = (
        sources.sparkSession.range(n_slots)
        .toDF("slot")
        .withColumn("point", point.cast("bigint"))
        .withColumn("cell", F.expr(f"point div {cell_width}"))
        .join(intervals.withColumn("cell", cells), "cell")
        .where("low <= point and point < high")
    )
    ranked = _with_offset(
        slots, ["source_no"], F.col("slot") / n_slots, ["slot"], F.lit(1)
    )
    return ranked.select("slot", "source_no", F.col("offset").alias("block"))


def _split_into_blocks(df: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's documents, reshuffled every epoch, and split them into blocks."""
    doc_epochs = (
        df.where("size > 0 and quota > 0")
        .withColumn(
            "epoch", F.explode(F.expr("sequence(0, (quota - 1) div source_size)"))
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", *DOCUMENT_KEY))
    )
    relative_position = F.col("draw") / 2.0**64 + 0.5
    order_cols = ["draw", *DOCUMENT_KEY, "row_no"]
    doc_offsets = _with_offset(
        doc_epochs, ["source_no", "epoch"], relative_position, order_cols, F.col("size")
    )
    blocks = F.expr(f"sequence(start div {block_words}, (stop - 1) div {block_words})")
    return (
        doc_offsets.withColumn("start", F.expr("epoch * source_size + offset"))
        .where("start < quota")
        .withColumn("stop", F.expr("least(start + size, quota)"))
        .withColumn("block", F.explode(blocks))
        .withColumn("piece_start", F.expr(f"greatest(start, block * {block_words})"))
        .withColumns(
            {
                "slot_offset": F.col("piece_start") % block_words,
                "first_word": F.expr("piece_start - start"),
                "words": F.expr(
                    f"least(stop, (block + 1) * {block_words}) - piece_start"
                ),
            }
        )
    )


def _with_offset(
    df: DataFrame,
    group_cols: Sequence[str],
    relative_position: Column,
    order_cols: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add ``offset``, the sum of ``amount`` over all preceding rows in the group.

    ``relative_position`` increases uniformly from 0 to 1 along ``order_cols``, so it splits each
    group into evenly sized slices.
    """
    slice_key = [*group_cols, "slice"]
    df = df.withColumn(
        "slice",
        F.floor(relative_position * 4 * skew.get_target_parallelism(df.sparkSession)),
    )
    slices = df.groupBy(*slice_key).agg(F.sum(amount).alias("amount"))
    running_total = F.sum("amount").over(
        Window.partitionBy(*group_cols).orderBy("slice")
    )
    slices = slices.select(
        *slice_key, (running_total - F.col("amount")).alias("offset")
    )
    slice_window = (
        Window.partitionBy(*slice_key)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col("offset") + F.sum(amount).over(slice_window) - amount
    return df.join(slices, slice_key).withColumn("offset", offset)
