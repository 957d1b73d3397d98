"""Exact substring deduplication across a corpus, using seed-and-extend matching.

1. Each window of ``min_words`` words selects its minimum-hash n-gram as an anchor (winnowing;
   Schleimer et al., 2003). Identical windows select the same anchor, and adjacent windows usually
   share one, so only a small fraction of word positions produce a row.
2. Anchors that occur more than once become seeds. Context words are extracted only for seeds.
3. Each seed is joined to the first occurrence of its anchor, and the match is extended word by
   word in both directions.
4. A window not fully covered by that match can still equal another uncovered window. Comparing
   these with each other makes the result exact without pairing all occurrences of an anchor.
5. Matches of at least ``min_words`` words are merged into maximal duplicate spans.

Anchors and the windows in step 4 are compared by 64-bit hash; contexts are compared word by word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilwatch.llm import batches
from coilwatch.llm.batches import Words
from coilwatch.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    materialize_to_storage,
    stash_columns,
    restore_columns,
    sanitize_text,
    with_struct_fields,
    with_group_aggregates,
)

_POSITION_KEY = [*DOCUMENT_KEY, "start"]
_ANCHOR_SCHEMA = "id long, variant long, start int, anchor long, lane int"
_ANCHOR_CONTEXT_SCHEMA = f"{_ANCHOR_SCHEMA}, is_first boolean, n_before int, n_after int, before string, after string"
_REMOVAL_RESULT_SCHEMA = "kept_text string, n_words long, n_removed long"


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every word covered by a ``min_words``-word window that also occurs earlier.

    An earlier occurrence starts in a document with a smaller ``doc_id`` or at a smaller offset in
    the same document, based on the original input. Adds ``kept_text`` (remaining whitespace is
    preserved), ``n_words``, ``n_removed`` and ``repeats`` (removed word ranges, end-exclusive).

    Null text becomes an empty string, and text shorter than a window is unchanged. A null
    ``doc_id`` sorts last. Rows with the same id and text count as one document and share a result.
    """
    df = stash_columns(docs, *document_key(), "text").join(
        find_repeats(docs, min_words), DOCUMENT_KEY, "left"
    )
    df = df.withColumn("repeats", F.coalesce("repeats", F.array()))
    df = with_struct_fields(
        df,
        batches.map_text_chunks(
            _remove_spans, _REMOVAL_RESULT_SCHEMA, "text", "repeats"
        ),
        _REMOVAL_RESULT_SCHEMA,
    )
    return restore_columns(df, docs, "kept_text", "n_words", "n_removed", "repeats")


def find_repeats(docs: DataFrame, min_words: int) -> DataFrame:
    """Return ``DOCUMENT_KEY`` and maximal ``repeats`` for each document with duplicate spans."""
    if min_words < 1:
        raise ValueError("a repeat needs at least one word")
    winnower = Winnower(min_words, anchor_words=max(1, min(10, 2 * min_words // 5)))
    texts = docs.select(*document_key(), sanitize_text().alias("text"))
    texts_with_seeds = texts.dropDuplicates(DOCUMENT_KEY).join(
        materialize_to_storage(_find_seeds(texts, winnower)), DOCUMENT_KEY
    )
    matches = materialize_to_storage(
        _extend_seeds(
            materialize_to_storage(
                texts_with_seeds.mapInArrow(winnower.flanks, _ANCHOR_CONTEXT_SCHEMA)
            ),
            winnower,
        )
    )

    meets_min_length = F.col("left") + F.col("right") >= winnower.slack
    matched_spans = matches.where(meets_min_length).select(
        *DOCUMENT_KEY,
        (F.col("start") - F.col("left")).alias("start"),
        (F.col("start") + winnower.anchor_words + F.col("right")).alias("end"),
    )
    return materialize_to_storage(
        _merge_spans(
            matched_spans.unionByName(_find_uncovered_repeats(matches, winnower))
        )
    )


@dataclass(frozen=True)
class Winnower:
    """Selects anchor n-grams by winnowing and extracts the context around seed anchors."""

    window_words: int
    anchor_words: int

    @property
    def slack(self) -> int:
        """The number of words in a window outside its anchor."""
        return self.window_words - self.anchor_words

    def anchors(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row per anchor. The input must be sorted by document key."""
        for batch in record_batches:
            chunk_anchors = []
            for chunk in batches.iter_chunks(batch["text"]):
                words = Words.of(batch["text"][chunk])
                doc_indices, positions, hashes, _, _ = self._pick(words)
                chunk_anchors.append(
                    (
                        doc_indices + chunk.start,
                        positions - words.offsets[doc_indices],
                        hashes,
                    )
                )
            doc_indices, starts, hashes = (
                np.concatenate(column) for column in zip(*chunk_anchors)
            )
            salts = batches.hot_key_salts(hashes)
            yield from batches.iter_record_batches(
                self._rows(batch, doc_indices, starts, hashes, lane=salts)
            )

    def flanks(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row per entry in ``seeds``, with the context of the windows that select it."""
        for batch in (
            full_batch[chunk]
            for full_batch in record_batches
            for chunk in batches.iter_chunks(full_batch["text"])
        ):
            raw_texts = batch["text"].cast(pa.large_binary()).to_pylist()
            words = Words.of(pa.array([b" ".join(text.split()) for text in raw_texts]))
            _, anchor_positions, *anchor_columns = self._pick(words)

            seeds = batch["seeds"].flatten()
            doc_indices = batches.lengths_to_parent_indices(
                batch["seeds"].value_lengths().to_numpy()
            )
            starts = seeds.field("start").to_numpy()
            positions = words.offsets[doc_indices] + starts
            seed_indices = np.searchsorted(anchor_positions, positions)
            hashes, n_before, n_after = (
                column[seed_indices] for column in anchor_columns
            )
            yield self._rows(
                batch,
                doc_indices,
                starts,
                hashes,
                lane=seeds.field("lane"),
                is_first=seeds.field("is_first"),
                n_before=n_before.astype(np.int32),
                n_after=n_after.astype(np.int32),
                before=_extract_word_ranges(words, positions - n_before, n_before),
                after=_extract_word_ranges(
                    words, positions + self.anchor_words, n_after
                ),
            )

    def _pick(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return each anchor's document index, position, hash, and left and right context sizes."""
        hashes = batches.rolling_hashes(words.hashes(), self.anchor_words)
        doc_indices, window_starts = words.windows(self.window_words)
        window_anchors = _sliding_argmin(hashes, self.slack + 1)[window_starts]
        first_windows = np.flatnonzero(np.diff(window_anchors, prepend=-1))
        last_windows = np.flatnonzero(np.diff(window_anchors, append=-1))
        positions = window_anchors[first_windows]
        n_before = positions - window_starts[first_windows]
        n_after = window_starts[last_windows] + self.slack - positions
        return (
            doc_indices[first_windows],
            positions,
            hashes[positions].view(np.int64),
            n_before,
            n_after,
        )

    @staticmethod
    def _rows(
        batch: pa.RecordBatch,
        doc_indices: np.ndarray,
        starts: np.ndarray,
        hashes: np.ndarray,
        **extra_columns: np.ndarray | pa.Array,
    ) -> pa.RecordBatch:
        keys = {name: batch[name].take(doc_indices) for name in DOCUMENT_KEY}
        return pa.record_batch(
            keys | {"start": starts.astype(np.int32), "anchor": hashes} | extra_columns
        )


def _find_seeds(texts: DataFrame, winnower: Winnower) -> DataFrame:
    """Collect each document's anchors that occur more than once in the corpus."""
    anchors = texts.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
        winnower.anchors, _ANCHOR_SCHEMA
    )
    anchor_window = Window.partitionBy("anchor", "lane").orderBy(*_POSITION_KEY)
    is_first = (F.col("lane") == 0) & F.lag("start").over(anchor_window).isNull()
    return (
        anchors.withColumns(
            {
                "is_first": is_first,
                "is_last": F.lead("start").over(anchor_window).isNull(),
            }
        )
        .where(~(F.col("is_first") & F.col("is_last")))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("start", "lane", "is_first")).alias("seeds"))
    )


def _extend_seeds(seeds: DataFrame, winnower: Winnower) -> DataFrame:
    """Count the words ``left`` and ``right`` of each later seed that match the first occurrence.

    Hot anchors are salted by ``lane``, and the first occurrence is replicated for each salt.
    """
    later_seeds = seeds.where(~F.col("is_first"))
    first_struct = F.struct(
        F.struct(*_POSITION_KEY).alias("place"), "before", "after"
    ).alias("first")
    first_seeds = seeds.where("is_first").select("anchor", "lane", first_struct)
    salts = later_seeds.where(F.col("lane") > 0).select("anchor", "lane").distinct()
    first_seeds = first_seeds.unionByName(
        first_seeds.drop("lane").join(salts, "anchor")
    )

    pairs = later_seeds.join(first_seeds, ["anchor", "lane"]).where(
        F.struct(*_POSITION_KEY) > F.col("first.place")
    )
    pairs = pairs.withColumns(
        {"left": _match_length("before"), "right": _match_length("after")}
    )
    is_partial_match = (F.col("left") < F.col("n_before")) | (
        F.col("right") < F.col("n_after")
    )
    uncovered = F.when(is_partial_match, _uncovered_windows(winnower.slack)).alias(
        "beyond"
    )
    return pairs.select(*_POSITION_KEY, "anchor", "left", "right", uncovered)


def _match_length(side: str) -> Column:
    """Count consecutive matching context words on one side, moving outward from the anchor."""
    context = F.col(side)
    first_context = F.col(f"first.{side}")
    length = F.col(f"n_{side}")
    word_arrays = [F.split(text, " ") for text in (context, first_context)]
    outward_arrays = map(F.reverse, word_arrays) if side == "before" else word_arrays
    mismatch_position = F.array_position(
        F.zip_with(*outward_arrays, lambda a, b: a.eqNullSafe(b)), False
    )
    return (
        F.when(context == first_context, length)
        .otherwise(mismatch_position - 1)
        .cast("int")
    )


def _uncovered_windows(context_size: int) -> Column:
    """Return the start and context hash of each seed window not fully covered by the match."""

    def build_window(n_before: Column) -> Column:
        left = F.call_function(
            "substring_index", F.col("before"), F.lit(" "), -n_before
        )
        right = F.call_function(
            "substring_index", F.col("after"), F.lit(" "), context_size - n_before
        )
        start = F.col("start") - n_before
        return F.struct(
            start.alias("start"), F.xxhash64(n_before, left, right).alias("flanks")
        )

    anchor_offsets = F.sequence(context_size - F.col("n_after"), F.col("n_before"))
    uncovered_offsets = F.filter(
        anchor_offsets,
        lambda n: (n > F.col("left")) | (context_size - n > F.col("right")),
    )
    return F.transform(uncovered_offsets, build_window)


def _find_uncovered_repeats(matches: DataFrame, winnower: Winnower) -> DataFrame:
    windows = matches.select(*DOCUMENT_KEY, "anchor", F.inline("beyond"))
    position = F.struct(*_POSITION_KEY)
    duplicates = with_group_aggregates(
        windows, ["anchor", "flanks"], F.col("group_size") > 1, first=F.min(position)
    )
    end = F.col("start") + winnower.window_words
    return duplicates.where(position > F.col("first")).select(
        *_POSITION_KEY, end.alias("end")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans within each document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("chain", F.count_if("opens").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "chain")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("repeats"))
    )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window, taking the leftmost on ties."""
    indices, current_width = np.arange(len(values)), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_width += step
    return indices


def _extract_word_ranges(
    words: Words, start_indices: np.ndarray, counts: np.ndarray
) -> pa.Array:
    """Extract a substring of ``counts`` words at each word index in ``start_indices``."""
    starts = words.starts.take(start_indices, mode="clip")
    ends = np.where(counts > 0, words.ends[start_indices + counts - 1], starts)
    text = words.data.tobytes()
    return pa.array(
        [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.string(),
    )


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    data, text_offsets = batches.text_bytes(texts)
    doc_indices = batches.lengths_to_parent_indices(repeats.value_lengths().to_numpy())
    span_starts, span_ends = (
        words.offsets[doc_indices] + field.to_numpy()
        for field in repeats.flatten().flatten()
    )
    # Remove each span's trailing whitespace as well.
    byte_ends = np.minimum(
        np.append(words.starts, len(data))[span_ends], text_offsets[doc_indices + 1]
    )
    byte_lengths = byte_ends - words.starts[span_starts]
    remaining_bytes = np.delete(
        data, batches.concat_ranges(words.starts[span_starts], byte_lengths)
    )

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(texts)).astype(np.int64)

    deduped_texts = batches.byte_strings(
        remaining_bytes,
        text_offsets - batches.lengths_to_offsets(sum_per_doc(byte_lengths)),
    )
    return batches.records(
        kept_text=deduped_texts.cast(pa.string()),
        n_words=words.counts,
        n_removed=sum_per_doc(span_ends - span_starts),
    )
