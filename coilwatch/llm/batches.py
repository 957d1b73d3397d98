"""Vectorized word splitting, hashing and ragged array helpers for Arrow batches of text."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from coilwatch.llm.frames import sanitize_text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays are tens of times larger than the text; this size keeps them cache-friendly.
CHUNK_BYTES = 1 << 19

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
_OUTPUT_BATCH_ROWS = 1 << 16
_HOT_KEY_THRESHOLD = 8
_ROWS_PER_SALT = 4096


def map_text_chunks(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of whole, non-null texts and ``extra_cols``."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = iter_chunks(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(sanitize_text(text), *extra_cols)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` bytes each, never splitting a text."""
    _, offsets = text_bytes(texts)
    splits = np.flatnonzero(np.diff(offsets[:-1] // chunk_bytes)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *splits.tolist(), len(texts)])
    )


def iter_record_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a large batch of narrow rows into smaller ones for Spark to consume incrementally."""
    return (
        batch.slice(start, _OUTPUT_BATCH_ROWS)
        for start in range(0, len(batch), _OUTPUT_BATCH_ROWS)
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``text_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to the segment index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment between ``offsets`` along the first axis; empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def duplicated_within_group(
    group_ids: np.ndarray, hashes: np.ndarray, first_too: bool = False
) -> np.ndarray:
    """Flag duplicate hashes within each group; ``first_too`` also flags their first occurrence."""
    keys = pd.Series(hashes + group_ids.astype(np.uint64) * GOLDEN_GAMMA)
    return keys.duplicated(keep=False if first_too else "first").to_numpy()


def hot_key_salts(keys: np.ndarray) -> np.ndarray:
    """Return salts that split hot keys: 0 for a key's first few rows in this batch, else positive.

    After a shuffle by key and salt, salt 0 still shows whether a key is duplicated and where it
    first occurs. Rows with any other salt are known duplicates and need no comparison.
    """
    rank = pd.Series(keys).groupby(keys, sort=False).cumcount().to_numpy()
    salt = mix64(
        (rank // _ROWS_PER_SALT).astype(np.uint64) + keys.view(np.uint64).sum()
    )
    return np.where(rank < _HOT_KEY_THRESHOLD, 0, 1 + (salt >> 44)).astype(np.int32)


@dataclass(frozen=True)
class Words:
    """Byte spans of the ``WORD_PATTERN`` matches in a batch of texts, indexed across the batch."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. Text ``i`` has word indices ``offsets[i]:offsets[i + 1]``."""
        data, offsets = text_bytes(texts)
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = (data != 0x20) & (data - 0x09 > 4)
        is_start = in_word[1:] > in_word[:-1]
        is_end = in_word[1:] < in_word[:-1]
        is_start[offsets], is_end[offsets] = in_word[offsets + 1], in_word[offsets]
        starts = np.flatnonzero(is_start)
        return cls(
            data, starts, np.flatnonzero(is_end), np.searchsorted(starts, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, in eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def hash_blocks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            masked = blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            return mix64(masked + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA)

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        num_extra = (lengths[long_words] - 1) // 8
        positions = np.repeat(self.starts[long_words], num_extra) + 8 * concat_ranges(
            1, num_extra
        )
        tail_hashes = hash_blocks(
            positions, np.repeat(self.ends[long_words], num_extra) - positions
        )
        hashes[long_words] += segment_sums(tail_hashes, lengths_to_offsets(num_extra))
        return hashes

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every word n-gram within a text."""
        counts = np.maximum(self.counts - window_size + 1, 0)
        return lengths_to_parent_indices(counts), concat_ranges(
            self.offsets[:-1], counts
        )


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of ``window_size`` consecutive values."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[offset : offset + num_windows]
    return mix64(window_hashes)


def trailing_hashes(words: Words, window_size: int) -> np.ndarray:
    """Hash the window of up to ``window_size`` words ending at each word, within its text."""
    padded = np.zeros(
        len(words.starts) + (window_size - 1) * len(words.counts), np.uint64
    )
    positions = np.arange(len(words.starts)) + (
        window_size - 1
    ) * lengths_to_parent_indices(words.counts)
    padded[positions + window_size - 1] = words.hashes()
    return rolling_hashes(padded, window_size)[positions]
