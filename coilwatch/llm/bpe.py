"""Byte-level byte-pair encoding (BPE) and decoding, using a rank file.

The pre-tokenized pieces of a batch are bucketed by length, and each bucket becomes a padded matrix
of token ids. At each step, every row merges its leftmost lowest-rank pair and the matrix shrinks
by one column. Pair ranks come from a hash table that is probed for all rows at once.

Encoding and decoding are both row-wise column expressions and need no shuffle.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from coilwatch.llm import batches
from coilwatch.llm.fragments import (
    CACHE_BYTES,
    SPLIT_PATTERN,
    encode_by_fragments,
    worker_memo,
)

_NO_MERGE = np.iinfo(np.int32).max
_BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256)
_MATRIX_CELLS = 1 << 17
_CHUNK_BYTES = 4 << 20
_DECODED_ROWS = 256


def encode(
    text: Column | str, vocabulary: "Vocabulary", memo_bytes: int = CACHE_BYTES
) -> Column:
    """Encode a whole text as token ids, without special tokens; null or empty text gives ``[]``.

    Each Python worker uses up to ``memo_bytes`` to cache the token ids of recent words.
    """
    encode_batch = partial(vocabulary.encode, memo_bytes=memo_bytes)
    return batches.map_text_chunks(
        encode_batch, "array<int>", text, chunk_bytes=_CHUNK_BYTES
    )


def decode(ids: Column | str, vocabulary: "Vocabulary") -> Column:
    """Decode token ids to bytes; null if the array is null or contains a null or unknown id."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists), _DECODED_ROWS)
        chunks = [
            vocabulary.decode(id_lists.slice(start, _DECODED_ROWS)) for start in starts
        ]
        return pa.concat_arrays(chunks)

    return F.arrow_udf(decode_batch, "binary")(ids)


@dataclass(frozen=True)
class PairTable:
    """An open-addressing hash table that maps a pair of adjacent token ids to their merged id."""

    keys: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "PairTable":
        """Build the table from every pair of tokens whose concatenation is also a token."""
        pairs = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, merged = np.array(pairs, np.int64).reshape(-1, 2).T
        size = 4 << len(pairs).bit_length()
        table = cls(np.full(size, -1, np.int64), np.full(size, _NO_MERGE, np.int32))
        slots = table._first_slots(keys)
        while len(keys):
            is_free = table.keys[slots] < 0
            table.keys[slots[is_free]] = keys[is_free]
            inserted = table.keys[slots] == keys
            table.merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % size
        return table

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged id, which is also its rank, or ``_NO_MERGE`` if it has none."""
        query_keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._first_slots(query_keys)
        slot_keys = self.keys[slots]
        pending = np.flatnonzero((slot_keys != query_keys) & (slot_keys >= 0))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self.keys)
            slot_keys = self.keys[slots[pending]]
            pending = pending[(slot_keys != query_keys[pending]) & (slot_keys >= 0)]
        return self.merged[slots].reshape(left.shape)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        shift = 65 - len(self.keys).bit_length()
        return (keys.astype(np.uint64) * batches.GOLDEN_GAMMA >> shift).astype(np.int64)


class Vocabulary:
    """A BPE vocabulary of ranked byte strings, loaded once and serialized with the tasks."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.ranks = dict(ranks)
        self.digest = sha256(repr(self.ranks).encode()).hexdigest()
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self.pairs = PairTable.of(ranks)

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array, memo_bytes: int = CACHE_BYTES) -> pa.ListArray:
        """Encode a batch of non-null texts as lists of token ids."""
        token_lengths = pc.binary_length(self.tokens).fill_null(0).to_numpy()
        cache = worker_memo(self.digest, memo_bytes)
        return encode_by_fragments(texts, self._encode_strings, token_lengths, cache)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        tokens = self.tokens.cast(pa.binary()).take(pc.if_else(in_range, ids, None))
        offsets = batches.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        decoded = pc.binary_join(batches.lists(tokens, offsets), b"")
        return pc.if_else(id_lists.is_valid(), decoded, None)

    def _encode_strings(self, strings: list[str]) -> np.ndarray:
        matches = chain.from_iterable(
            map(regex.compile(SPLIT_PATTERN).findall, strings)
        )
        pieces = pa.array(list(matches), pa.large_binary()).dictionary_encode()
        return (
            self._encode_pieces(pieces.dictionary)
            .take(pieces.indices)
            .flatten()
            .to_numpy()
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces, writing ids at their byte offsets, as no piece has more ids than bytes."""
        data, offsets = batches.text_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), _NO_MERGE, np.int32)
        # A piece that is in the vocabulary becomes one token, even if no merge sequence reaches it.
        ids[starts] = pc.index_in(pieces, self.tokens).fill_null(_NO_MERGE).to_numpy()
        buckets = np.where(
            ids[starts] == _NO_MERGE, np.searchsorted(_BUCKET_WIDTHS, lengths), -1
        )

        for bucket, width in enumerate(_BUCKET_WIDTHS):
            bucket_rows = np.flatnonzero(buckets == bucket)
            for rows in np.array_split(
                bucket_rows, 1 + len(bucket_rows) * width // _MATRIX_CELLS
            ):
                matrix = np.full((len(rows), width), _NO_MERGE, np.int32)
                mask = np.arange(width) < lengths[rows, None]
                matrix[mask] = self.byte_ids[
                    data[batches.concat_ranges(starts[rows], lengths[rows])]
                ]
                for finished, merged in _merge_rows(matrix, self.pairs):
                    mask = merged != _NO_MERGE
                    ids[
                        batches.concat_ranges(starts[rows[finished]], mask.sum(axis=1))
                    ] = merged[mask]
        for row in np.flatnonzero(buckets == len(_BUCKET_WIDTHS)):
            merged = _merge_long_piece(pieces[row].as_py(), self.ranks)
            ids[starts[row] : starts[row] + len(merged)] = merged

        is_token = ids != _NO_MERGE
        return batches.lists(
            ids[is_token], batches.lengths_to_offsets(is_token)[offsets]
        )


def _merge_rows(
    matrix: np.ndarray, pairs: PairTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge one pair per row at each step, yielding the indices and token ids of finished rows."""
    ids = np.pad(matrix, [(0, 0), (1, 1)], constant_values=_NO_MERGE)
    ranks = pairs.lookup(ids, np.roll(ids, -1, axis=1))
    row_indices = np.arange(len(ids))
    while len(ids):
        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(ids)), merge_pos]
        active = min_ranks != _NO_MERGE
        yield row_indices[~active], ids[~active]

        keep_mask = active[:, None] & (
            np.arange(ids.shape[1]) != merge_pos[:, None] + 1
        )
        row_indices = row_indices[active]
        merge_pos = merge_pos[active]
        min_ranks = min_ranks[active]
        shape = len(row_indices), ids.shape[1] - 1
        ids = ids[keep_mask].reshape(shape)
        ranks = ranks[keep_mask].reshape(shape)
        rows = np.arange(len(ids))
        ids[rows, merge_pos] = min_ranks
        ranks[rows, merge_pos - 1] = pairs.lookup(ids[rows, merge_pos - 1], min_ranks)
        ranks[rows, merge_pos] = pairs.lookup(min_ranks, ids[rows, merge_pos + 1])


def _merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply the same BPE merges using a heap, since ``_merge_rows`` is quadratic in row length."""
    start_to_end = {start: start + 1 for start in range(len(piece))}
    end_to_start = {end: start for start, end in start_to_end.items()}
    candidates = []

    def push_candidate(middle: int) -> None:
        if 0 < middle < len(piece):
            start = end_to_start[middle]
            end = start_to_end[middle]
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(candidates, (rank, start, middle, end))

    for middle in range(len(piece)):
        push_candidate(middle)
    while candidates:
        _, start, middle, end = heapq.heappop(candidates)
        if start_to_end.get(start) == middle and start_to_end.get(middle) == end:
            del start_to_end[middle], end_to_start[middle]
            start_to_end[start], end_to_start[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[piece[start:end]] for start, end in start_to_end.items()]
