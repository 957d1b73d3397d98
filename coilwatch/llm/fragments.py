"""Fragment deduplication and caching, so byte-level tokenizers encode repeated words only once."""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coilwatch.llm import batches

# Pre-tokenization pattern for byte-level vocabularies; each matched piece is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CACHE_BYTES = 40 << 20

# Lookup table of the UTF-8 lead bytes of all whitespace characters.
_MAY_BE_SPACE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)
# Lookup table of the one- and two-byte code points that are Latin, Greek or Cyrillic letters.
_IS_LETTER = np.array(
    [codepoint < 0x500 and chr(codepoint).isalpha() for codepoint in range(0x800)]
)
_FRAGMENTS_PER_STRING = 32


class FragmentCache:
    """An LRU cache of token ids by fragment, capped at ``size`` bytes. It never affects results."""

    def __init__(self, size: int = CACHE_BYTES) -> None:
        self._size = size
        self._entries = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def ids(
        self, fragments: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of distinct fragments, calling ``encode`` only on cache misses."""
        keys, ids = self._entries
        positions = pc.index_in(keys, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        if len(misses := fragments.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(keys) + np.arange(len(misses))
            keys = pa.concat_arrays([keys, misses])
            ids = pa.concat_arrays([ids, encode(misses)])

        # Entry size: the fragment's bytes, 4 bytes per token id and 12 bytes for its two offsets.
        entry_sizes = (
            pc.binary_length(keys).to_numpy() + 4 * ids.value_lengths().to_numpy() + 12
        )
        recency_order = np.append(cache_indices, np.flatnonzero(positions < 0))
        retained_indices = recency_order[
            entry_sizes[recency_order].cumsum() <= self._size
        ]
        self._entries = keys.take(retained_indices), ids.take(retained_indices)
        return ids.take(cache_indices)


@lru_cache(maxsize=1)
def worker_memo(vocabulary_digest: str, size: int) -> FragmentCache:
    """Return the cache shared by a Python worker's tasks while they use the same vocabulary."""
    return FragmentCache(size)


def encode_by_fragments(
    texts: pa.Array,
    encode: Callable[[list[str]], np.ndarray],
    token_lengths: np.ndarray,
    cache: FragmentCache,
) -> pa.ListArray:
    """Encode each text by fragment, producing the same token ids as ``encode`` on the whole text.

    Under ``SPLIT_PATTERN``, the end of a run of letters always ends a piece. Before a visible
    character, a space always starts a piece and a newline is a piece of its own. The fragments
    between these boundaries can therefore be encoded independently.

    ``encode`` returns the concatenated token ids of a list of strings, and ``token_lengths`` holds
    the byte length of each token, indexed by id.
    """
    data, offsets = batches.text_bytes(texts)
    is_split = np.append(_is_piece_start(data, offsets), True)
    is_split[offsets] = is_split[_find_punctuation_splits(data, offsets)] = True
    splits = np.flatnonzero(is_split)
    fragments = batches.byte_strings(data, splits).dictionary_encode()
    id_lists = cache.ids(
        fragments.dictionary,
        lambda misses: _encode_uncached(misses, encode, token_lengths),
    )
    encoded = id_lists.take(fragments.indices)
    return batches.lists(
        encoded.values, encoded.offsets.to_numpy()[np.searchsorted(splits, offsets)]
    )


def _is_piece_start(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_start = data == 0x20
    is_start[:-1] &= ~_MAY_BE_SPACE[data[1:]]
    is_start[offsets[offsets > 0] - 1] = False
    return is_start


def _find_punctuation_splits(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find splits at punctuation after a letter and around newlines before a visible character."""
    candidates = 1 + np.flatnonzero((data[1:] < ord("A")) & (data[1:] != 0x20))
    lead_byte = data[candidates - 2].astype(np.int32)
    last_byte = data[candidates - 1]
    codepoints = np.where(
        lead_byte >> 5 == 0b110, (lead_byte & 0x1F) << 6 | last_byte & 0x3F, 0
    )
    after_letters = candidates[
        _IS_LETTER[np.where(last_byte < 0x80, last_byte, codepoints)]
    ]
    newlines = candidates[data[candidates] == 0x0A]
    newlines = newlines[offsets[np.searchsorted(offsets, newlines + 1)] > newlines + 1]
    newlines = newlines[
        ~_MAY_BE_SPACE[data[newlines + 1]] & (data[newlines + 1] > 0x20)
    ]
    return np.concatenate([after_letters, newlines, newlines + 1])


def _encode_uncached(
    fragments: pa.Array,
    encode: Callable[[list[str]], np.ndarray],
    token_lengths: np.ndarray,
) -> pa.ListArray:
    """Encode fragments in concatenated groups, then split the ids per fragment by byte offset."""
    data, offsets = batches.text_bytes(fragments)
    joins_previous = np.append(_is_piece_start(data, offsets)[offsets[:-1]], False)
    joins_previous[::_FRAGMENTS_PER_STRING] = False
    strings = batches.byte_strings(data, offsets[~joins_previous]).cast(
        pa.large_string()
    )
    ids = encode(strings.to_pylist())
    return batches.lists(
        ids, np.searchsorted(batches.lengths_to_offsets(token_lengths[ids]), offsets)
    )
