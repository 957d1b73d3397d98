"""Shingle sets and their parity sketches for a batch of texts.

Each shingle flips one bit of its set's sketch. Shingles shared by two sets cancel out, so the
Hamming distance between two sketches is at most the size of the sets' symmetric difference.

The sketch used for the join is very wide and sparse. It is split into blocks, each represented by
the XOR of the hashes of its bits. Two sets that differ in at most ``d`` shingles differ in at most
``d`` blocks. This allows prefix filtering: under a common ordering, their first ``d + k`` blocks
overlap in at least ``k`` blocks. Blocks with the most shingles come first, since they are the
least likely to contain only boilerplate.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from coilwatch.llm import batches
from coilwatch.llm.batches import Words

_MIN_BAND = 4


class ShingleSets(NamedTuple):
    """Sets of 64-bit shingle hashes, each sorted ascending and delimited by ``offsets``."""

    shingles: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 128-bit hash of each set as two 64-bit halves."""
        halves = self.shingles, batches.mix64(self.shingles)
        return tuple(
            batches.segment_sums(half, self.offsets).view(np.int64) for half in halves
        )

    def difference(self, left_row: int, right_row: int) -> int:
        """Return the size of the symmetric difference between two sets."""
        a, b = (
            self.shingles[self.offsets[row] : self.offsets[row + 1]]
            for row in (left_row, right_row)
        )
        return (
            len(a)
            + len(b)
            - 2 * np.count_nonzero(b.take(b.searchsorted(a), mode="clip") == a)
        )

    def folded_sketches(self) -> np.ndarray:
        """Build dense parity sketches: one row of 64-bit words per set, about 8 bits per shingle."""
        width = 1 + len(self.shingles) // len(self.sizes) // 8
        word_indices = ((self.shingles >> 6) % width).astype(np.int64)
        sketches = np.zeros(len(self.sizes) * width, np.uint64)
        bits = np.uint64(1) << (self.shingles & 63)
        np.bitwise_xor.at(
            sketches,
            batches.lengths_to_parent_indices(self.sizes) * width + word_indices,
            bits,
        )
        return sketches.reshape(-1, width)


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity over word shingles. Texts are similar at or above ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.5 <= self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie from 0.5 to 1"
            )

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Shingle each text after ASCII lowercasing. A short text yields a single shingle."""
        chunk_sets = [
            self._sets_of_chunk(texts[chunk]) for chunk in batches.iter_chunks(texts)
        ]
        offsets = batches.lengths_to_offsets(
            np.concatenate([chunk.sizes for chunk in chunk_sets])
        )
        return ShingleSets(
            np.concatenate([chunk.shingles for chunk in chunk_sets]), offsets
        )

    def allowed_difference(
        self, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the maximum symmetric difference at which sets of these sizes are similar."""
        numerator, denominator = self._ratio()
        return (
            (left_sizes + right_sizes)
            * (denominator - numerator)
            // (denominator + numerator)
        )

    def common_blocks(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of prefix blocks a set shares with any similar set."""
        return self._spare_blocks(self._smallest_partner(sizes))

    def blocks(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the set index and hash of every prefix block.

        Set sizes are bucketed into power-of-two bands, and the band determines the number of
        blocks. A set near the lower bound of its band also emits blocks for the band below.
        """
        sizes = sets.sizes
        own_bands = _size_band(sizes)
        lower_bands = _size_band(self._smallest_partner(sizes))
        rows = np.concatenate(
            [np.flatnonzero(sizes), np.flatnonzero(lower_bands < own_bands)]
        )
        bands = np.concatenate(
            [own_bands[sizes > 0], lower_bands[lower_bands < own_bands]]
        )
        numerator, denominator = self._ratio()
        block_counts = self._listed_blocks((1 << bands) * denominator // numerator) + 8
        block_offsets = batches.lengths_to_offsets(block_counts)

        lengths = sizes[rows]
        shingles = sets.shingles[batches.concat_ranges(sets.offsets[rows], lengths)]
        block_indices = (shingles >> 32).astype(np.int64) * np.repeat(
            block_counts, lengths
        ) >> 32
        block_indices += np.repeat(block_offsets[:-1], lengths)
        block_hashes = batches.mix64(
            batches.concat_ranges(bands << 40, block_counts).astype(np.uint64)
        )
        np.bitwise_xor.at(block_hashes, block_indices, shingles)

        # Identical blocks have the same occupancy and position, so all sets order them consistently.
        occupancy = np.bincount(block_indices, minlength=len(block_hashes))
        order = np.argsort(
            (batches.lengths_to_parent_indices(block_counts) << 32) - occupancy,
            kind="stable",
        )
        prefix_lengths = self._listed_blocks(lengths)
        prefix_indices = order[
            batches.concat_ranges(block_offsets[:-1], prefix_lengths)
        ]
        return np.repeat(rows, prefix_lengths), block_hashes[prefix_indices].view(
            np.int64
        )

    def links(self, texts: pa.Array, sides: np.ndarray, spanning: bool) -> list[tuple]:
        """Return similar pairs of texts as two row indices and their Jaccard similarity.

        Compares pairs across the two ``sides``, or all pairs if there is only one side. Candidates
        that pass the sketch distance filter are verified against their shingles. With ``spanning``,
        pairs already in the same connected component are skipped.
        """
        sets = self.sets(texts)
        sizes = sets.sizes
        sketches = sets.folded_sketches()
        left_rows = np.flatnonzero(sides == sides[0])
        right_rows = np.flatnonzero(sides != sides[0])
        if 0 < len(right_rows) < len(left_rows):
            left_rows, right_rows = right_rows, left_rows
        components, edges = np.arange(len(sizes)), []
        for position, row in enumerate(left_rows.tolist()):
            candidates = right_rows if len(right_rows) else left_rows[:position]
            candidates = candidates[components[candidates] != components[row]]
            max_diffs = self.allowed_difference(sizes[row], sizes[candidates])
            is_close = (
                np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(axis=1)
                <= max_diffs
            )
            candidates = candidates[is_close]
            max_diffs = max_diffs[is_close]
            while len(candidates):
                candidate = int(candidates[0])
                max_diff = max_diffs[0]
                candidates = candidates[1:]
                max_diffs = max_diffs[1:]
                if (difference := sets.difference(row, candidate)) <= max_diff:
                    total_size = sizes[row] + sizes[candidate]
                    edges.append(
                        (
                            row,
                            candidate,
                            (total_size - difference) / (total_size + difference),
                        )
                    )
                    if spanning:
                        components[components == components[candidate]] = components[
                            row
                        ]
                        is_disconnected = components[candidates] != components[row]
                        candidates = candidates[is_disconnected]
                        max_diffs = max_diffs[is_disconnected]
        return edges

    def _sets_of_chunk(self, texts: pa.Array) -> ShingleSets:
        data, byte_offsets = batches.text_bytes(texts)
        lowercased = data | (data - ord("A") < 26).view(np.uint8) << 5
        words = Words.of(batches.byte_strings(lowercased, byte_offsets))
        shingle_counts = np.maximum(
            words.counts - self.shingle_words + 1, words.counts > 0
        )
        last_word_indices = batches.concat_ranges(
            words.offsets[1:] - shingle_counts, shingle_counts
        )
        shingles = batches.trailing_hashes(words, self.shingle_words)[last_word_indices]

        offsets = batches.lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        return ShingleSets(
            shingles[is_new[:-1]], batches.lengths_to_offsets(is_new)[offsets]
        )

    def _ratio(self) -> tuple[int, int]:
        return Fraction(f"{self.threshold:.6f}").as_integer_ratio()

    def _smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        numerator, denominator = self._ratio()
        return -(-sizes * numerator // denominator)

    def _listed_blocks(self, sizes: np.ndarray) -> np.ndarray:
        numerator, denominator = self._ratio()
        return sizes * (denominator - numerator) // numerator + self._spare_blocks(
            sizes
        )

    @staticmethod
    def _spare_blocks(sizes: np.ndarray) -> np.ndarray:
        """Return the overlap ``k``. A larger ``k`` excludes more texts that only share a passage."""
        return 1 + np.minimum(sizes // 16, 3) + sizes // 50


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the exponent of the first power of two above each size, at least ``_MIN_BAND``."""
    return np.maximum(np.frexp(sizes)[1], _MIN_BAND).astype(np.int64)
