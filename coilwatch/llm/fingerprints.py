"""Additive document fingerprints: a homomorphic hash of the multiset of paragraphs.

Every non-empty line is a paragraph and is hashed to a wide vector of 16-bit lanes. A fingerprint
is the sum of these vectors modulo 2**16 (Bellare and Micciancio, 1997). It therefore ignores
paragraph order, counts duplicates, and can be updated incrementally when a paragraph is inserted
or deleted, without reading the rest of the document.

The leading lanes come from SHAKE-128 and determine equality; they resist accidental collisions,
but not adversarial ones. The remaining lanes are a count sketch of the paragraph's word n-grams,
which ``estimate_jaccard`` uses to measure similarity even when no whole paragraph matches.

All operations are row-wise and need no shuffle.
"""

from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilwatch.llm import batches
from coilwatch.llm.batches import Words

IDENTITY_LANES = 64
SKETCH_LANES = 192

_LANES = IDENTITY_LANES + SKETCH_LANES
_SKETCH_WORDS = 4


def compare_fingerprints(docs_df: DataFrame, *other_cols: str) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and compare it with the text columns in ``other_cols``.

    Each column adds ``NAME_fingerprint`` and its ``estimate_jaccard`` score as ``near_NAME``. Null
    text is treated as empty, equal texts get equal fingerprints, and ``doc_id`` is not used.
    """
    fingerprints = {f"{name}_fingerprint": fingerprint(name) for name in other_cols}
    scores = {
        f"near_{name}": estimate_jaccard("fingerprint", f"{name}_fingerprint")
        for name in other_cols
    }
    return docs_df.withColumns(
        {"fingerprint": fingerprint("text")} | fingerprints
    ).withColumns(scores)


def fingerprint(text: Column | str) -> Column:
    """Compute a text's 512-byte fingerprint; all zeros if it is null or has no paragraphs."""
    return batches.map_text_chunks(
        lambda texts: _pack_lanes(_sum_paragraph_hashes(texts)), "binary", text
    )


def insert_paragraphs(base_fingerprint: Column | str, text: Column | str) -> Column:
    """Add the paragraphs of ``text`` to ``base_fingerprint``, treating null as empty."""
    return batches.map_text_chunks(
        lambda texts, base: _pack_lanes(
            _unpack_lanes(base) + _sum_paragraph_hashes(texts)
        ),
        "binary",
        text,
        base_fingerprint,
    )


def delete_paragraphs(base_fingerprint: Column | str, text: Column | str) -> Column:
    """Undo ``insert_paragraphs``. This cannot verify that the paragraphs were present."""
    return batches.map_text_chunks(
        lambda texts, base: _pack_lanes(
            _unpack_lanes(base) - _sum_paragraph_hashes(texts)
        ),
        "binary",
        text,
        base_fingerprint,
    )


def estimate_jaccard(first: Column | str, second: Column | str) -> Column:
    """Estimate the word n-gram Jaccard similarity (0 to 1) of two texts from their fingerprints.

    Equal fingerprints score exactly 1, and null is treated as the fingerprint of empty text. The
    standard error is at most about 0.05, provided no n-gram occurs over 30,000 times in one text.
    """
    return F.arrow_udf(_tanimoto, "double")(first, second)


def _sum_paragraph_hashes(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts.cast(pa.large_binary()), b"\n")
    is_nonempty = pc.greater(pc.binary_length(lines.flatten()), 0)
    paragraphs = lines.flatten().filter(is_nonempty)
    text_indices = lines.value_parent_indices().filter(is_nonempty).to_numpy()

    digests = (
        shake_128(para).digest(2 * IDENTITY_LANES) for para in paragraphs.to_pylist()
    )
    vectors = np.frombuffer(b"".join(digests), "<u2").reshape(-1, IDENTITY_LANES)
    identity = batches.segment_sums(
        vectors, np.searchsorted(text_indices, np.arange(len(texts) + 1))
    )

    words = Words.of(paragraphs)
    ngram_hashes = (batches.trailing_hashes(words, _SKETCH_WORDS) >> 1).astype(np.int64)
    bins = (
        np.repeat(text_indices, words.counts) * SKETCH_LANES
        + (ngram_hashes >> 1) % SKETCH_LANES
    )
    sketch = np.bincount(bins, 1 - 2 * (ngram_hashes & 1), len(texts) * SKETCH_LANES)
    return np.hstack(
        [identity, sketch.astype(np.int64).astype("<u2").reshape(-1, SKETCH_LANES)]
    )


def _tanimoto(first: pa.Array, second: pa.Array) -> pa.Array:
    lanes_a = _unpack_lanes(first)
    lanes_b = _unpack_lanes(second)
    a, b = (
        lanes[:, IDENTITY_LANES:].astype(np.int16).astype(float)
        for lanes in (lanes_a, lanes_b)
    )
    intersection = (a * b).sum(axis=1)
    union = (a * a + b * b).sum(axis=1) - intersection
    similarity = np.clip(intersection / np.maximum(union, 1), 0, 1)
    return pa.array(np.where((lanes_a == lanes_b).all(axis=1), 1.0, similarity))


def _unpack_lanes(fingerprints: pa.Array) -> np.ndarray:
    data, _ = batches.text_bytes(fingerprints.fill_null(bytes(2 * _LANES)))
    return data.view("<u2").reshape(len(fingerprints), _LANES)


def _pack_lanes(lanes: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in lanes], pa.binary())
