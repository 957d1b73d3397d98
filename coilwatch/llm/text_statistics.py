"""Per-document text statistics and the quality metrics derived from them."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilwatch.llm import batches
from coilwatch.llm.batches import Words
from coilwatch.llm.frames import with_struct_fields

REPEAT_WINDOW = 5

# Byte values included in each count. Code points are counted by their leading UTF-8 byte.
_BYTE_CLASSES = {
    "word_chars": bytes({*range(0x80), *range(0xC0, 0x100)} - set(b" \t\n\v\f\r")),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".!?",
}
_OTHER_COUNTS = (
    "n_words",
    "n_distinct_words",
    "n_stutters",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)
_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in (*_OTHER_COUNTS, *_BYTE_CLASSES))

# Maps each metric to its (numerator, denominator) columns.
MEASURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the following counts over each row's full text. All are zero for null or blank text.

    - ``n_words``, ``n_distinct_words`` and ``n_stutters`` (words equal to the previous word).
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: those that duplicate an earlier line.
    - ``word_chars``: code points in words. ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_capitals`` and ``n_digits``: ASCII only. ``n_stops``: characters in ``.!?``.
    """
    return with_struct_fields(
        docs,
        batches.map_text_chunks(_compute_counts, _COUNTS_SCHEMA, "text"),
        _COUNTS_SCHEMA,
    )


def measure(name: str) -> Column:
    """Compute one of ``MEASURES`` from the ``with_statistics`` columns; zero for blank text."""
    numerator, denominator = MEASURES[name]
    return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))


def all_measures() -> Column:
    """Return all ``MEASURES`` as an array column."""
    return F.array(*map(measure, MEASURES))


def measure_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert ``all_measures`` arrays to a matrix with one row per document."""
    return arrays.flatten().to_numpy().reshape(-1, len(MEASURES))


def _compute_counts(texts: pa.Array) -> pa.StructArray:
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return batches.records(
        **_word_counts(texts), **_line_counts(raw_texts), **_byte_counts(raw_texts)
    )


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    hashes = words.hashes()
    doc_indices = batches.lengths_to_parent_indices(words.counts)
    equals_previous = (hashes[1:] == hashes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )

    window_doc_indices, window_starts = words.windows(REPEAT_WINDOW)
    window_hashes = batches.rolling_hashes(hashes, REPEAT_WINDOW)[window_starts]
    repeat_starts = window_starts[
        batches.duplicated_within_group(
            window_doc_indices, window_hashes, first_too=True
        )
    ]
    repeat_mask = np.zeros(len(hashes), bool)
    repeat_mask[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True

    def count_per_doc(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    return {
        "n_words": words.counts,
        "n_distinct_words": count_per_doc(
            doc_indices[~batches.duplicated_within_group(doc_indices, hashes)]
        ),
        "n_stutters": count_per_doc(doc_indices[1:][equals_previous]),
        "n_repeat_words": count_per_doc(doc_indices[repeat_mask]),
    }


def _line_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    lines_per_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "n_lines": np.array([len(lines) for lines in lines_per_doc], np.int64),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_doc], np.int64
        ),
    }


def _byte_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), None, 256) for text in texts]
    )
    return {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }
