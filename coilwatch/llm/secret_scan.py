"""Detect and redact credentials using known patterns and randomness tests.

Every long run of key characters is a candidate, as is each long part of it between separators,
since keys also appear in paths and names. Each candidate's encoding is inferred, and randomness
tests give it a regularity score, which is quantised to an integer grade.

Short strings can pass these tests by chance, and a corpus contains many long words, so a fixed
threshold is unreliable. Instead, each candidate gets decoys: strings of its length band and
alphabet sampled from the ordinary words of the same text. For each encoding and length band, the
threshold is the highest grade at which the passing decoys, scaled to the number of candidates, stay
within the allowed fraction of passing candidates. This controls the false discovery rate, or FDR
(Benjamini and Hochberg, 1995; Elias and Gygi, 2007).
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coilwatch.llm import batches, randomness
from coilwatch.llm.frames import stash_columns, restore_columns, with_struct_fields

# Known secret formats: (pattern, capture group to check, minimum length of that group).
BASE_RULES = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+))",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = (*BASE_RULES, "random")

# Minimum candidate length per band. Below the first, the tests barely distinguish keys from words.
LENGTH_BANDS = (16, 20, 24, 32, 48, 64, 128)

_CANDIDATE_PATTERN = rf"([A-Za-z0-9+/_-]{{{LENGTH_BANDS[0]},}})={{0,2}}"
_PART_PATTERN = re.compile(rf"([A-Za-z0-9]{{{LENGTH_BANDS[0]},}})={{0,2}}")
_PREFILTER_PATTERN = "|".join(
    [_CANDIDATE_PATTERN, *(pattern for pattern, _, _ in BASE_RULES.values())]
)
_NUM_DECOYS = 32
_GRADES_PER_UNIT = 8
# Fewer than one in a thousand random strings exceed this grade.
_MAX_GRADE = 18 * _GRADES_PER_UNIT

_TRIALS_TYPE = "array<struct<token string, encoding string, band long, grade long, decoys array<long>>>"
_FINDINGS_SCHEMA = "secrets array<struct<kind string, start long, end long>>"

GradeThresholds = Mapping[tuple[str, int], int]


class Span(NamedTuple):
    """A detected secret, with offsets in code points and an exclusive end."""

    kind: str
    start: int
    end: int


def scan_secrets(docs: DataFrame, max_fdr: float = 0.01) -> DataFrame:
    """Add ``secrets``, the spans detected in each text, sorted by start and then ``KINDS`` order.

    A base rule's span is its full match; spans of different kinds may overlap. A ``random`` span is
    a candidate within its band's threshold that is not fully covered by other spans. ``max_fdr`` is
    the approximate fraction of distinct tokens within a threshold that may be ordinary words.

    Null or empty text has no spans. Duplicate rows get the same spans and do not affect thresholds.
    """
    thresholds = calibrate_thresholds(docs, max_fdr)

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_per_text = [
            find_spans(text, thresholds) for text in _prefilter_texts(texts)
        ]
        return batches.records(secrets=_spans_to_arrow(spans_per_text))

    return with_struct_fields(
        docs,
        batches.map_text_chunks(scan_batch, _FINDINGS_SCHEMA, "text"),
        _FINDINGS_SCHEMA,
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", max_fdr: float = 0.01
) -> DataFrame:
    """Detect secrets as in ``scan_secrets`` and replace their spans in ``text`` with ``mask``.

    Overlapping spans share one mask. Texts without findings, including nulls, are unchanged.
    """
    thresholds = calibrate_thresholds(docs, max_fdr)
    schema = f"{_FINDINGS_SCHEMA}, masked string"

    def redact_batch(texts: pa.Array) -> pa.Array:
        candidate_texts = _prefilter_texts(texts)
        spans_per_text = [find_spans(text, thresholds) for text in candidate_texts]
        masked = [
            _mask_spans(*pair, mask) if pair[1] else None
            for pair in zip(candidate_texts, spans_per_text)
        ]
        return batches.records(
            secrets=_spans_to_arrow(spans_per_text),
            masked=pa.array(masked, pa.string()),
        )

    scanned_df = with_struct_fields(
        stash_columns(docs, "text"),
        batches.map_text_chunks(redact_batch, schema, "text"),
        schema,
    )
    return restore_columns(
        scanned_df.withColumn("text", F.coalesce("masked", "text")),
        docs,
        "text",
        "secrets",
    )


def calibrate_thresholds(docs: DataFrame, max_fdr: float) -> GradeThresholds:
    """Return the highest regularity grade classified as random, per encoding and length band.

    Candidates are deduplicated across the corpus. Only one row per encoding and band is collected
    to the driver. Bands where no threshold satisfies ``max_fdr`` are omitted.
    """
    trials_df = (
        docs.select(
            F.inline(batches.map_text_chunks(_build_trials, _TRIALS_TYPE, "text"))
        )
        .groupBy(F.xxhash64("token"), "encoding", "band", "grade")
        .agg(F.min("decoys").alias("decoys"))
    )
    exploded_grades = F.posexplode(F.concat(F.array("grade"), "decoys")).alias(
        "place", "grade"
    )
    counts_df = (
        trials_df.select("encoding", "band", exploded_grades)
        .where(F.col("grade") <= _MAX_GRADE)
        .groupBy("encoding", "band", "grade")
        .agg(
            F.expr("count_if(place = 0) as real"),
            F.expr("count_if(place > 0) as decoys"),
        )
    )
    cumulative_window = Window.partitionBy("encoding", "band").orderBy("grade")
    expected_false_positives = F.sum("decoys").over(cumulative_window) / _NUM_DECOYS
    thresholds_df = (
        counts_df.withColumn(
            "holds",
            expected_false_positives <= max_fdr * F.sum("real").over(cumulative_window),
        )
        .where("holds")
        .groupBy("encoding", "band")
        .agg(F.max("grade"))
    )
    return {
        (encoding, band): grade for encoding, band, grade in thresholds_df.collect()
    }


def find_spans(text: str, thresholds: GradeThresholds) -> list[Span]:
    """Return all secret spans in ``text``, sorted by start and then ``KINDS`` order."""
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, group, min_length) in BASE_RULES.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    for match, encoding, band, grade in _iter_candidates(text):
        start, end = match.span(1)
        if grade <= thresholds.get((encoding, band), -1) and 0 in covered[start:end]:
            covered[start:end] = b"\1" * (end - start)
            spans.append(Span("random", *match.span()))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _prefilter_texts(texts: pa.Array) -> list[str]:
    """Replace texts with empty strings where a fast regex search rules out any secret."""
    return pc.if_else(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, ""
    ).to_pylist()


def _iter_token_matches(text: str) -> Iterator[re.Match]:
    """Yield each long run of key characters, followed by its long parts if it has separators."""
    for match in re.finditer(_CANDIDATE_PATTERN, text):
        yield match
        if not match[1].isalnum():
            yield from _PART_PATTERN.finditer(text, *match.span())


def _iter_candidates(text: str) -> Iterator[tuple[re.Match, str, int, int]]:
    """Yield each candidate match with its encoding, length band and grade."""
    for match in _iter_token_matches(text):
        # Lowercase title-case words so a sentence-initial capital does not widen the alphabet.
        token = (
            match[1].lower() if match[1].istitle() and match[1].isalpha() else match[1]
        )
        if not token.isdigit() and (encoding := randomness.infer_encoding(token)):
            [grade] = _compute_grades(
                randomness.symbol_values(token, encoding)[None], encoding
            )
            yield match, encoding, LENGTH_BANDS[
                bisect_right(LENGTH_BANDS, len(token)) - 1
            ], grade


def _compute_grades(values: np.ndarray, encoding: str) -> list[int]:
    regularity = randomness.regularity(values, len(randomness.ENCODINGS[encoding]))
    return (
        np.minimum(regularity * _GRADES_PER_UNIT, _MAX_GRADE + 1).astype(int).tolist()
    )


def _build_trials(texts: pa.Array) -> pa.Array:
    numeric_fields = {
        "band": pa.int64(),
        "grade": pa.int64(),
        "decoys": pa.list_(pa.int64()),
    }
    trial_type = pa.struct(
        {"token": pa.string(), "encoding": pa.string(), **numeric_fields}
    )
    return pa.array(
        [list(_iter_trials(text)) for text in _prefilter_texts(texts)],
        pa.list_(trial_type),
    )


def _iter_trials(text: str) -> Iterator[tuple]:
    decoy_cache = {}
    for match, encoding, band, grade in _iter_candidates(text):
        if (encoding, band) not in decoy_cache:
            decoy_cache[encoding, band] = _decoy_grades(text, encoding, band)
        yield match[1], encoding, band, grade, decoy_cache[encoding, band]


def _decoy_grades(text: str, encoding: str, length: int) -> list[int]:
    """Grade evenly spaced windows of non-candidate letters; return ``[]`` if there are too few."""
    prose = re.sub(f"{_CANDIDATE_PATTERN}|[0-9]", "", text)
    alphabet = randomness.ENCODINGS[encoding]
    prose = (
        prose.upper()
        if alphabet.isupper()
        else prose.lower() if alphabet.islower() else prose
    )
    values = randomness.symbol_values(prose, encoding)
    if len(values) < length:
        return []
    starts = np.linspace(0, len(values) - length, _NUM_DECOYS).astype(int)
    return _compute_grades(values[starts[:, None] + np.arange(length)], encoding)


def _spans_to_arrow(spans_per_text: list[list[Span]]) -> pa.Array:
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    return pa.array(spans_per_text, pa.list_(span_type))


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
