"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent lower-case character n-grams of length one to three, including
word boundaries. A document is assigned the language with the smallest out-of-place distance
between the language's profile and its own.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coilwatch.llm import batches
from coilwatch.llm.frames import sanitize_text, with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 500
# Long texts can score about this high just by using the same script as a profile.
CHANCE_SCORE = 0.3

_PREDICTION_SCHEMA = "lang_pred string, score double"
_TOP_SCORES_SCHEMA = "nearest long, score double, runner_up double"
# Three 21-bit code points fit into one integer, so n-gram codes never collide.
_NGRAM_ORDER = 3
_CODE_POINT_BITS = 21
_WORD_BOUNDARY = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """Known n-grams in ascending code order, with their rank in each language (-1 if absent)."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language and its similarity score for each text."""
        lang_indices = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            distances, lengths = self._distances(texts)
            has_ngrams = lengths > 0
            lang_indices[has_ngrams] = distances[has_ngrams].argmin(axis=1)
            score[has_ngrams] = 1 - distances[has_ngrams].min(axis=1) / (
                self.size * lengths[has_ngrams]
            )
        labels = pa.array([*self.languages, UNDETERMINED])
        return batches.records(lang_pred=labels.take(lang_indices), score=score)

    def contest(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's nearest language index, its score and the second-best score (or 0)."""
        distances, lengths = self._distances(texts)
        has_ngrams = lengths > 0
        scores = np.zeros((len(texts), len(self.languages) + 1))
        scores[has_ngrams, :-1] = 1 - distances[has_ngrams] / (
            self.size * lengths[has_ngrams, None]
        )
        runner_up, score = np.sort(scores)[:, -2:].T
        return batches.records(
            nearest=scores.argmax(axis=1), score=score, runner_up=runner_up
        )

    def _distances(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text-by-language distance matrix and the length of each text's profile."""
        ngrams, lengths = _top_ngrams(texts, self.size)
        ngram_indices = np.minimum(
            np.searchsorted(self.grams, ngrams), len(self.grams) - 1
        )
        language_ranks = self.ranks[ngram_indices]
        in_profile = (self.grams[ngram_indices] == ngrams)[:, None] & (
            language_ranks >= 0
        )
        rank_diffs = np.abs(
            language_ranks - batches.concat_ranges(0, lengths).astype(np.int32)[:, None]
        )
        offsets = batches.lengths_to_offsets(lengths)
        return (
            batches.segment_sums(np.where(in_profile, rank_diffs, self.size), offsets),
            lengths,
        )


def learn_profiles(docs: DataFrame, size: int = 400) -> LanguageProfiles:
    """Rank the ``size`` most frequent n-grams of each ``lang``, counted over all its texts.

    Rows with a null language are ignored, duplicate rows are counted each time, and ties are broken
    by code point. Counts are pre-aggregated in each task, so a dominant language does not skew the
    shuffle. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    counts = (
        docs.where(F.col("lang").isNotNull())
        .select(F.col("lang").cast("string"), sanitize_text().alias("text"))
        .mapInArrow(_count_by_language, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranked = counts.select("lang", "gram", rank.alias("place")).where(
        F.col("place") <= size
    )
    top_ngrams = ranked.limit(MAX_LANGUAGES * size + 1).toArrow()

    languages, lang_indices = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} different values")
    ngrams, ngram_indices = np.unique(
        top_ngrams["gram"].to_numpy(), return_inverse=True
    )
    ranks = np.full((len(ngrams), len(languages)), -1, np.int32)
    ranks[ngram_indices, lang_indices] = top_ngrams["place"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def learn_score_thresholds(
    docs: DataFrame, profiles: LanguageProfiles
) -> dict[str, float]:
    """Learn the minimum score for accepting a text as each language, from all labelled rows.

    A row's second-best score is what it would get if its language had no profile. The threshold is
    the midpoint of the mean best and second-best scores of the rows nearest to the language. To
    avoid rejecting atypical texts, it is capped at the midpoint of ``CHANCE_SCORE`` and the lowest
    of those rows' scores that is at least ``CHANCE_SCORE``. Rows with a null language or no known
    n-gram are ignored, and duplicate rows are counted each time.
    """
    if not profiles.languages:
        return {}
    labelled = docs.where(F.col("lang").isNotNull()).select("text")
    scored = with_struct_fields(
        labelled,
        batches.map_text_chunks(profiles.contest, _TOP_SCORES_SCHEMA, "text"),
        _TOP_SCORES_SCHEMA,
    )
    score = F.col("score")
    midpoint = F.avg(score + F.col("runner_up")) / 2
    upper_bound = (CHANCE_SCORE + F.min(F.when(score >= CHANCE_SCORE, score))) / 2
    thresholds = dict(
        scored.where(score > 0)
        .groupBy("nearest")
        .agg(F.least(midpoint, upper_bound))
        .collect()
    )
    return {
        language: thresholds.get(i, CHANCE_SCORE)
        for i, language in enumerate(profiles.languages)
    }


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score``, based only on each row's text.

    The score is 1 minus the distance divided by the maximum possible distance. Ties are broken by
    language name. Texts without letters get ``und`` and a score of 0, as do all texts if no
    language was learned.
    """
    return with_struct_fields(
        docs,
        batches.map_text_chunks(profiles.judge, _PREDICTION_SCHEMA, "text"),
        _PREDICTION_SCHEMA,
    )


def _count_by_language(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts:
        languages = batch["lang"].dictionary_encode()
        partial_counts = []
        for chunk in batches.iter_chunks(batch["text"]):
            text_indices, ngrams, counts = _count_ngrams(batch["text"][chunk])
            partial_counts.append(
                _sum_ngram_counts(
                    languages.indices[chunk].take(text_indices), ngrams, counts
                )
            )
        lang_indices, ngrams, counts = _sum_ngram_counts(
            *pa.concat_tables(partial_counts).columns
        ).columns
        columns = {
            "lang": languages.dictionary.take(lang_indices),
            "gram": ngrams,
            "n": counts,
        }
        yield from pa.table(columns).to_batches()


def _sum_ngram_counts(
    languages: pa.Array, ngrams: pa.Array, counts: pa.Array
) -> pa.Table:
    table = pa.table({"lang": languages, "gram": ngrams, "n": counts})
    return table.group_by(["lang", "gram"], use_threads=False).aggregate([("n", "sum")])


def _top_ngrams(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated n-gram profiles of ``texts`` and the length of each profile."""
    text_indices, ngrams, counts = _count_ngrams(texts)
    order = np.argsort((text_indices << 32) - counts, kind="stable")
    distinct_counts = np.bincount(text_indices, minlength=len(texts))
    lengths = np.minimum(distinct_counts, size)
    return (
        ngrams[
            order[
                batches.concat_ranges(
                    batches.lengths_to_offsets(distinct_counts)[:-1], lengths
                )
            ]
        ],
        lengths,
    )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, code and count of each distinct n-gram, with codes ascending per text.

    Sorting the longest n-grams also groups the shorter n-grams that are their prefixes.
    """
    letters, offsets = _normalize_letters(texts)
    codes = letters[:-2].astype(np.int64) << 2 * _CODE_POINT_BITS
    codes |= letters[1:-1].astype(np.int64) << _CODE_POINT_BITS
    codes |= letters[2:]
    for start, end in pairwise(offsets.tolist()):
        codes[start:end].sort()

    results = []
    run_starts = np.flatnonzero(np.diff(codes, prepend=-1))
    ngrams = codes[run_starts]
    for length in range(_NGRAM_ORDER, 0, -1):
        counts = np.diff(run_starts, append=len(codes))
        is_within_text = (ngrams >> _CODE_POINT_BITS * (length - 1) > 0) & (
            ngrams & (1 << _CODE_POINT_BITS) - 1 > 0
        )
        is_valid = is_within_text & (ngrams != _WORD_BOUNDARY)
        text_indices = batches.lengths_to_parent_indices(
            np.diff(np.searchsorted(run_starts, offsets))
        )
        results.append((text_indices[is_valid], ngrams[is_valid], counts[is_valid]))
        is_new_prefix = np.diff(ngrams >> _CODE_POINT_BITS, prepend=-1) != 0
        run_starts = run_starts[is_new_prefix]
        ngrams = ngrams[is_new_prefix] >> _CODE_POINT_BITS
    return tuple(np.concatenate(parts) for parts in zip(*reversed(results)))


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case each text, collapse non-letter runs into one word boundary and append two zeros."""
    strings = [f" {text}   " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<i4")
    char_map = np.bincount(code_points).astype(np.int32)
    for code_point in np.flatnonzero(char_map).tolist():
        char_map[code_point] = (
            ord(chr(code_point).lower()[0])
            if chr(code_point).isalpha()
            else _WORD_BOUNDARY
        )
    letters = char_map.take(code_points)
    end_offsets = np.cumsum([len(string) for string in strings])
    letters[end_offsets - 1] = letters[end_offsets - 2] = 0
    is_boundary = letters == _WORD_BOUNDARY
    letters = letters[~np.append(is_boundary[:-1] & is_boundary[1:], False)]
    return letters, np.append(0, np.flatnonzero(letters == 0)[1::2] + 1)
