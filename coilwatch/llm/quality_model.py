"""A quality classifier: a factorisation machine (Rendle, 2010) over words, structure and metadata.

Each feature has a weight and a latent vector, and two features interact through the dot product of
their vectors. The sum over all pairs is half the difference between the square of a sum and a sum
of squares, so scoring a document takes time linear in its number of features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilwatch.llm import batches
from coilwatch.llm.batches import Words
from coilwatch.llm.frames import (
    sample_labelled_documents,
    stash_columns,
    restore_columns,
    with_struct_fields,
)
from coilwatch.llm.text_statistics import (
    MEASURES,
    all_measures,
    measure_matrix,
    with_statistics,
)

_BUCKET_BITS = 17
_HASHED_FEATURES_SCHEMA = "buckets array<int>, amounts array<float>"
_SCORE_SCHEMA = "score double"
_BATCH_ROWS = 64
_MIN_STEPS = 300
_STEP_SIZE = 0.1
_FACTOR_STEP_SIZE = 0.02
_PENALTY = 1e-3


class SparseRows(NamedTuple):
    """A sparse feature matrix in CSR layout, with one row per document delimited by ``offsets``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        lengths = np.diff(self.offsets)[row_indices]
        positions = batches.concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.features[positions],
            self.values[positions],
            batches.lengths_to_offsets(lengths),
        )


@dataclass
class FactorisationMachine:
    """Models log odds as a bias plus per-feature weights and low-rank pairwise interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        num_features: int,
        rank: int,
        epochs: int,
    ) -> "FactorisationMachine":
        """Minimise the logistic loss with AdaGrad. Training is deterministic for the same input."""
        rng = np.random.default_rng(0)
        factors = rng.normal(0, 0.05, (num_features, rank)).astype(np.float32)
        factors[np.bincount(rows.features, minlength=num_features) == 0] = 0
        prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        model = cls(
            float(np.log(prior_odds)), np.zeros(num_features, np.float32), factors
        )
        squared_grad_sums = np.full((num_features, 2), 0.1, np.float32)
        steps_per_epoch = 1 + len(labels) // _BATCH_ROWS
        for _ in range(max(epochs, _MIN_STEPS // steps_per_epoch)):
            for batch in np.array_split(rng.permutation(len(labels)), steps_per_epoch):
                model._descend(rows.take(batch), labels[batch], squared_grad_sums)
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each document."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        factor_terms = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        factor_sums = batches.segment_sums(factor_terms, rows.offsets)
        unary_terms = (
            self.weights[rows.features] * rows.values - _squared_norms(factor_terms) / 2
        )
        log_odds = (
            self.bias
            + batches.segment_sums(unary_terms, rows.offsets)
            + _squared_norms(factor_sums) / 2
        )
        return (1 + np.tanh(log_odds.astype(float) / 2)) / 2, factor_terms, factor_sums

    def _descend(
        self, rows: SparseRows, labels: np.ndarray, squared_grad_sums: np.ndarray
    ) -> None:
        probabilities, factor_terms, factor_sums = self._forward(rows)
        errors = probabilities - labels
        row_indices = batches.lengths_to_parent_indices(np.diff(rows.offsets))
        entry_grads = errors[row_indices] * rows.values
        active_features, inverse = np.unique(rows.features, return_inverse=True)
        leave_one_out_sums = (factor_sums[row_indices] - factor_terms).T
        weight_grads = (
            np.bincount(inverse, entry_grads) + _PENALTY * self.weights[active_features]
        )
        factor_grads = np.stack(
            [np.bincount(inverse, entry_grads * sums) for sums in leave_one_out_sums],
            axis=1,
        )
        factor_grads = factor_grads + _PENALTY * self.factors[active_features]

        squared_grad_sums[active_features] += np.stack(
            [weight_grads**2, (factor_grads**2).mean(axis=1)], axis=1
        )
        grad_norms = np.sqrt(squared_grad_sums[active_features])
        self.weights[active_features] -= _STEP_SIZE * weight_grads / grad_norms[:, 0]
        self.factors[active_features] -= (
            _FACTOR_STEP_SIZE * factor_grads / grad_norms[:, 1:]
        )
        self.bias -= float(_STEP_SIZE * errors.sum() / _BATCH_ROWS)


class QualityModel(NamedTuple):
    """A fitted factorisation machine with its measure scaling and expected metadata columns."""

    machine: FactorisationMachine
    scaling: tuple[np.ndarray, np.ndarray]
    metadata: Sequence[Column | str]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    sample_size: int = 10_000,
    rank: int = 8,
    epochs: int = 3,
) -> QualityModel:
    """Fit the model to the ``quality`` column of ``labels``, ignoring null labels.

    Collects the hashed features of at most ``sample_size`` labelled documents to the driver.
    ``metadata`` lists categorical columns of ``docs``, with null treated as a separate category.
    If there are no labels, the model scores every document 0.5.
    """
    tagged_docs = docs.select("doc_id", "text", _hash_metadata(metadata))
    sample_df = with_statistics(
        sample_labelled_documents(tagged_docs, labels, sample_size)
    )
    hashed_col = batches.map_text_chunks(
        _hashed_features, _HASHED_FEATURES_SCHEMA, "text", "tags"
    ).alias("hashed")
    table = sample_df.select(
        "doc_id", "quality", hashed_col, all_measures().alias("measures")
    ).toArrow()
    table = table.sort_by("doc_id")

    measures = _compress_tails(table["measures"].combine_chunks())
    scaling_data = measures if len(measures) else np.zeros((1, len(MEASURES)))
    scaling = scaling_data.mean(axis=0), np.maximum(scaling_data.std(axis=0), 0.05)
    rows = _build_features(table["hashed"].combine_chunks(), measures, scaling)
    num_features = (1 << _BUCKET_BITS) + len(MEASURES)
    classifier = FactorisationMachine.fit(
        rows, table["quality"].to_numpy(), num_features, rank, epochs
    )
    return QualityModel(classifier, scaling, metadata)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of high quality, and ``predicted``, 1 if ``score >= 0.5``.

    The score depends only on the row's text and the model's metadata columns. Null or empty text
    is scored normally, as a text with no words.
    """
    classifier, scaling, metadata = model

    def score_batch(texts: pa.Array, tags: pa.Array, measures: pa.Array) -> pa.Array:
        rows = _build_features(
            _hashed_features(texts, tags), _compress_tails(measures), scaling
        )
        return batches.records(score=classifier.probabilities(rows))

    df = with_statistics(stash_columns(docs, "text", _hash_metadata(metadata)))
    score_col = batches.map_text_chunks(
        score_batch, _SCORE_SCHEMA, "text", "tags", all_measures()
    )
    df = with_struct_fields(df, score_col, _SCORE_SCHEMA)
    df = df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    return restore_columns(df, docs, "score", "predicted")


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    tags = (F.xxhash64(F.lit(index), column) for index, column in enumerate(metadata))
    return F.array(*tags).cast("array<bigint>").alias("tags")


def _hashed_features(texts: pa.Array, tags: pa.Array) -> pa.StructArray:
    """Hash each text's words and tags into a unit vector of square-rooted relative frequencies."""
    words = Words.of(texts)
    tag_counts = tags.value_lengths().to_numpy()
    # Weight each tag at about 5% of the word count so that long texts do not dilute it.
    tag_repeats = np.repeat(1 + words.counts // 20, tag_counts)
    tag_row_indices = np.repeat(
        batches.lengths_to_parent_indices(tag_counts), tag_repeats
    )
    tag_hashes = np.repeat(tags.flatten().to_numpy().view(np.uint64), tag_repeats)

    row_indices = np.concatenate(
        [batches.lengths_to_parent_indices(words.counts), tag_row_indices]
    )
    buckets = np.concatenate([words.hashes(), tag_hashes]) >> 64 - _BUCKET_BITS
    keys, counts = np.unique(
        row_indices << _BUCKET_BITS | buckets.astype(np.int64), return_counts=True
    )
    key_row_indices = keys >> _BUCKET_BITS
    values = np.sqrt(counts / np.bincount(row_indices)[key_row_indices]).astype(
        np.float32
    )
    offsets = np.searchsorted(key_row_indices, np.arange(len(texts) + 1))
    return batches.records(
        buckets=batches.lists(
            (keys & (1 << _BUCKET_BITS) - 1).astype(np.int32), offsets
        ),
        amounts=batches.lists(values, offsets),
    )


def _compress_tails(measures: pa.Array) -> np.ndarray:
    """Apply ``sqrt(log1p(x))`` to reduce the skew of long-tailed measures."""
    return np.sqrt(np.log1p(measure_matrix(measures)))


def _build_features(
    hashed_features: pa.StructArray,
    measures: np.ndarray,
    scaling: tuple[np.ndarray, np.ndarray],
) -> SparseRows:
    """Concatenate each document's hashed features and standardised measures."""
    means, stds = scaling
    standardised = np.clip((measures - means) / stds, -4, 4) / 2
    buckets, values = hashed_features.flatten()
    lengths = buckets.value_lengths().to_numpy()
    row_ends = np.repeat(np.cumsum(lengths), len(MEASURES))
    measure_indices = np.tile(
        (1 << _BUCKET_BITS) + np.arange(len(MEASURES)), len(lengths)
    )
    return SparseRows(
        np.insert(buckets.flatten().to_numpy(), row_ends, measure_indices),
        np.insert(values.flatten().to_numpy(), row_ends, standardised.ravel()),
        batches.lengths_to_offsets(lengths + len(MEASURES)),
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
