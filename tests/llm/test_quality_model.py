"""The factorisation machine sums pairwise feature interactions and classifies held-out documents."""

from itertools import combinations

import numpy as np
import pytest

from coilwatch.llm.quality_model import (
    FactorisationMachine,
    SparseRows,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_df,
    generate_quality_labeled_texts,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, quality int"


@pytest.fixture(scope="module")
def model(spark):
    train_df = create_df(
        spark,
        [
            *generate_quality_labeled_texts(300),
            *generate_quality_labeled_texts(9),
            (900, None, None),
        ],
        SCHEMA,
    )
    return train_quality_model(train_df, train_df, sample_size=250)


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=9)
    factors = rng.normal(size=(9, 3))
    values = rng.random(5)
    features = np.array([0, 2, 3, 7, 8])
    terms = factors[features] * values[:, None]
    log_odds = (
        0.3 + weights[features] @ values + sum(a @ b for a, b in combinations(terms, 2))
    )
    rows = SparseRows(features, values, np.array([0, 0, 5]))
    actual = FactorisationMachine(0.3, weights, factors).probabilities(rows)
    assert actual == pytest.approx(1 / (1 + np.exp([-0.3, -log_odds])))


def test_classifies_held_out_documents(spark, model):
    scored_rows = score_quality(
        create_df(spark, generate_quality_labeled_texts(150, 1_000), SCHEMA), model
    ).collect()
    assert sum(row.predicted == row.quality for row in scored_rows) >= 148


def test_learns_interaction_between_words_and_metadata(spark):
    cases = [("up", 0, "a"), ("down", 1, "a"), ("up", 1, None), ("down", 0, None)]
    docs_df = create_df(
        spark, [(n, *cases[n % 4]) for n in range(200)], f"{SCHEMA}, site string"
    )
    scored_rows = score_quality(
        docs_df, train_quality_model(docs_df, docs_df, metadata=["site"])
    ).collect()
    assert all(row.predicted == row.quality for row in scored_rows)


def test_score_depends_only_on_text_for_edge_case_and_long_documents(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 150_000)]
    rows = [*enumerate(texts), *((None, text) for text in texts)]
    result_df = score_quality(
        with_conflicting_columns(create_df(spark, rows), "score", "n_words"), model
    )
    scored_rows = result_df.collect()
    assert_columns_preserved(result_df, scored_rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(texts) - 1


def test_model_trained_without_labels_returns_neutral_score(spark):
    empty_df = create_df(spark, [], SCHEMA)
    empty_model = train_quality_model(empty_df, empty_df)
    assert score_quality(empty_df, empty_model).collect() == []
    assert score_quality(create_df(spark, {1: "some text"}), empty_model).first()[
        2:
    ] == (0.5, 1)
