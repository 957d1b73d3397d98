"""Tests for language identification using rank-order profiles and out-of-place distance."""

from collections import Counter

from coilwatch.llm.language import identify_languages, learn_profiles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_df,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "text string, lang string"
LANGUAGES = ("east", "north", "south")
TRAINING_ROWS = [
    (generate_text(n, 80, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(60)
]


def build_ngram_profile(texts: list[str], size: int) -> list[str]:
    counts = Counter()
    for text in texts:
        words = "".join(
            char.lower()[0] if char.isalpha() else " " for char in text
        ).split()
        padded = " ".join(["", *words, ""])
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def nearest(
    text: str | None, profiles: dict[str, list[str]], size: int
) -> tuple[str, float]:
    doc_profile = build_ngram_profile([text or ""], size)
    if not doc_profile:
        return "und", 0.0
    distance, language = min(
        (
            sum(
                abs(profile.index(ngram) - rank) if ngram in profile else size
                for rank, ngram in enumerate(doc_profile)
            ),
            language,
        )
        for language, profile in profiles.items()
    )
    return language, 1 - distance / (size * len(doc_profile))


def test_predictions_and_scores_match_reference(spark):
    training_rows = [
        *TRAINING_ROWS,
        TRAINING_ROWS[0],
        (generate_text(1, 900, "east"), None),
        (None, "north"),
        ("1", "x"),
    ]
    reference_profiles = {
        language: build_ngram_profile(
            [text for text, label in training_rows if label == language and text], 50
        )
        for language in LANGUAGES
    }
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(7, 3, "south").upper(),
        generate_text(8, 20) + generate_text(9, 120_000, "east"),
    ]
    profiles = learn_profiles(create_df(spark, training_rows, SCHEMA), size=50)
    rows = (
        identify_languages(create_df(spark, enumerate(texts)), profiles)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in rows] == [
        nearest(text, reference_profiles, 50) for text in texts
    ]
    assert [row.lang_pred for row in rows[:3] + rows[-2:]] == [
        "und",
        "und",
        "und",
        "south",
        "east",
    ]


def test_identifies_short_unseen_texts_regardless_of_other_columns(spark):
    unseen_rows = [
        (generate_text(n, 6, LANGUAGES[n % 3]), "wrong") for n in range(300, 390)
    ]
    docs = with_conflicting_columns(
        create_df(spark, unseen_rows, SCHEMA), "lang_pred", "score"
    )
    result = identify_languages(
        docs, learn_profiles(create_df(spark, TRAINING_ROWS, SCHEMA))
    )
    rows = result.collect()
    assert_columns_preserved(result, rows)
    assert [row.lang_pred for row in rows] == list(LANGUAGES * 30)


def test_language_ties_are_broken_alphabetically(spark):
    docs = create_df(spark, [("same words", "b"), ("same words", "a")], SCHEMA)
    rows = identify_languages(docs, learn_profiles(docs)).collect()
    assert {row[2:] for row in rows} == {("a", 1)}


def test_language_is_undetermined_without_training_data(spark):
    empty_df = create_df(spark, [], SCHEMA)
    profiles = learn_profiles(empty_df)
    assert identify_languages(empty_df, profiles).collect() == []
    assert identify_languages(create_df(spark, {1: "text"}), profiles).first()[2:] == (
        "und",
        0,
    )
