"""Seed-and-extend deduplication removes the same words as a brute-force n-gram comparison."""

import random

import pytest

from coilwatch.llm.substrings import remove_repeats
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    apply_random_edits,
    create_df,
    generate_text,
    with_conflicting_columns,
)


def assert_matches_brute_force(spark, texts: dict, min_words: int) -> None:
    expected = plain.remove_duplicate_ngrams(texts, min_words)
    rows = remove_repeats(create_df(spark, texts).repartition(3), min_words).collect()
    assert {row.doc_id: plain.words(row.kept_text) for row in rows} == expected
    assert any(row.n_removed for row in rows)
    for row in rows:
        assert row.n_words == len(plain.words(row.text))
        assert row.n_removed == row.n_words - len(expected[row.doc_id])
        assert row.n_removed == sum(end - start for start, end in row.repeats)


def test_removes_duplicate_spans_within_and_across_documents(spark):
    passage = generate_text(1, 60)
    original = generate_text(2, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(original, seed % 7, seed) for seed in range(40)),
        *(
            f"{generate_text(seed, 30)}\n{passage} {generate_text(-seed - 500, seed % 9)}"
            for seed in range(10, 70)
        ),
        "again " * 500,
        "one two three " * 80,
        f"{generate_text(3, 150_000)} {passage}",
    ]
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(
        spark, {7 * n - 50: text for n, text in enumerate(texts)}, 20
    )


@pytest.mark.parametrize("min_words", [1, 9])
def test_finds_all_duplicates_when_first_seed_occurrence_has_different_context(
    splitting_spark, min_words
):
    rng = random.Random(min_words)
    texts = {n: " ".join(rng.choices("abc", k=rng.randint(0, 80))) for n in range(80)}
    assert_matches_brute_force(splitting_spark, texts, min_words)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    first_text = "a b c d"
    second_text = "x\ny  a b\tc d\n\nz a b"
    null_id_text = "b c d e"
    docs_df = create_df(
        spark,
        [
            (1, first_text),
            (1, first_text),
            (2, second_text),
            (2, second_text),
            (None, null_id_text),
        ],
    )
    result_df = remove_repeats(
        with_conflicting_columns(docs_df, "kept_text", "repeats"), min_words=3
    )
    rows = result_df.orderBy("doc_id").collect()
    assert_columns_preserved(result_df, rows)
    assert [row.kept_text for row in rows] == [
        "e",
        first_text,
        first_text,
        "x\ny  z a b",
        "x\ny  z a b",
    ]
    assert rows[-1].repeats == [(2, 6)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_df(spark, [])).collect() == []
