"""Tests that fingerprints depend only on the multiset of paragraphs and update incrementally."""

import pytest
from pyspark.sql import functions as F

from coilwatch.llm.fingerprints import (
    compare_fingerprints,
    delete_paragraphs,
    fingerprint,
    insert_paragraphs,
    estimate_jaccard,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_df,
    generate_text,
    with_conflicting_columns,
)


def compute_fingerprints(spark, *texts) -> list[bytes]:
    return [
        row[0]
        for row in create_df(spark, enumerate(texts))
        .select(fingerprint("text"))
        .collect()
    ]


def test_ignores_paragraph_order_and_blank_lines_but_not_duplicates_or_edits(spark):
    equivalent_texts = ["a b\nc\nd", "d\n\na b\nc\n", "a b\nc\nd"]
    distinct_texts = ["a b\nc\nc\nd", "a  b\nc\nd", "b a\nc\nd", "a b c d"]
    fingerprints = compute_fingerprints(spark, *equivalent_texts, *distinct_texts)
    assert len(set(fingerprints[:3])) == 1
    assert len(set(fingerprints)) == 1 + len(distinct_texts)


def test_fingerprint_is_zero_for_null_and_empty_but_not_other_edge_cases(spark):
    fingerprints = compute_fingerprints(spark, *EDGE_CASE_TEXTS)
    assert fingerprints[0] == fingerprints[1] == bytes(512)
    assert len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 1


def test_long_text_is_not_truncated(spark):
    long_text = "\n".join(generate_text(seed, 100) for seed in range(3_000))
    assert (
        len(set(compute_fingerprints(spark, long_text, f"{long_text}.", long_text)))
        == 2
    )


def test_incremental_updates_match_full_recomputation(spark):
    pairs = [
        (text, extra_text)
        for text in EDGE_CASE_TEXTS
        for extra_text in ("new one\nnew two", None, text)
    ]
    df = create_df(spark, pairs, "text string, more string")
    combined = F.concat_ws("\n", "more", "text")
    insert_matches = insert_paragraphs(fingerprint("text"), "more") == fingerprint(
        combined
    )
    delete_matches = delete_paragraphs(fingerprint(combined), "more") == fingerprint(
        "text"
    )
    null_insert_matches = insert_paragraphs(
        F.lit(None).cast("binary"), "more"
    ) == fingerprint("more")
    assert all(
        all(row)
        for row in df.select(
            insert_matches, delete_matches, null_insert_matches
        ).collect()
    )


def test_jaccard_estimate_approximates_word_overlap(spark):
    words = generate_text(1, 900).split()
    texts = [" ".join(words[start : start + 450]) for start in (0, 50, 150, 450)]
    df = create_df(
        spark, [*((texts[0], text) for text in texts), (None, "")], "a string, b string"
    )
    estimates = [
        row[0]
        for row in df.select(
            estimate_jaccard(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]
    assert estimates[0] == estimates[-1] == 1
    assert estimates[1:4] == pytest.approx([0.8, 0.5, 0], abs=0.12)


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = create_df(
        spark, [(None, "a", "a")] * 2, "doc_id long, text string, other string"
    )
    result = compare_fingerprints(
        with_conflicting_columns(docs, "fingerprint", "near_other"), "other"
    )
    rows = result.collect()
    assert_columns_preserved(result, rows)
    assert rows[0] == rows[1]
    assert (rows[0].fingerprint, rows[0].near_other) == (rows[0].other_fingerprint, 1)
    assert compare_fingerprints(create_df(spark, [])).collect() == []
