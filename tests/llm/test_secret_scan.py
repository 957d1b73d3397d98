"""Patterns and randomness tests detect credentials without flagging ordinary words.

All keys and passwords in this module are fake test values.
"""

import random

import numpy as np
import pytest

from coilwatch.llm import randomness
from coilwatch.llm.secret_scan import calibrate_thresholds, redact_secrets, scan_secrets
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_df,
    generate_text,
    with_conflicting_columns,
)

FAKE_AWS_KEY = "AKIA" + "TESTONLY" * 2


def random_key(seed: int, encoding: str, length: int) -> str:
    return "".join(
        random.Random(seed).choices(randomness.ENCODINGS[encoding], k=length)
    )


def test_pattern_spans_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        'é🙂 PassWord = \'hunter22\' and API_KEY:abc12 or "apikey": "abc123"',
        "token=abc secret=token=abcdef paſſword=abcdef toKen=abcdef passwd\t=abcdef",
        f"x{FAKE_AWS_KEY} {FAKE_AWS_KEY[:-1]} {'ab' * 12} {'c' * 23} token={'0f' * 15}",
        f"{generate_text(1, 200_000)} secret: far-at-the-end",
    ] * 2
    rows = scan_secrets(create_df(spark, enumerate(texts))).orderBy("doc_id").collect()
    pattern_spans = [
        [span for span in row.secrets if span.kind != "random"] for row in rows
    ]
    assert pattern_spans == [plain.reference_secret_spans(text) for text in texts]
    assert pattern_spans[len(EDGE_CASE_TEXTS)] == [
        ("assign", 3, 23),
        ("assign", 47, 63),
    ]


def test_detects_random_keys_among_long_words(spark):
    long_words = {
        n: generate_text(n, 6).replace(" ", "").capitalize()
        for n in range(1_000, 1_600)
    }
    hard_negatives = [
        "x" * 40,
        "abcdefghijklmnopqrstuvwxyz012345",
        "docs/user/guide/chapter/one",
    ]
    encodings = ["base62", "base64", "base64url", "base32", "upper_hex"]
    keys = {n: random_key(n, encodings[n % 5], 20 + n) for n in range(100)}
    tokens = long_words | keys | dict(enumerate(hard_negatives, 500))
    texts = {n: f"é {token}, {generate_text(-n, 150)}" for n, token in tokens.items()}
    spans_by_doc = {
        row.doc_id: row.secrets
        for row in scan_secrets(create_df(spark, texts)).collect()
    }
    assert (
        sum(spans_by_doc[n] == [("random", 2, 2 + len(key))] for n, key in keys.items())
        >= 95
    )
    assert not any(spans_by_doc[n] for n in tokens.keys() - keys.keys())


def test_redacts_key_embedded_in_path_or_identifier(spark):
    prefixes = [
        "https://example.org/hooks/team-chat/",
        "production_service_account_credentials_" * 3,
    ]
    keys = {n: random_key(n, "base62", 24 + n % 16) for n in range(60)}
    texts = {
        n: f"{prefixes[n % 2]}{key} {generate_text(n, 150)}" for n, key in keys.items()
    }
    texts |= {
        -n: f"{prefixes[n % 2]}{generate_text(n, 9).replace(' ', '')} {generate_text(n, 150)}"
        for n in (1, 2)
    }
    redacted = {
        row.doc_id: row.text
        for row in redact_secrets(create_df(spark, texts), "#").collect()
    }
    assert (
        sum(redacted[n] == texts[n].replace(key, "#") for n, key in keys.items()) >= 57
    )
    assert all(redacted[n] == texts[n] for n in (-1, -2))


@pytest.mark.parametrize("lead", ["", "production_service_account_credentials_" * 3])
def test_redacts_16_to_19_character_keys_but_not_words_of_same_length(spark, lead):
    keys = {n: random_key(n, "base62", 16 + n % 4) for n in range(100)}
    words = {
        n: generate_text(n, 10).replace(" ", "")[: 16 + n % 4] for n in range(100, 500)
    }
    texts = {
        n: f"{lead}{token} {generate_text(n, 150)}"
        for n, token in (keys | words).items()
    }
    redacted = {
        row.doc_id: row.text
        for row in redact_secrets(create_df(spark, texts), "#").collect()
    }
    detected_keys = [
        key for n, key in keys.items() if redacted[n] == texts[n].replace(key, "#")
    ]
    assert len(detected_keys) >= 50
    assert {len(key) for key in detected_keys} == {16, 17, 18, 19}
    assert all(redacted[n] == texts[n] for n in words)


def test_duplicate_texts_do_not_affect_thresholds(spark):
    rows = [
        (n, f"{random_key(n, 'base36', 22)} {generate_text(n, 80)}") for n in range(20)
    ]
    thresholds = calibrate_thresholds(create_df(spark, rows), 0.01)
    assert (
        thresholds
        and calibrate_thresholds(create_df(spark, rows + rows[:1] * 500), 0.01)
        == thresholds
    )


@pytest.mark.parametrize(
    ("symbols", "length"), [(16, 20), (26, 24), (64, 20), (64, 200)]
)
def test_randomness_tests_rarely_reject_random_strings(symbols, length):
    values = np.random.default_rng(0).integers(symbols, size=(20_000, length))
    assert (randomness.regularity(values, symbols) > 18).mean() < 0.002


def test_each_randomness_test_detects_its_target_pattern():
    low_cardinality = np.random.default_rng(0).choice([3, 12], size=(1, 64))
    ascending = np.repeat(np.arange(16), 4)[None]
    assert randomness.uniformity_score(low_cardinality, 16) > 5
    assert randomness.uniformity_score(ascending, 16) == 0
    assert randomness.runs_score(ascending, 16) < -5
    assert randomness.serial_score(ascending, 16) > 5


def test_redaction_merges_overlapping_spans_and_preserves_other_texts(spark):
    texts = [f"é token={'0f' * 15} and {FAKE_AWS_KEY}.", "nothing here", None]
    docs_df = with_conflicting_columns(
        create_df(spark, [(None, text) for text in texts]), "secrets"
    )
    result_df = redact_secrets(docs_df, "#")
    rows = result_df.collect()
    assert_columns_preserved(result_df, rows)
    assert [row.text for row in rows] == ["é # and #.", "nothing here", None]


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(create_df(spark, [])).collect() == []
