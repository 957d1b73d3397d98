"""Tests that byte-pair encoding matches tiktoken and decodes back to the original text."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coilwatch.llm import bpe
from coilwatch.llm.frames import resolve_tokenizer_path
from coilwatch.llm.jobs import RANK_FILE
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_df,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_TEXT = st.text(alphabet="ast'1.é漢 \n  —", max_size=30)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.read(resolve_tokenizer_path(RANK_FILE))


@settings(deadline=None, database=None)
@given(
    st.lists(
        EDGE_CASE_TEXT | st.text(st.characters(max_codepoint=0x7FF)),
        min_size=1,
        max_size=8,
    )
)
def test_encoding_matches_tiktoken_on_arbitrary_text(vocabulary, texts):
    expected = plain.rank_encoding(RANK_FILE).encode_ordinary_batch(texts)
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("seed", range(5))
def test_merge_ties_and_unreachable_tokens_match_tiktoken(seed):
    rng = random.Random(seed)
    tokens = [bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(30)]
    unique_tokens = dict.fromkeys([*(bytes([value]) for value in range(256)), *tokens])
    ranks = {token: rank for rank, token in enumerate(unique_tokens)}
    texts = ["".join(rng.choices("aab", k=length)) for length in range(300)]
    texts += [token.decode() for token in tokens]
    expected = plain.build_tiktoken_encoding(ranks).encode_ordinary_batch(texts)
    assert bpe.Vocabulary(ranks).encode(pa.array(texts)).to_pylist() == expected


def test_round_trips_edge_case_long_and_duplicate_texts(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        generate_text(1, 200_000),
        generate_text(2, 4_000).replace(" ", ""),
        "a" * 9_000,
    ]
    docs = with_conflicting_columns(
        create_df(spark, [(None, text) for text in texts]), "ids"
    )
    result = docs.withColumn("ids", bpe.encode("text", vocabulary))
    rows = result.withColumn("decoded", bpe.decode("ids", vocabulary)).collect()
    assert_columns_preserved(result, rows)
    for text, row in zip(texts, rows, strict=True):
        assert row.ids == plain.rank_encoding(RANK_FILE).encode_ordinary(text or "")
        assert row.decoded == (text or "").encode()


def test_unknown_and_null_ids_decode_to_null(spark, vocabulary):
    valid_id = vocabulary.ranks[b"a"]
    id_lists = [
        [valid_id, valid_id],
        None,
        [valid_id, None],
        [valid_id, -1],
        [10**6],
        [],
    ]
    df = create_df(spark, enumerate(id_lists), "doc_id long, ids array<int>")
    actual = [row[0] for row in df.select(bpe.decode("ids", vocabulary)).collect()]
    assert actual == [b"aa", None, None, None, None, b""]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert create_df(spark, []).select(bpe.encode("text", vocabulary)).collect() == []


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
