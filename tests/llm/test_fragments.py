"""Tests that splitting texts into fragments and caching them does not change token ids."""

import random

import numpy as np
import pyarrow as pa
import pytest
import regex

from coilwatch.llm.fragments import SPLIT_PATTERN, FragmentCache, encode_by_fragments

CHARACTERS = [
    *"abstZ  \n\n\t\r.,'!1²×éßжω漢🙂",
    "\xa0",
    "\x85",
    "\u3000",
    "\u0301",
    "\x00",
    "'ll",
]


class FakePieceTokenizer:
    """Fake tokenizer that assigns one id per pre-tokenized piece, exposing any incorrect split."""

    def __init__(self) -> None:
        self.codes = {}
        self.lengths = np.zeros(100_000, np.int32)
        self.calls = 0

    def __call__(self, texts: list[str]) -> np.ndarray:
        pieces = [
            piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
        ]
        ids = np.array(
            [self.codes.setdefault(piece, len(self.codes)) for piece in pieces],
            np.int32,
        )
        self.lengths[ids] = [len(piece.encode()) for piece in pieces]
        self.calls += 1
        return ids


@pytest.mark.parametrize("memo_bytes", [0, 2_000, 1 << 20])
def test_fragment_encoding_matches_whole_text_encoding(memo_bytes):
    rng = random.Random(memo_bytes)
    tokenizer = FakePieceTokenizer()
    cache = FragmentCache(memo_bytes)
    for num_texts, max_length in [(3, 0), *[(1, 2), (200, 30)] * 15]:
        lengths = rng.choices(range(max_length + 1), k=num_texts)
        texts = ["".join(rng.choices(CHARACTERS, k=length)) for length in lengths]
        actual = encode_by_fragments(
            pa.array(texts), tokenizer, tokenizer.lengths, cache
        )
        assert actual.to_pylist() == [tokenizer([text]).tolist() for text in texts]


@pytest.mark.parametrize(("memo_bytes", "calls"), [(1_000, 2), (50, 3)])
def test_reencodes_words_only_when_cache_is_full(memo_bytes, calls):
    tokenizer = FakePieceTokenizer()
    cache = FragmentCache(memo_bytes)
    for text in (" one two", " six ten", " two one"):
        encode_by_fragments(pa.array([text]), tokenizer, tokenizer.lengths, cache)
    assert tokenizer.calls == calls
