"""Tests for the array helpers: word splitting, chunking and hot-key salting."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coilwatch.llm import batches
from tests.llm import plain

TEXTS = st.lists(
    st.text(alphabet="ab\x00é \n\t\x1c", max_size=40), min_size=2, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_match_reference_and_hash_consistently(texts):
    words = batches.Words.of(pa.array(texts)[1:])
    actual = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts[1:] for word in plain.words(text)]
    assert words.counts.tolist() == [len(plain.words(text)) for text in texts[1:]]
    hashes = words.hashes().tolist()
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


def test_chunks_cover_all_rows_without_splitting_long_texts():
    texts = pa.array(["a" * 4, "", "b" * 50, "c", "d" * 9, ""])
    chunks = [texts[chunk].to_pylist() for chunk in batches.iter_chunks(texts, 10)]
    assert chunks == [["a" * 4, "", "b" * 50], ["c", "d" * 9], [""]]


def test_salts_only_later_rows_of_hot_keys():
    keys = np.array([7] * 20_000 + [1, 2, 1])
    salts = batches.hot_key_salts(keys)
    assert not salts[:2].any() and not salts[-3:].any()
    assert np.count_nonzero(salts == 0) < 20
    assert np.unique(salts, return_counts=True)[1].max() < 5_000
