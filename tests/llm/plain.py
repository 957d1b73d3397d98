"""Naive reference implementations of the corpus operators, used to compute expected results."""

import base64
import re
import string
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

from coilwatch.llm.fragments import SPLIT_PATTERN
from coilwatch.llm.frames import resolve_tokenizer_path

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def remove_duplicate_ngrams(
    texts: dict[int, str | None], width: int
) -> dict[int, list[str]]:
    """Return each document's words after removing every previously seen n-gram."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        doc_words, removed_positions = words(texts[doc_id]), set()
        for start, ngram in enumerate(windows(doc_words, width)):
            if ngram in seen:
                removed_positions.update(range(start, start + width))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for pos, word in enumerate(doc_words) if pos not in removed_positions
        ]
    return deduplicated


def shingles(text: str | None, width: int) -> frozenset:
    doc_words = words((text or "").translate(_LOWER))
    return frozenset(
        windows(doc_words, min(width, len(doc_words))) if doc_words else ()
    )


def links(
    texts: dict[int, str | None], width: int, threshold: float
) -> dict[tuple, float]:
    """Return the Jaccard similarity of every document pair at or above the threshold."""
    shingle_sets = {
        doc_id: set(map(hash, shingles(text, width))) for doc_id, text in texts.items()
    }
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    similarities = {}
    for left, right in combinations(
        sorted(doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2
    ):
        min_size, max_size = sorted((len(shingle_sets[left]), len(shingle_sets[right])))
        if denominator * min_size >= numerator * max_size:
            overlap = len(shingle_sets[left] & shingle_sets[right])
            if denominator * overlap >= numerator * (min_size + max_size - overlap):
                similarities[left, right] = overlap / (min_size + max_size - overlap)
    return similarities


def components(nodes, edges) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def reference_text_statistics(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 5-grams."""
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(windows(doc_words, 5))
    repeat_starts = (
        start
        for start, ngram in enumerate(windows(doc_words, 5))
        if ngram_counts[ngram] > 1
    )
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(5)}),
    )


def reference_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def allocate_budget(
    sizes: dict, weights: dict, budget: float, max_repeats: float
) -> dict:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    capped = {source: 0.0 for source in sizes if not weights[source]}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > max_repeats * sizes[source]
        ]
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= {source: max_repeats * sizes[source] for source in over_cap}
    return capped


@cache
def rank_encoding(name: str) -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    return build_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]
