"""Tests that the parity-sketch similarity join matches a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from coilwatch.llm import jaccard
from coilwatch.llm.components import connected_components
from coilwatch.llm.parity import Similarity
from coilwatch.operators.skew import MAX_GROUP_ROWS_CONF_KEY
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    apply_random_edits,
    create_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def cramped_spark(spark):
    """Create a session with a small cell capacity and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set(jaccard.CELL_SETS_SETTING, "5")
    session.conf.set(MAX_GROUP_ROWS_CONF_KEY, "40")
    return session


@pytest.fixture(scope="module")
def texts() -> dict:
    """Build near-threshold clusters, an overlap chain, duplicates, boilerplate and edge cases."""
    chain_words = generate_text(9, 400).split()
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        *(
            apply_random_edits(generate_text(1, 130), seed % 6, seed)
            for seed in range(70)
        ),
        *(
            apply_random_edits(generate_text(n, n), seed, seed + n)
            for n in (3, 8, 18, 35, 66)
            for seed in range(3)
        ),
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 200, 14)),
        *(
            f"{generate_text(2, 60)} {generate_text(seed, 25)}"
            for seed in range(100, 130)
        ),
        *["Same  WORDS here", "same words\nhere", "É a", "é a"] * 25,
    ]
    random.Random(0).shuffle(corpus)
    return dict(enumerate(corpus, -20))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_similar_sets_of_any_size_share_minimum_block_count(threshold):
    similarity = Similarity(1, threshold)
    rng = random.Random(0)
    for union_size in [*range(1, 300), 2_000, 2_100]:
        words = [f"{union_size}w{i}" for i in range(union_size)]
        diff_size = int(union_size * (1 - threshold) + 1e-9)
        offset = rng.choice([0, diff_size // 2, rng.randint(0, diff_size)])
        pair = [
            " ".join(words[offset:]),
            " ".join(words[: union_size - diff_size + offset]),
        ]
        shingle_sets = similarity.sets(pa.array(pair))
        row_indices, blocks = similarity.blocks(shingle_sets)
        shared_blocks = np.intersect1d(
            blocks[row_indices == 0], blocks[row_indices == 1]
        )
        assert len(shared_blocks) >= similarity.common_blocks(shingle_sets.sizes).max()
        left_sketch, right_sketch = shingle_sets.folded_sketches()
        assert (
            np.bitwise_count(left_sketch ^ right_sketch).sum()
            <= shingle_sets.difference(0, 1)
            == diff_size
        )


@pytest.mark.parametrize(
    ("session", "width", "threshold"), [("spark", 5, 0.8), ("cramped_spark", 4, 0.85)]
)
def test_groups_match_brute_force(request, texts, session, width, threshold):
    docs = create_df(request.getfixturevalue(session), texts)
    expected = plain.components(texts, plain.links(texts, width, threshold))
    assert sorted(
        jaccard.find_similar_groups(docs, Similarity(width, threshold)).collect()
    ) == [
        (doc_id, len(plain.shingles(text, width)), expected[doc_id])
        for doc_id, text in texts.items()
    ]


def test_returns_each_similar_pair_of_distinct_sets_once(cramped_spark, texts):
    pairs, members = jaccard.find_similar_pairs(create_df(cramped_spark, texts))
    canonical_ids = {
        plain.shingles(texts[doc_id], 5): doc_id
        for doc_id in sorted(texts, reverse=True)
    }
    expected = plain.links(
        {doc_id: texts[doc_id] for doc_id in canonical_ids.values()}, 5, 0.8
    )
    assert len(expected) > 100
    assert sorted(pairs.collect()) == [
        (*pair, score) for pair, score in sorted(expected.items())
    ]
    shingle_sets = {doc_id: plain.shingles(text, 5) for doc_id, text in texts.items()}
    assert dict(members.collect()) == {
        doc_id: canonical_ids[shingles]
        for doc_id, shingles in shingle_sets.items()
        if shingles
    }


def test_deduplicates_threshold_matches_duplicate_rows_and_long_texts(spark):
    words = generate_text(1, 104).split()
    long_text = generate_text(2, 120_000)
    full_text = " ".join(words)
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    rows = [
        (1, full_text),
        (1, full_text),
        (2, at_threshold),
        (3, below_threshold),
        (None, full_text),
    ]
    rows += [
        (4, None),
        (5, None),
        (6, long_text),
        (7, apply_random_edits(long_text, 500, 1)),
    ]
    docs = with_conflicting_columns(create_df(spark, rows), "n_shingles", "leader")
    result = jaccard.drop_near_duplicates(docs)
    result_rows = result.collect()
    assert_columns_preserved(result, result_rows)
    assert result.columns == docs.columns
    assert sorted(row.doc_id for row in result_rows) == [1, 3, 4, 5, 6]


def test_sets_are_compared_only_with_cells_sharing_their_blocks(spark):
    large_cell_rows = [(i, 20, [-1, i], 0) for i in range(40)]
    pair_rows = [(100 + i, 20, [i // 2], 100 + i // 2 * 2) for i in range(80)]
    rows = [*large_cell_rows, *pair_rows, (99, 20, [-1], 99)]
    candidates = create_df(
        spark, rows, "set_no long, n_shingles long, probes array<long>, group long"
    )
    candidates = candidates.selectExpr("*", "group as cell")
    # Each set is compared with its own cell, one pair and the singleton, not the other 39 pairs.
    assert jaccard._plan_cross_cell_comparisons(candidates).where(
        "set_no < 40"
    ).count() == 3 * len(large_cell_rows)


def test_blocks_are_packed_by_bucket_and_only_shared_blocks_are_returned(texts):
    similarity = Similarity()
    text_array = pa.array([text or "" for text in texts.values()])
    shingle_sets = similarity.sets(text_array)
    digests_by_block = {}
    row_indices, blocks = similarity.blocks(shingle_sets)
    for digest, block in zip(
        shingle_sets.digests()[0][row_indices].tolist(), blocks.tolist()
    ):
        digests_by_block.setdefault(block, set()).add(digest)

    (packed_batch,) = jaccard._emit_blocks(
        similarity, 7, [pa.record_batch({"text": text_array})]
    )
    assert len(packed_batch) == 7
    actual = {}
    for bucket in range(7):
        for row in jaccard._find_shared_in_bucket(
            pa.table(packed_batch.slice(bucket, 1))
        ).to_pylist():
            actual.setdefault(row["block"], set()).add(row["digest"])
    assert actual == {
        block: digests
        for block, digests in digests_by_block.items()
        if len(digests) > 1
    }
    assert not list(
        jaccard._emit_blocks(similarity, 7, [pa.record_batch({"text": [" "]})])
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard.find_similar_groups(create_df(spark, [])).collect() == []


def test_connected_components_merge_across_partitions(cramped_spark):
    rng = random.Random(0)
    edges = [tuple(rng.sample(range(150), 2)) for _ in range(110)]
    actual = connected_components(
        create_df(cramped_spark, edges, "one long, other long")
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(actual) == sorted(plain.components(nodes, edges).items())
