"""Source mixing meets its targets evenly across the schedule, without Python on the executors."""

import math
from collections import Counter

import pytest

from coilwatch.llm.mixing import (
    golden_stride,
    mix_sources,
    named_weights,
    cyclic_weights,
)
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_df,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"
# Sorted by code point, nulls last.
SOURCES = ["", "-", "Z", "a10", "a9", "big", "blank", "￮", "🙂", None]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    sources = [source for source in SOURCES if source != "blank"]
    records = [
        (generate_text(n, 5 + n % 70), "big" if n % 3 else sources[n // 3 % 9])
        for n in range(300)
    ]
    records += [(text, "Z") for text in EDGE_CASE_TEXTS] + [
        (None, "blank"),
        (generate_text(1, 30_000), "a9"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(records)]


@pytest.mark.parametrize(
    ("session", "budget"), [("splitting_spark", 1.5), ("spark", 9)]
)
def test_meets_source_targets_within_document_repeat_limit(
    request, rows, session, budget
):
    source_sizes = dict.fromkeys(SOURCES, 0)
    for _, text, source in rows:
        source_sizes[source] += len(plain.words(text))
    expected_targets = plain.allocate_budget(
        source_sizes, dict(zip(SOURCES, [5, 2, 1] * 4)), budget, 2
    )

    docs_df = create_df(request.getfixturevalue(session), rows, SCHEMA)
    actual = (
        mix_sources(docs_df, cyclic_weights(5, 2, 1), budget, 2, 64).taken().collect()
    )
    assert sorted(row.doc_id for row in actual) == list(range(len(rows)))
    sampled_words = Counter()
    for row in actual:
        assert row.target == pytest.approx(expected_targets[row.source])
        assert row.source_size == source_sizes[row.source]
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        0 <= round(expected_targets[source], 6) - sampled_words[source] < 1
        for source in SOURCES
    )


def test_schedule_is_deterministic_and_every_prefix_matches_weights(spark, rows):
    docs_df = create_df(spark, rows, SCHEMA)
    weights = {"big": 6, "a9": 3, None: 1}
    schedule, repartitioned_schedule = (
        mix_sources(df, named_weights(weights), 0.5, 100, 32)
        .schedule.drop("row_no")
        .collect()
        for df in (docs_df, docs_df.repartition(5))
    )
    assert sorted(schedule) == sorted(repartitioned_schedule)
    words_by_slot, source_by_slot = Counter(), {}
    for row in schedule:
        words_by_slot[row.slot] += row.words
        assert source_by_slot.setdefault(row.slot, row.source) == row.source
    assert sum(size != 32 for size in words_by_slot.values()) <= len(weights)
    slot_counts = Counter()
    for slot in range(len(source_by_slot)):
        slot_counts[source_by_slot[slot]] += 1
        assert all(
            abs(slot_counts[name] - (slot + 1) * weights[name] / 10) < 4
            for name in weights
        )


def test_repeats_or_drops_whole_documents(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c d", "x"),
        (2, "e " * 6, "y"),
        (3, "", "x"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, SCHEMA), "taken", "row_no"
    )
    result_df = mix_sources(docs_df, named_weights({"x": 1})).documents(docs_df)
    mixed_rows = result_df.collect()
    assert_columns_preserved(result_df, mixed_rows)
    assert result_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_rows) == {1: 4, None: 2}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_samples_nothing_when_input_has_no_words(spark, rows):
    sampled_df = mix_sources(create_df(spark, rows, SCHEMA), cyclic_weights(1)).taken()
    assert sampled_df.select("size", "target", "taken").collect() == [
        (0, 0.0, 0)
    ] * len(rows)


@pytest.mark.parametrize("points", [1, 2, 30_030, 10**12])
def test_golden_stride_is_coprime_with_point_count(points):
    assert math.gcd(golden_stride(points), points) == 1
    assert abs(golden_stride(points) - 0.6180339887498949 * points) <= 101
