"""Each corpus pipeline stage transforms the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from coilwatch.llm.jobs import RANK_FILE
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    apply_random_edits,
    create_df,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = {n: generate_text(n, 100) for n in range(30)}
    # The password is a fake test value.
    texts |= {
        30: f"{generate_text(30, 50_000)} password=made-up-1 end",
        31: "12345 ...",
        32: None,
    }
    texts |= {
        33: texts[1],
        34: apply_random_edits(texts[2], 1, 0),
        35: generate_text(35, 100, "east"),
    }
    rows = [
        (
            n,
            text,
            None if n == 35 else "north",
            ("a", "b", None)[n % 3],
            len(text or ""),
        )
        for n, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows + rows[:1], SCHEMA), "score", "secrets"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    encoded = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    filtered, deduplicated, redacted, mixed = (df.collect() for df in stage_dfs[:-1])
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    assert_columns_preserved(stage_dfs[3], mixed)

    assert {row.doc_id for row in filtered} == texts.keys() - {31, 32, 35}
    assert sorted(row.doc_id for row in deduplicated) == list(range(31))
    expected_texts = {
        n: texts[n].replace("password=made-up-1", "[SECRET]") for n in range(31)
    }
    assert {row.doc_id: row.text for row in redacted} == expected_texts
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert max(Counter(row.doc_id for row in mixed).values()) == 2
    encode = plain.rank_encoding(RANK_FILE).encode_ordinary
    assert sorted((row.doc_id, row.token_ids) for row in encoded) == sorted(
        (row.doc_id, encode(row.text)) for row in mixed
    )


@pytest.mark.parametrize("labelled", [["north"], ["north", "south"]])
def test_drops_unlabelled_language_in_same_script_and_keeps_short_texts(
    spark, labelled
):
    known_rows = [
        (generate_text(n, 100, lang), lang) for lang in labelled for n in range(30)
    ]
    known_rows += [
        (generate_text(n, 1 + n % 10, lang), None)
        for lang in labelled
        for n in range(30, 60)
    ]
    unknown_rows = [(generate_text(n, 60 + 10 * n, "west"), None) for n in range(30)]
    docs_df = create_df(spark, known_rows + unknown_rows, "text string, lang string")
    filtered_rows = corpus_pipeline.keep_known_languages(
        spark, docs_df, "unused"
    ).collect()
    assert Counter(map(tuple, filtered_rows)) == Counter(known_rows)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_in_isolation(spark, stage):
    rows = [
        (n, text, None, None, None) for text in EDGE_CASE_TEXTS for n in (None, 1, 1)
    ]
    assert stage(spark, create_df(spark, rows, SCHEMA), "unused").collect()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_df(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
