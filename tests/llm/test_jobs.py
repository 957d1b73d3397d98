"""Tests the corpus jobs on sample documents against SQL, brute force and held-out labels."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pytest

from coilwatch.llm import jobs, statements
from tests.llm import plain
from tests.support import assert_tables_equal, read_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def documents(sample_market) -> dict[int, dict]:
    rows = read_rows(sample_market, "documents")
    return {row["doc_id"]: row for row in sorted(rows, key=lambda row: row["doc_id"])}


@pytest.fixture(scope="module")
def labels(sample_market) -> dict[int, int]:
    return {row["doc_id"]: row["quality"] for row in read_rows(sample_market, "labels")}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            jobs.repeated_passages, statements.REPEATED_PASSAGES, id="passages"
        ),
        pytest.param(
            jobs.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS, id="groups"
        ),
    ],
)
def test_job_matches_reference_sql(spark, sample_market, documents, job, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_market}/documents.parquet'"
        )
        expected = connection.sql(statement).to_arrow_table()
    assert len(expected) == len(documents)
    assert_tables_equal(job(spark, sample_market), expected)


def test_bpe_encoding_matches_tiktoken(spark, sample_market, documents):
    encode = plain.rank_encoding(jobs.RANK_FILE).encode_ordinary
    encoded = (
        (doc_id, row["text"], encode(row["text"])) for doc_id, row in documents.items()
    )
    assert to_sorted_tuples(jobs.bpe_round_trip(spark, sample_market)) == [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, text, ids in encoded
    ]


def test_token_files_contain_every_document(spark, sample_market, documents):
    encoded = plain.token_ids(
        jobs.TOKENIZER_FILE, [row["text"] for row in documents.values()]
    )
    ids_with_eos = [np.array([*ids, 2], "<u4") for ids in encoded]
    offsets = np.cumsum([0, *map(len, ids_with_eos)]).tolist()
    expected = list(
        zip(documents, offsets, map(len, ids_with_eos), map(zlib.crc32, ids_with_eos))
    )
    assert (
        to_sorted_tuples(jobs.token_file_round_trip(spark, sample_market)) == expected
    )


def test_source_mix_upsamples_to_150_percent_of_word_count(
    spark, sample_market, documents
):
    rows = jobs.source_mix(spark, sample_market).collect()
    word_counts = {
        doc_id: len(plain.words(row["text"])) for doc_id, row in documents.items()
    }
    assert {row.doc_id: row.size for row in rows} == word_counts
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(word_counts.values()), rel=1e-4
    )


def test_secret_scan_matches_base_patterns_without_false_positives(
    spark, sample_market, documents
):
    expected = []
    for doc_id, row in documents.items():
        spans = plain.reference_secret_spans(row["text"])
        counts_by_kind = Counter(kind for kind, _, _ in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            counts_by_kind["assign"],
            counts_by_kind["access"],
            counts_by_kind["hex"],
        )
        expected.append((doc_id, *counts, digest(serialized_spans), serialized_spans))
    assert any(row[-1] for row in expected)
    assert to_sorted_tuples(jobs.secret_spans(spark, sample_market)) == expected


def test_language_accuracy_on_held_out_documents(spark, sample_market, documents):
    rows = jobs.language_predictions(spark, sample_market).where("held_out").collect()
    held_out_ids = {
        doc_id for doc_id in documents if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert {row.doc_id for row in rows} == held_out_ids
    assert (
        np.mean([row.lang_pred == documents[row.doc_id]["lang"] for row in rows]) > 0.97
    )


def test_quality_rules_agree_with_labels(spark, sample_market, documents, labels):
    rows = jobs.quality_verdicts(spark, sample_market).collect()
    assert all(
        row[1:6] == plain.reference_text_statistics(documents[row.doc_id]["text"])
        for row in rows
    )
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.97


def test_quality_accuracy_on_held_out_documents(spark, sample_market, labels):
    rows = jobs.quality_scores(spark, sample_market).where("held_out").collect()
    eval_rows = [row for row in rows if row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.97
