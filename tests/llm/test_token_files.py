"""Token files store token IDs in order and provide zero-copy access to any sequence."""

import numpy as np
import pyarrow as pa
import pytest

from coilwatch.llm.frames import resolve_tokenizer_path
from coilwatch.llm.jobs import TOKENIZER_FILE
from coilwatch.llm.token_files import (
    TokenFile,
    TokenSequences,
    read_token_files,
    estimate_shard_count,
    write_token_files,
)
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("name", "digits"), [(TOKENIZER_FILE, 1_200_000), ("word_bpe_49k.json", 9)]
)
def test_round_trip_preserves_document_order_across_batches(
    spark, tmp_path, name, digits
):
    texts = [*EDGE_CASE_TEXTS, " 1" * digits, *(generate_text(n, n) for n in range(60))]
    rows = [*enumerate(texts, -5), (10**15, "twice"), (10**15, "twice"), (None, "last")]
    docs_df = with_conflicting_columns(create_df(spark, rows[::-1]), "shard")
    output_dir = f"{tmp_path}/with space"
    write_token_files(
        docs_df, output_dir, resolve_tokenizer_path(name), end_id=2, sequence_length=50
    )

    expected, offset = [], 0
    for (doc_id, _), ids in zip(
        rows, plain.token_ids(name, [text for _, text in rows])
    ):
        expected.append(
            (doc_id, offset, len(ids) + 1, np.array([*ids, 2], "<u4").tobytes())
        )
        offset += len(ids) + 1
    assert read_token_files(spark, output_dir).orderBy("start").collect() == expected


def test_sequences_and_masks_are_zero_copy_views_of_files_in_manifest(spark, tmp_path):
    texts = [generate_text(n, 40) for n in range(30)]
    docs_df = create_df(spark, enumerate(texts))
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE)
    manifest_df = write_token_files(
        docs_df, str(tmp_path), tokenizer_path, 70_000, 64
    ).orderBy("shard")

    token_stream, sequence_count = [], 0
    for entry in manifest_df.collect():
        assert (entry.first_token, entry.first_sequence) == (
            len(token_stream),
            sequence_count,
        )
        token_file = TokenFile(f"{tmp_path}/{entry.file}")
        allocated_bytes = pa.total_allocated_bytes()
        views = list(token_file)
        assert pa.total_allocated_bytes() <= allocated_bytes
        assert len(views) == entry.sequences
        assert all(
            len(ids) == len(mask) == 64 and not ids.flags.owndata for ids, mask in views
        )
        assert all(mask.true_count == 64 for _, mask in views[:-1])
        token_stream += [
            token_id for ids, mask in views for token_id in ids[mask.to_pylist()]
        ]
        sequence_count += len(views)
    encoded = plain.token_ids(TOKENIZER_FILE, texts)
    assert token_stream == [token_id for ids in encoded for token_id in [*ids, 70_000]]


def test_shards_scale_with_table_size_and_read_as_one_dataset(spark, tmp_path):
    texts = [generate_text(n, 40) for n in range(60)]
    table_path = f"{tmp_path}/docs"
    output_dir = f"{tmp_path}/ids"
    create_df(spark, enumerate(texts)).write.parquet(table_path)
    docs_df = spark.read.parquet(table_path)
    shard_count = estimate_shard_count(spark, table_path, shard_bytes=2_000)
    manifest_df = write_token_files(
        docs_df,
        output_dir,
        resolve_tokenizer_path(TOKENIZER_FILE),
        2,
        64,
        shards=shard_count,
    )
    assert manifest_df.count() == shard_count > estimate_shard_count(spark, table_path)

    sequences = TokenSequences(output_dir, open_files=1)
    reversed_sequences = [sequences[-index] for index in range(1, len(sequences) + 1)]
    token_stream = [
        token_id
        for ids, mask in reversed_sequences[::-1]
        for token_id in ids[mask.to_pylist()]
    ]
    assert token_stream == [
        token_id
        for ids in plain.token_ids(TOKENIZER_FILE, texts)
        for token_id in [*ids, 2]
    ]
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_ignores_orphaned_files_and_does_not_overwrite_output(spark, tmp_path):
    empty_df = create_df(spark, [])
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE)
    assert write_token_files(empty_df, str(tmp_path), tokenizer_path, 2).collect() == []
    # Simulate a partial file that a task might leave behind when its executor is lost.
    (tmp_path / "tokens-000000-lost.arrow").write_bytes(b"ARROW1")
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert len(TokenSequences(str(tmp_path))) == 0
    with pytest.raises(FileExistsError):
        write_token_files(empty_df, str(tmp_path), tokenizer_path, 2)
