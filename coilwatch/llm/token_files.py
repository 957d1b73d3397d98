"""Arrow IPC shards of fixed-length token sequences for zero-copy, memory-mapped training reads.

Documents are tokenized in ascending ``doc_id`` order, each followed by an end-of-document token,
and packed into fixed-length sequences. Each row of a shard is one sequence:

- ``input_ids`` and ``attention_mask`` are fixed-size lists. Only a file's last sequence is padded.
- ``documents`` lists the ``doc_id``, ``offset`` and ``length`` of each document that starts in it.

All record batches except a file's last have the same row count, so any sequence can be located by
division and read directly from the mapped file. ``manifest.parquet`` lists the files in order. It
is written last and includes only files from successful tasks, so a lost executor leaves at most
an orphaned file that is never read.
"""

import json
import os
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coilwatch.llm import batches
from coilwatch.llm.fragments import FragmentCache, encode_by_fragments
from coilwatch.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    materialize_to_storage,
    sanitize_text,
)
from coilwatch.operators.skew import spread, get_target_parallelism
from coilwatch.sources import files

SHARD_BYTES = 256 << 20

_MANIFEST = "manifest.parquet"
_MANIFEST_SCHEMA = (
    "shard long, file string, documents long, sequences long, tokens long"
)
_BATCH_TOKENS = 1 << 20
_CHUNK_BYTES = 16 << 20
_STRINGS_PER_CALL = 64


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    pad_id: int = 0,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize ``docs``, write one file per ``doc_id`` range to ``folder`` and return the manifest.

    Writes at most ``shards`` files, by default one per shuffle partition; see
    ``estimate_shard_count``.

    The folder must be new and accessible to all executors through Arrow. ``tokenizer_path`` is a
    ``tokenizers`` JSON file, read only on the driver. The tokenizer adds no special tokens, and
    special-token strings in the input are encoded as ordinary text.

    Null or empty text produces only ``end_id``. A null ``doc_id`` sorts last, texts sharing an id
    are ordered by hash, and duplicate rows are preserved. Other columns are ignored.
    """
    spark = docs.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    writer = _ShardWriter(
        files.to_qualified_uri(spark, folder),
        definition,
        end_id,
        sequence_length,
        pad_id,
    )
    manifest = materialize_to_storage(
        docs.select("doc_id", *document_key(), sanitize_text().alias("text"))
        .repartitionByRange(shards or get_target_parallelism(spark), *DOCUMENT_KEY)
        .sortWithinPartitions(*DOCUMENT_KEY)
        .select(F.col("doc_id").cast("bigint"), "text")
        .mapInArrow(writer.write, _MANIFEST_SCHEMA)
    )
    # A single-partition window is safe: there is one row per task, regardless of document count.
    shard_window = Window.partitionBy(F.lit(0)).orderBy("shard")
    offset_columns = {
        f"first_{unit}": F.sum(f"{unit}s").over(shard_window) - F.col(f"{unit}s")
        for unit in ("sequence", "token")
    }
    manifest.withColumns(offset_columns).write.parquet(f"{folder}/{_MANIFEST}")
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


def estimate_shard_count(
    spark: SparkSession, table: str, shard_bytes: int = SHARD_BYTES
) -> int:
    """Estimate a shard count for a stored table that bounds file size and task retry cost."""
    return max(
        get_target_parallelism(spark),
        -(-files.fingerprint(spark, table).size // shard_bytes),
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, including the end-of-document token.
    """
    folder_uri = files.to_qualified_uri(spark, folder)

    def read_documents(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in record_batches):
            yield from TokenFile(f"{folder_uri}/{entry['file']}").documents(
                entry["first_token"]
            )

    manifest = spread(spark.read.parquet(f"{folder}/{_MANIFEST}"), "shard")
    return manifest.mapInArrow(
        read_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenSequences:
    """Random access to sequences across all files in a folder's manifest, in shard order."""

    def __init__(self, uri: str, open_files: int = 256) -> None:
        filesystem, path = fs.FileSystem.from_uri(f"{uri}/{_MANIFEST}")
        manifest = pq.read_table(path, filesystem=filesystem).sort_by("shard")
        self._uris = [f"{uri}/{name}" for name in manifest["file"].to_pylist()]
        self._firsts = batches.lengths_to_offsets(
            manifest["sequences"].to_numpy()
        ).tolist()
        self._open = lru_cache(open_files)(TokenFile)

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        index = range(len(self))[index]
        shard = bisect_right(self._firsts, index) - 1
        return self._open(self._uris[shard])[index - self._firsts[shard]]


class TokenFile:
    """Random access to the sequences in one file. Local files are memory-mapped."""

    def __init__(self, uri: str) -> None:
        filesystem, path = fs.FileSystem.from_uri(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        source = pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        self._reader = pa.ipc.open_file(source)
        self._batch_rows = int(self._reader.schema.metadata[b"batch_rows"])
        self.sequence_length = self._reader.schema.field("input_ids").type.list_size
        last_batch_index = self._reader.num_record_batches - 1
        self._sequences = last_batch_index * self._batch_rows + len(
            self._reader.get_batch(last_batch_index)
        )

    def __len__(self) -> int:
        return self._sequences

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        batch_index, row_index = divmod(range(len(self))[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def documents(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield this file's documents in the ``read_token_files`` schema."""
        for batch_index in range(self._reader.num_record_batches):
            doc_entries = self._reader.get_batch(batch_index)["documents"]
            doc_ids, offsets, lengths = doc_entries.flatten().flatten()
            if len(doc_ids):
                sequence_index = (
                    batch_index * self._batch_rows
                    + doc_entries.value_parent_indices()[0].as_py()
                )
                start = sequence_index * self.sequence_length + offsets[0].as_py()
                doc_bounds = batches.lengths_to_offsets(lengths.to_numpy())
                id_bytes = (
                    self._tokens(start, start + doc_bounds[-1])
                    .astype("<u4")
                    .view(np.uint8)
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": first_token + start + doc_bounds[:-1],
                        "n_tokens": lengths,
                        "ids": batches.byte_strings(id_bytes, 4 * doc_bounds).cast(
                            pa.binary()
                        ),
                    }
                )

    def _tokens(self, start: int, end: int) -> np.ndarray:
        batch_tokens = self._batch_rows * self.sequence_length
        record_batches = map(
            self._reader.get_batch,
            range(start // batch_tokens, (end - 1) // batch_tokens + 1),
        )
        ids = np.concatenate(
            [batch["input_ids"].flatten().to_numpy() for batch in record_batches]
        )
        return ids[start % batch_tokens :][: end - start]


class _Encoder:
    """Tokenizer wrapper. For plain byte-level BPE, only uncached fragments are tokenized."""

    def __init__(self, definition: str) -> None:
        # Spark allocates one core per task, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True
        self.token_lengths = _byte_lengths(json.loads(definition))
        self.greatest_id = max(self.tokenizer.get_vocab().values())
        self.memo = FragmentCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self.token_lengths is None:
            arrays = [
                np.array(ids, np.int32) for ids in self._id_lists(texts.to_pylist())
            ]
            return pa.array(arrays, pa.list_(pa.int32()))
        return encode_by_fragments(texts, self._ids, self.token_lengths, self.memo)

    def _ids(self, strings: list[str]) -> np.ndarray:
        return np.fromiter(chain.from_iterable(self._id_lists(strings)), np.int32)

    def _id_lists(self, strings: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings[start : start + _STRINGS_PER_CALL]
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> _Encoder:
    """Return the cached encoder shared by tasks on the same Python worker."""
    return _Encoder(definition)


def _byte_lengths(definition: dict) -> np.ndarray | None:
    """Return byte lengths by token id for plain, regex-split byte-level BPE, otherwise None."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    is_plain_bpe = (
        (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and not any(map(model.get, unsupported_options))
        and all(token["special"] for token in definition["added_tokens"])
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
    if not is_plain_bpe:
        return None
    lengths = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    lengths[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return lengths


@dataclass(frozen=True)
class _ShardWriter:
    """Tokenizes one partition's documents and streams them to a single shard file."""

    folder: str
    definition: str
    end_id: int
    sequence_length: int
    pad_id: int

    def write(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(record_batches, None)
        if first_batch is None:
            return
        encoder = _get_worker_encoder(self.definition)
        max_token_id = max(encoder.greatest_id, self.end_id, self.pad_id)
        shard = TaskContext.get().partitionId()
        filename = f"tokens-{shard:06}-{uuid.uuid4().hex}.arrow"
        filesystem, path = fs.FileSystem.from_uri(f"{self.folder}/{filename}")
        with filesystem.open_output_stream(path) as sink:
            id_dtype = np.uint16 if max_token_id < 1 << 16 else np.uint32
            packer = _SequencePacker(sink, id_dtype, self.sequence_length, self.pad_id)
            for batch in chain([first_batch], record_batches):
                for chunk in batches.iter_chunks(batch["text"], _CHUNK_BYTES):
                    encoded = encoder.encode(batch["text"][chunk])
                    ids = encoded.flatten().to_numpy().astype(id_dtype)
                    lengths = encoded.value_lengths().to_numpy().astype(np.int64)
                    terminated_ids = np.insert(ids, np.cumsum(lengths), self.end_id)
                    packer.add(batch["doc_id"][chunk], terminated_ids, lengths + 1)
            packer.close()
        counts = {
            "documents": packer.documents,
            "sequences": -(-packer.tokens // self.sequence_length),
            "tokens": packer.tokens,
        }
        yield pa.RecordBatch.from_pylist([{"shard": shard, "file": filename, **counts}])


class _SequencePacker:
    """Packs a stream of documents into fixed-length sequences, written in fixed-size batches."""

    def __init__(
        self, sink: pa.NativeFile, id_dtype: type, length: int, pad_id: int
    ) -> None:
        self.documents = self.tokens = 0
        self._length, self._pad_id = length, pad_id
        self._batch_rows = max(1, _BATCH_TOKENS // length)
        self._ids = np.zeros(0, id_dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._starts = self._lengths = np.zeros(0, np.int64)
        doc_entry_type = pa.struct(
            {"doc_id": pa.int64(), "offset": pa.int64(), "length": pa.int64()}
        )
        fields = {
            "input_ids": pa.list_(pa.from_numpy_dtype(id_dtype), length),
            "attention_mask": pa.list_(pa.bool_(), length),
            "documents": pa.list_(doc_entry_type),
        }
        self._schema = pa.schema(fields, metadata={"batch_rows": str(self._batch_rows)})
        self._writer = pa.ipc.new_file(sink, self._schema)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self._starts = np.append(
            self._starts, len(self._ids) + batches.lengths_to_offsets(lengths)[:-1]
        )
        self._lengths = np.append(self._lengths, lengths)
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ids = np.append(self._ids, ids)
        self.documents += len(doc_ids)
        self.tokens += len(ids)
        while len(self._ids) >= self._batch_rows * self._length:
            self._flush(self._batch_rows)

    def close(self) -> None:
        if len(self._ids):
            self._flush(-(-len(self._ids) // self._length))
        self._writer.close()

    def _flush(self, num_rows: int) -> None:
        batch_tokens = num_rows * self._length
        ids = self._ids[:batch_tokens]
        padded_ids = np.pad(
            ids, (0, batch_tokens - len(ids)), constant_values=self._pad_id
        )
        list_offsets = np.searchsorted(
            self._starts, np.arange(num_rows + 1) * self._length
        )
        num_docs = list_offsets[-1]
        doc_entries = batches.records(
            doc_id=self._doc_ids[:num_docs],
            offset=self._starts[:num_docs] % self._length,
            length=self._lengths[:num_docs],
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded_ids), self._length),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(batch_tokens) < len(ids)), self._length
            ),
            batches.lists(doc_entries, list_offsets),
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._starts = (
            self._ids[batch_tokens:],
            self._starts[num_docs:] - batch_tokens,
        )
        self._doc_ids, self._lengths = (
            self._doc_ids[num_docs:],
            self._lengths[num_docs:],
        )
