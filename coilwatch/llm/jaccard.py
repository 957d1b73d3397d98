"""Exact Jaccard similarity join on the word shingles of documents, using parity sketches.

1. Documents with identical shingle sets are deduplicated into one set.
2. Each set emits some blocks of its sketch; similar sets must share several (see ``parity``).
   Most sets share too few and are pruned. Text is fetched only for the remaining candidates.
3. Candidates are partitioned into cells of bounded size, with near-duplicates mostly co-located.
4. An equi-join on blocks determines which cells to compare. Each comparison is one task over at
   most two cells, excluding sets that have none of the matching blocks. It compares sketches by
   Hamming distance and verifies the close pairs.

Candidate pairs are never materialized as rows. To find groups, each cell is first compared with
itself; after that, only sets that are not yet connected are compared, so a large group of
near-duplicates takes linear work.

Shingles are compared by 64-bit hashes and sets by 128-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwatch.llm import batches
from coilwatch.llm.components import connected_components
from coilwatch.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    materialize_to_storage,
    stash_columns,
    restore_columns,
    sanitize_text,
    with_struct_fields,
    with_group_aggregates,
)
from coilwatch.llm.parity import Similarity
from coilwatch.operators.skew import spread, salted_join

CELL_SETS_SETTING = "spark.coilwatch.cellSets"
DEFAULT_CELL_SETS = 1_000

# A set with more shingles than this counts as several sets towards its cell's capacity.
_SHINGLES_PER_SET_UNIT = 1_000
# Duplicates and hot blocks are detected within text chunks of this size.
_BYTES_PER_SALT = 4 << 20
# Approximate number of shingles whose blocks are checked for duplicates in one bucket.
_BUCKET_SHINGLES = 1 << 19
_ENTRY = np.dtype([("block", "<i8"), ("digest", "<i8"), ("crowded", "?")])
_DIGEST = ["digest", "digest_rest"]
_SUMMARY = "digest long, digest_rest long, n_shingles long, common_blocks long"
_LINKS = "low long, high long, similarity double"


def find_similar_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) per row.

    Null or blank texts have no shingles and match nothing. The threshold is inclusive. Duplicate
    input rows each produce an output row. A null ``doc_id`` sorts last.
    """
    return _assign_groups(docs, similarity).select(
        "doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one unchanged row per ``find_similar_groups`` group: the one with the lowest ``doc_id``."""
    is_leader = (F.col("id") == F.col("leader.id")) & (
        F.col("variant") == F.col("leader.variant")
    )
    leaders = materialize_to_storage(
        _assign_groups(docs, similarity)
        .where(is_leader)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    unique_docs = stash_columns(docs, *document_key()).dropDuplicates(DOCUMENT_KEY)
    return restore_columns(unique_docs.join(leaders, DOCUMENT_KEY), docs)


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    A set is identified by its smallest ``doc_id``. The first DataFrame has ``set_a``, ``set_b`` and
    their ``similarity``; the second has ``doc_id`` and ``set_id`` for each row that contains a word.
    """
    members, sets = _deduplicate_shingle_sets(docs, similarity)
    candidates, texts = _find_candidates(docs, sets, similarity)
    singletons = candidates.withColumns(
        {"group": F.col("set_no"), "cell": F.col("set_no")}
    )
    edges = _compare_cell_pairs(
        _plan_cross_cell_comparisons(singletons), texts, similarity, spanning=False
    )
    for endpoint in ("low", "high"):
        first_docs = sets.select(
            F.col("set_no").alias(endpoint), F.col("first").alias(f"first_{endpoint}")
        )
        edges = salted_join(materialize_to_storage(edges), first_docs, [endpoint])
    pairs = edges.select(
        F.least("first_low", "first_high")["doc_id"].alias("set_a"),
        F.greatest("first_low", "first_high")["doc_id"].alias("set_b"),
        "similarity",
    )
    set_ids = sets.select(*_DIGEST, F.col("first.doc_id").alias("set_id"))
    return pairs, salted_join(members, set_ids, _DIGEST).select("doc_id", "set_id")


def _assign_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's key, shingle count and ``leader`` (the key of its group's first document)."""
    members, sets = _deduplicate_shingle_sets(docs, similarity)
    candidates, texts = _find_candidates(docs, sets, similarity)
    candidates = materialize_to_storage(_assign_cells(candidates))
    groups = connected_components(
        _compare_cell_pairs(
            _plan_intra_cell_comparisons(candidates), texts, similarity, spanning=True
        )
    )

    labelled = candidates.join(groups.toDF("set_no", "group"), "set_no", "left")
    assignments = materialize_to_storage(
        _plan_cross_cell_comparisons(
            materialize_to_storage(
                labelled.withColumn("group", F.coalesce("group", "set_no"))
            )
        )
    )
    if not assignments.isEmpty():
        edges = _compare_cell_pairs(assignments, texts, similarity, spanning=True)
        groups = connected_components(edges.select("low", "high").union(groups))

    connected_sets = materialize_to_storage(
        groups.toDF("set_no", "group").join(sets, "set_no")
    )
    leaders = with_group_aggregates(
        connected_sets, ["group"], leader=F.min("first")
    ).select("set_no", "leader")
    leaders = sets.join(leaders, "set_no", "left").where(
        "copies > 1 or leader is not null"
    )
    leaders = materialize_to_storage(
        leaders.select(*_DIGEST, F.coalesce("leader", "first").alias("leader"))
    )
    leader = F.coalesce("leader", F.struct(*DOCUMENT_KEY, "doc_id"))
    return salted_join(members, leaders, _DIGEST, "left").withColumn("leader", leader)


def _deduplicate_shingle_sets(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the digest of each row, and each distinct non-empty set with its ``first`` document."""

    def summarize_sets(texts: pa.Array) -> pa.Array:
        sets = similarity.sets(texts)
        return batches.records(
            **dict(zip(_DIGEST, sets.digests())),
            n_shingles=sets.sizes,
            common_blocks=similarity.common_blocks(sets.sizes),
        )

    df = docs.select("doc_id", *document_key(), "text")
    df = with_struct_fields(
        df, batches.map_text_chunks(summarize_sets, _SUMMARY, "text"), _SUMMARY
    )
    members = materialize_to_storage(
        df.drop("text").withColumn("row_no", F.monotonically_increasing_id())
    )
    sets = (
        members.where("n_shingles > 0")
        .groupBy(*_DIGEST, "n_shingles", "common_blocks")
        .agg(
            F.min("row_no").alias("set_no"),
            F.min(F.struct(*DOCUMENT_KEY, "doc_id")).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    return members, materialize_to_storage(sets)


def _find_candidates(
    docs: DataFrame, sets: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the sets that share enough blocks to be potential matches, and their texts.

    A set's ``home`` is its most frequent block, and ``host`` is the set with the most shared blocks
    among those containing that block. ``probes`` omits as many of the most frequent blocks as
    possible while still guaranteeing a block in common with every similar set (prefix filtering).
    """
    texts = docs.select(*document_key(), sanitize_text().alias("text"))
    has_enough_blocks = F.size("blocks") >= F.col("common_blocks")
    (total_shingles,) = sets.agg(F.sum("n_shingles")).first()
    buckets = 1 + (total_shingles or 0) // _BUCKET_SHINGLES
    overlapping_sets = materialize_to_storage(
        _find_shared_blocks(texts, similarity, buckets)
        .join(sets, "digest")
        .where(has_enough_blocks)
    )

    set_cols = ["set_no", "n_shingles", "common_blocks"]
    host_priority = F.struct(F.size("blocks").alias("shared"), "set_no").alias("claim")
    entries = overlapping_sets.select(
        *set_cols, host_priority, F.explode("blocks").alias("block")
    )
    entries = with_group_aggregates(
        entries, ["block"], F.col("group_size") > 1, host=F.max("claim")
    )
    blocks_by_frequency = F.sort_array(
        F.collect_list(F.struct("group_size", "block", "host")), False
    )
    candidates = materialize_to_storage(
        entries.groupBy(*set_cols)
        .agg(blocks_by_frequency.alias("blocks"))
        .where(has_enough_blocks)
        .selectExpr(
            "set_no",
            "n_shingles",
            "blocks[0].block as home",
            "blocks[0].host.set_no as host",
            "slice(blocks.block, int(common_blocks), size(blocks)) as probes",
        )
    )
    candidate_keys = overlapping_sets.select("set_no", "first.id", "first.variant")
    candidate_texts = texts.dropDuplicates(DOCUMENT_KEY).join(
        candidate_keys, DOCUMENT_KEY
    )
    return candidates, materialize_to_storage(candidate_texts.select("set_no", "text"))


def _find_shared_blocks(
    texts: DataFrame, similarity: Similarity, buckets: int
) -> DataFrame:
    """Return, for each ``digest``, the emitted ``blocks`` that another set also emits.

    There is one block for every few words and nearly all are unique, so blocks are shuffled as
    packed binary values by hash bucket, and only the shared ones are expanded into rows.
    """
    # Sort so that a retried task assigns the same salts.
    packed_blocks = texts.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
        partial(_emit_blocks, similarity, buckets), "bucket long, entries binary"
    )
    return (
        packed_blocks.groupBy("bucket")
        .applyInArrow(_find_shared_in_bucket, "digest long, block long")
        .groupBy("digest")
        .agg(F.collect_set("block").alias("blocks"))
    )


def _emit_blocks(
    similarity: Similarity, buckets: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sub_batches = (
        input_batch[chunk]
        for input_batch in parts
        for chunk in batches.iter_chunks(input_batch["text"], _BYTES_PER_SALT)
    )
    for batch in sub_batches:
        seen, entries = set(), []
        for chunk in batches.iter_chunks(batch["text"]):
            sets = similarity.sets(batch["text"][chunk])
            digests, digest_rests = sets.digests()
            is_new = np.zeros(len(digests), bool)
            for i, digest in enumerate(zip(digests.tolist(), digest_rests.tolist())):
                is_new[i] = digest not in seen
                seen.add(digest)
            row_indices, blocks = similarity.blocks(sets)
            entries.append(
                (blocks[is_new[row_indices]], digests[row_indices[is_new[row_indices]]])
            )
        blocks, digests = (np.concatenate(column) for column in zip(*entries))
        yield from batches.iter_record_batches(
            _pack_by_bucket(blocks, digests, buckets)
        )


def _pack_by_bucket(
    blocks: np.ndarray, digests: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack entries into one row per bucket, salting a hot block's overflow into other buckets."""
    salts = batches.hot_key_salts(blocks)
    bucket_ids = (blocks ^ salts) % buckets
    order = np.argsort(bucket_ids)
    entries = np.rec.fromarrays(
        [blocks[order], digests[order], salts[order] > 0], dtype=_ENTRY
    )
    nonempty_buckets, counts = np.unique(bucket_ids, return_counts=True)
    offsets = batches.lengths_to_offsets(counts) * _ENTRY.itemsize
    packed_entries = batches.byte_strings(
        np.frombuffer(entries.tobytes(), np.uint8), offsets
    )
    return pa.record_batch(
        {"bucket": nonempty_buckets, "entries": packed_entries.cast(pa.binary())}
    )


def _find_shared_in_bucket(packs: pa.Table) -> pa.Table:
    entries = batches.text_bytes(packs["entries"].combine_chunks())[0].view(_ENTRY)
    order = np.argsort(entries["block"])
    blocks, digests, is_salted = (entries[name][order] for name in _ENTRY.names)
    same_block = blocks[1:] == blocks[:-1]
    block_indices = batches.lengths_to_offsets(~same_block)
    is_shared = np.zeros(len(blocks), bool)
    is_shared[block_indices[1:][same_block & (digests[1:] != digests[:-1])]] = True
    keep_mask = is_salted | is_shared[block_indices]
    return pa.table({"digest": digests[keep_mask], "block": blocks[keep_mask]})


def _assign_cells(candidates: DataFrame) -> DataFrame:
    """Hash-partition the sets of each ``home`` into as many ``cell`` values as their size requires."""
    cell_capacity = int(
        candidates.sparkSession.conf.get(CELL_SETS_SETTING, str(DEFAULT_CELL_SETS))
    )
    total_units = F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_SET_UNIT))
    df = with_group_aggregates(
        candidates, ["home"], cells=F.ceil(total_units / cell_capacity)
    )
    cell = F.xxhash64("home", F.pmod(F.xxhash64("set_no"), "cells"))
    return df.withColumn("cell", cell).drop("group_size", "cells")


def _plan_intra_cell_comparisons(candidates: DataFrame) -> DataFrame:
    """Plan one comparison per cell, adding the ``host`` to all cells of a ``home`` to connect them."""
    set_and_host = F.explode(F.array("set_no", "host")).alias("set_no")
    return candidates.select(
        set_and_host, "cell", F.col("cell").alias("other_cell")
    ).distinct()


def _plan_cross_cell_comparisons(candidates: DataFrame) -> DataFrame:
    """Plan one comparison per pair of cells in which sets with a different ``group`` share a probe.

    Sets with such a probe are reassigned to new cells keyed by the largest group they share a probe
    with, keeping that group's members separate from non-members, so each block spans few cells. For
    a given block, the cells of its main group are compared only with cells containing a non-member
    (``outsider``).

    A set is included only in the comparisons that one of its own probes requires. For short texts
    with a common line, a full cell is compared with a growing number of small cells, and each of
    those comparisons needs only a few of its sets.
    """
    probes = candidates.withColumn("block", F.explode("probes")).drop(
        "probes", "home", "host"
    )
    is_non_member = (F.col("group") != F.col("main.group")).alias("outsider")
    unresolved_sets = materialize_to_storage(
        salted_join(probes, _find_unresolved_blocks(probes), ["block"])
        .groupBy("set_no", "n_shingles", "group")
        .agg(
            F.max("main").alias("main"),
            F.collect_list(F.struct("block", is_non_member)).alias("open"),
        )
        .withColumn("home", F.xxhash64("main.group", is_non_member))
    )
    members = materialize_to_storage(
        _assign_cells(unresolved_sets).select("set_no", "cell", "open")
    )
    cell_blocks = materialize_to_storage(
        members.select("cell", F.inline("open")).distinct()
    )
    matching_flags = F.explode(F.array(F.lit(True), ~F.col("outsider"))).alias(
        "outsider"
    )
    other_cell_blocks = cell_blocks.select(
        "block", matching_flags, F.col("cell").alias("other_cell")
    ).distinct()
    cell_pairs = (
        salted_join(cell_blocks, other_cell_blocks, ["block", "outsider"])
        .groupBy("cell", "other_cell")
        .agg(F.collect_list(F.xxhash64("block", "outsider")).alias("called_by"))
    )
    probe_hashes = F.transform(
        "open", lambda probe: F.xxhash64(probe["block"], probe["outsider"])
    )
    return (
        spread(members.select("set_no", "cell", probe_hashes.alias("calls")), "cell")
        .join(cell_pairs, "cell")
        .where(F.arrays_overlap("calls", "called_by"))
        .select("cell", "set_no", "other_cell")
    )


def _find_unresolved_blocks(probes: DataFrame) -> DataFrame:
    """Return blocks that span multiple groups and multiple cells, with their largest group (``main``)."""
    cell_bounds = F.min("cell").alias("least"), F.max("cell").alias("greatest")
    is_unresolved = (F.count("*") > 1) & (F.min("least") < F.max("greatest"))
    return materialize_to_storage(
        probes.groupBy("block", "group")
        .agg(F.count("*").alias("sets"), *cell_bounds)
        .groupBy("block")
        .agg(
            F.max(F.struct("sets", "group")).alias("main"),
            is_unresolved.alias("is_open"),
        )
        .where("is_open")
    )


def _compare_cell_pairs(
    assignments: DataFrame, texts: DataFrame, similarity: Similarity, spanning: bool
) -> DataFrame:
    """Return the similarity edges between sets assigned to the same pair of cells."""

    def find_edges(candidates: pa.Table) -> pa.Table:
        # Sort so that a retried task picks the same spanning edges.
        candidates = candidates.sort_by("set_no")
        set_numbers = candidates["set_no"].to_pylist()
        cell_ids = candidates["cell"].to_numpy()
        matches = similarity.links(
            candidates["text"].combine_chunks(), cell_ids, spanning
        )
        edges = [
            (set_numbers[min(a, b)], set_numbers[max(a, b)], score)
            for a, b, score in matches
        ]
        edge_type = pa.struct(
            {"low": pa.int64(), "high": pa.int64(), "similarity": pa.float64()}
        )
        return pa.Table.from_struct_array(pa.array(edges, edge_type))

    cell_pair_key = F.xxhash64(
        F.least("cell", "other_cell"), F.greatest("cell", "other_cell")
    )
    assigned_texts = assignments.join(texts, "set_no").select(
        cell_pair_key.alias("meeting"), "set_no", "cell", "text"
    )
    return (
        spread(assigned_texts, "meeting")
        .groupBy("meeting")
        .applyInArrow(find_edges, _LINKS)
    )
