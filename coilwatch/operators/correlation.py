"""Similarity search for highly correlated pairs of return vectors.

Correlations are computed by matrix multiplication within each task, and only pairs that meet the
threshold are emitted. Buckets too large for one task are split into tiles rather than truncated.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilwatch.operators.groups import find_connected_groups
from coilwatch.operators.skew import spread, salted_join
from coilwatch.operators.vectors import to_arrow_list_array, as_matrix
from coilwatch.session import materialize

CORRELATION_THRESHOLD = 0.7
HIGH_RECALL_CORRELATION = 0.8
MISS_RATE = 0.002
BLOCK_ROWS = 2_000

_BUCKET_ROWS = 256
_MIN_BITS = 2
_SIGNATURE_BITS = 512
_TILE_KEY = ["low_block", "high_block"]
_SET_HASH_COLUMNS = ["half_1", "half_2"]
_LEADING_INDEXES = 8


@dataclass(frozen=True)
class LshBands:
    """LSH banding scheme with ``count`` bands, each sampling ``bits`` signature bits."""

    count: int
    bits: int

    @property
    def picks(self) -> np.ndarray:
        """The signature bit positions sampled by each band."""
        return np.random.default_rng(1).integers(
            _SIGNATURE_BITS, size=(self.count, self.bits)
        )

    def keys(self, signature_bits: np.ndarray) -> np.ndarray:
        """Return one bucket key per band for each row of signature bits."""
        return signature_bits[:, self.picks] @ (
            1 << np.arange(self.bits, dtype=np.int64)
        )


def find_pairs_in_buckets(
    members: DataFrame,
    vectors: DataFrame,
    bucket_cols: Sequence[str],
    threshold: float,
    block_rows: int = BLOCK_ROWS,
    bands: LshBands | None = None,
) -> DataFrame:
    """Return the pairs that share a bucket and have a correlation of at least ``threshold``.

    ``members`` should be materialized. With ``bands``, a pair is emitted only for the first band
    in which it collides. If ``members`` has an ``earlier`` column, pairs that share one of those
    buckets are skipped, since the earlier bucket emits them.
    """

    def compute_exact_pairs(tile: pa.Table) -> pa.Table:
        left, right, products = _find_pairs_above_threshold(
            tile, as_matrix(tile), threshold, bands
        )
        tickers = {"a": tile["ticker"].take(left), "b": tile["ticker"].take(right)}
        return pa.table({**tickers, "correlation": np.minimum(products, 1.0)})

    tiles = _assign_tiles(members, bucket_cols, block_rows).join(vectors, "ticker")
    pairs = _apply_per_tile(
        tiles,
        bucket_cols,
        compute_exact_pairs,
        "a string, b string, correlation double",
    )
    return pairs.selectExpr(
        "least(a, b) as ticker_a", "greatest(a, b) as ticker_b", "correlation"
    )


def find_market_pairs(
    vectors: DataFrame,
    threshold: float = CORRELATION_THRESHOLD,
    high_recall_correlation: float = HIGH_RECALL_CORRELATION,
    miss_rate: float = MISS_RATE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find correlated pairs across all vectors using random-hyperplane LSH (Charikar, 2002).

    Only the 64-byte signatures are replicated to every band. A full vector is joined only to the
    buckets where its signature has a candidate match. Key length grows with the number of vectors
    to keep buckets small. The band count and the signature similarity cutoff are each tuned for a
    false negative rate of about ``miss_rate`` at ``high_recall_correlation``.
    """
    bit_match_prob = 1 - math.acos(high_recall_correlation) / math.pi
    bits = math.ceil(math.log2(max(vectors.count() / _BUCKET_ROWS, 2**_MIN_BITS)))
    bands = LshBands(math.ceil(math.log(miss_rate, 1 - bit_match_prob**bits)), bits)
    std_error = math.sqrt(bit_match_prob * (1 - bit_match_prob) / _SIGNATURE_BITS)
    min_match_fraction = bit_match_prob + NormalDist().inv_cdf(miss_rate) * std_error
    min_dot_product = (2 * min_match_fraction - 1) * _SIGNATURE_BITS

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch)
            planes = np.random.default_rng(0).standard_normal(
                (matrix.shape[1], _SIGNATURE_BITS)
            )
            signature_bits = matrix @ planes > 0
            signature = to_arrow_list_array(
                np.packbits(signature_bits, axis=1).view(np.int64)
            )
            keys = to_arrow_list_array(bands.keys(signature_bits))
            yield pa.record_batch(
                {"ticker": batch["ticker"], "signature": signature, "keys": keys}
            )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        sign_matrix = _unpack_signatures(tile).astype(np.float32) * 2 - 1
        left, right, _ = _find_pairs_above_threshold(
            tile, sign_matrix, min_dot_product, bands
        )
        return tile.take(np.union1d(left, right)).drop_columns(["block", *_TILE_KEY])

    signature_schema = "ticker string, signature array<bigint>"
    bucket_cols = ["band", "key"]
    signatures = materialize(
        vectors.mapInArrow(
            compute_signatures, f"{signature_schema}, keys array<bigint>"
        )
    )
    bucketed = signatures.select(
        "ticker", "signature", F.posexplode("keys").alias(*bucket_cols)
    )
    tiles = _assign_tiles(bucketed, bucket_cols, block_rows)
    candidates = _apply_per_tile(
        tiles,
        bucket_cols,
        filter_candidates,
        f"{signature_schema}, band int, key bigint",
    )
    members = materialize(candidates.distinct())
    return find_pairs_in_buckets(
        members, vectors, bucket_cols, threshold, block_rows, bands
    )


def find_index_groups(
    vectors: DataFrame, members: DataFrame, threshold: float = CORRELATION_THRESHOLD
) -> DataFrame:
    """Find the connected components of the pairs from ``find_index_pairs``.

    Duplicate tickers are collapsed into one weighted node instead of being compared pairwise.
    """
    if threshold > 1:
        raise ValueError("no correlation is above 1")
    members = materialize(members)
    duplicate_groups = with_duplicate_groups(vectors, members)
    representatives = duplicate_groups.where("ticker = first_twin").select(
        "ticker", "twins"
    )
    deduped_members = salted_join(members, representatives.select("ticker"), ["ticker"])
    groups = find_connected_groups(
        representatives,
        find_index_pairs(vectors, deduped_members, threshold),
        weight="twins",
    )
    groups = groups.withColumnRenamed("ticker", "first_twin")
    return salted_join(duplicate_groups, groups, ["first_twin"]).drop(
        "first_twin", "twins"
    )


def with_duplicate_groups(vectors: DataFrame, members: DataFrame) -> DataFrame:
    """Map each ticker to its duplicate group's representative ``first_twin`` and size ``twins``.

    Duplicates have the same vector and index memberships, compared by a 128-bit hash, so they are
    adjacent to each other and share all other neighbours. The size includes the ticker itself.
    A ticker that belongs to no index is never treated as a duplicate.
    """
    index_hashes = members.groupBy("ticker").agg(*_set_hash("index_name"))
    non_member_ticker = F.when(F.col(_SET_HASH_COLUMNS[0]).isNull(), F.col("ticker"))
    hash_exprs = (
        F.xxhash64(F.lit(name), name, non_member_ticker, "vector").alias(name)
        for name in _SET_HASH_COLUMNS
    )
    hashed = materialize(
        vectors.join(index_hashes, "ticker", "left").select("ticker", *hash_exprs)
    )
    group_stats = hashed.groupBy(*_SET_HASH_COLUMNS).agg(F.min("ticker"), F.count("*"))
    duplicate_groups = salted_join(
        hashed,
        group_stats.toDF(*_SET_HASH_COLUMNS, "first_twin", "twins"),
        _SET_HASH_COLUMNS,
    )
    return materialize(duplicate_groups.drop(*_SET_HASH_COLUMNS))


def find_index_pairs(
    vectors: DataFrame, members: DataFrame, threshold: float = CORRELATION_THRESHOLD
) -> DataFrame:
    """Return ``ticker_a`` and ``ticker_b`` for every correlated pair that shares an index.

    The search is exact. Indexes with identical members are first deduplicated by a 128-bit hash.
    """
    members = materialize(members)
    member_hashes = members.groupBy("index_name").agg(
        *_set_hash("ticker"), F.count("*").alias("size")
    )
    deduped_indexes = member_hashes.groupBy(*_SET_HASH_COLUMNS, "size").agg(
        F.min("index_name").alias("index_name")
    )
    members = with_earlier_indexes(
        materialize(salted_join(members, deduped_indexes, ["index_name"]))
    )
    pairs = find_pairs_in_buckets(
        materialize(members), vectors, ["index_name"], threshold
    )
    return pairs.select("ticker_a", "ticker_b").distinct()


def with_earlier_indexes(members: DataFrame) -> DataFrame:
    """Return each membership with the ticker's higher-ranked indexes in ``earlier``.

    Indexes are ranked by descending ``size``, then name, so that a pair is emitted only for the
    first index it shares. Only a ticker's top few indexes are listed, to bound row size; a pair
    that shares none of them may be emitted more than once. ``members`` should be materialized.
    """
    size_window = Window.partitionBy("ticker").orderBy(F.desc("size"), "index_name")
    top_indexes = (
        members.withColumn("place", F.row_number().over(size_window))
        .where(F.col("place") <= _LEADING_INDEXES)
        .groupBy("ticker")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "index_name"))).alias(
                "leading"
            )
        )
        .withColumn("leading", F.col("leading.index_name"))
    )
    position = F.array_position("leading", F.col("index_name")).cast("int")
    earlier_indexes = F.when(
        position > 0, F.slice("leading", 1, position - 1)
    ).otherwise(F.col("leading"))
    joined = salted_join(members, top_indexes, ["ticker"])
    return joined.select("index_name", "ticker", earlier_indexes.alias("earlier"))


def _set_hash(column: str) -> list[Column]:
    return [
        F.bit_xor(F.xxhash64(F.lit(name), column)).alias(name)
        for name in _SET_HASH_COLUMNS
    ]


def _assign_tiles(
    members: DataFrame, bucket_cols: Sequence[str], block_rows: int
) -> DataFrame:
    """Hash-partition buckets into blocks and replicate rows to every tile that has their block."""
    oversized_buckets = (
        members.groupBy(*bucket_cols)
        .agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        .where(F.col("blocks") > 1)
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    return (
        members.join(oversized_buckets, list(bucket_cols), "left")
        .withColumn("block", F.pmod(F.xxhash64("ticker"), num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .drop("blocks", "other")
    )


def _apply_per_tile(
    tiles: DataFrame,
    bucket_cols: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    return (
        spread(tiles, *bucket_cols, *_TILE_KEY)
        .groupBy(*bucket_cols, *_TILE_KEY)
        .applyInArrow(func, schema)
    )


def _unpack_signatures(tile: pa.Table) -> np.ndarray:
    return np.unpackbits(as_matrix(tile, "signature").view(np.uint8), axis=1)


def _shares_earlier_bucket(tile: pa.Table) -> np.ndarray:
    """Return a boolean matrix marking the row pairs that share an ``earlier`` bucket."""
    earlier_buckets = tile["earlier"].combine_chunks()
    exploded = pa.table(
        {
            "bucket": earlier_buckets.flatten(),
            "row": earlier_buckets.value_parent_indices(),
        }
    )
    buckets = exploded.group_by("bucket", use_threads=False).aggregate(
        [("row", "list")]
    )
    shares_bucket = np.zeros((len(tile), len(tile)), bool)
    for rows in buckets["row_list"].to_pylist():
        shares_bucket[np.ix_(rows, rows)] = True
    return shares_bucket


def _find_pairs_above_threshold(
    tile: pa.Table, matrix: np.ndarray, threshold: float, bands: LshBands | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and dot products of a tile's pairs at or above ``threshold``."""
    low_block, high_block = (tile[name][0].as_py() for name in _TILE_KEY)
    low_rows, high_rows = (
        np.flatnonzero(tile["block"].to_numpy() == block)
        for block in (low_block, high_block)
    )
    products = matrix[low_rows] @ matrix[high_rows].T
    low_idx, high_idx = np.nonzero(products >= threshold)
    left = low_rows[low_idx]
    right = high_rows[high_idx]
    pair_idx = np.flatnonzero((left < right) | (low_block != high_block))
    if "earlier" in tile.column_names and len(pair_idx):
        pair_idx = pair_idx[
            ~_shares_earlier_bucket(tile)[left[pair_idx], right[pair_idx]]
        ]
    if bands and len(pair_idx):
        matched_rows, inverse = np.unique([left, right], return_inverse=True)
        signature_bits = _unpack_signatures(tile.take(matched_rows))
        for bit_positions in bands.picks[: tile["band"][0].as_py()]:
            keys = signature_bits[:, bit_positions] @ (1 << np.arange(bands.bits))
            pair_idx = pair_idx[
                keys[inverse[0, pair_idx]] != keys[inverse[1, pair_idx]]
            ]
            if not len(pair_idx):
                break
    return (
        left[pair_idx],
        right[pair_idx],
        products[low_idx[pair_idx], high_idx[pair_idx]],
    )
