"""Approximate nearest neighbour search over chart shapes using an inverted file (IVF) index.

Each shape is assigned to the cell of its nearest centroid and probes the cells of its nearest few.
Centroids are sampled from the shapes, so dense regions get more cells, and there are enough of them
to keep a typical cell under a fixed size. When there are too many centroids for a brute-force
comparison, they are searched recursively through their own IVF index. Oversized cells are split
into blocks, never truncated.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coilwatch.operators.skew import spread, salted_join
from coilwatch.operators.vectors import to_arrow_list_array, as_matrix
from coilwatch.session import materialize, stage

DEFAULT_NUM_NEIGHBOURS = 5
DEFAULT_NUM_PROBES = 12
BLOCK_ROWS = 2_000

_SHAPES_PER_CELL = 256
_MATMUL_BATCH_ROWS = 512


def find_nearest_shapes(
    shapes: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBOURS,
    num_probes: int = DEFAULT_NUM_PROBES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each ticker's ``k`` nearest neighbours in its probed cells, by exact distance."""
    # Among duplicate vectors, only the first k + 1 by ticker can be selected as a neighbour.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("ticker"))
    ranked = shapes.withColumn("copy_no", duplicate_rank)
    candidates = materialize(ranked.where(F.col("copy_no") <= k + 1))
    # Each cell contains its centroid, so k + 1 probes always find enough neighbours.
    return _find_nearest_neighbours(
        shapes, candidates, k, max(num_probes, k + 1), block_rows
    )


def _find_nearest_neighbours(
    shapes: DataFrame, candidates: DataFrame, k: int, num_probes: int, block_rows: int
) -> DataFrame:
    """Find each shape's ``k`` nearest neighbours among ``candidates``, excluding self-matches."""
    assigned = materialize(
        _assign_cells(shapes, _sample_centroids(candidates), num_probes, block_rows)
    )
    queries = assigned.select("ticker", "vector", F.explode("cells").alias("cell"))
    indexed_candidates = assigned.join(
        candidates.select("ticker"), "ticker", "left_semi"
    ).select("ticker", "vector", F.get("cells", 0).alias("cell"))
    block_pair_key = ["cell", "seeker_block", "resident_block"]
    matches = (
        _build_block_pairs(queries, indexed_candidates, block_rows)
        .transform(spread, *block_pair_key)
        .groupBy(*block_pair_key)
        .applyInArrow(
            lambda block_pair: _match_block_pair(block_pair, k),
            "ticker string, match_ticker string, distance double",
        )
    )
    match_no = F.row_number().over(
        Window.partitionBy("ticker").orderBy("distance", "match_ticker")
    )
    ranked = matches.select(
        "ticker", match_no.alias("match_no"), "match_ticker", "distance"
    )
    return ranked.where(F.col("match_no") <= k)


def _sample_centroids(candidates: DataFrame) -> DataFrame:
    """Sample distinct shapes by hash, always including the one with the smallest hash."""
    distinct_shapes = candidates.where(F.col("copy_no") == 1)
    num_shapes = max(distinct_shapes.count(), 1)
    sample_fraction = max(2 / math.sqrt(num_shapes), 1 / _SHAPES_PER_CELL)
    scaled_hash = F.xxhash64(F.lit(num_shapes), "ticker") / 2.0**64 + 0.5
    (min_hash,) = distinct_shapes.agg(F.min(scaled_hash)).first()
    return materialize(
        distinct_shapes.where(scaled_hash <= max(sample_fraction, min_hash or 0))
    )


def _assign_cells(
    shapes: DataFrame, centroids: DataFrame, num_probes: int, block_rows: int
) -> DataFrame:
    """Add ``cells``, the nearest centroids by distance. A centroid's own cell comes first."""
    if centroids.count() > block_rows:
        self_matches = centroids.selectExpr(
            "ticker", "0 as match_no", "ticker as match_ticker"
        )
        matches = self_matches.union(
            _find_nearest_neighbours(
                shapes, centroids, num_probes, num_probes, block_rows
            ).drop("distance")
        )
        cells = F.sort_array(F.collect_list(F.struct("match_no", "match_ticker")))[
            "match_ticker"
        ]
        return shapes.join(
            matches.groupBy("ticker").agg(cells.alias("cells")), "ticker"
        )

    centroid_table = centroids.select("ticker", "vector").toArrow().sort_by("ticker")
    centroids_bc = shapes.sparkSession.sparkContext.broadcast(centroid_table)

    def append_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroid_vectors = as_matrix(centroids_bc.value)
        centroid_tickers = centroids_bc.value["ticker"].combine_chunks()
        for batch in batches:
            for start in range(0, batch.num_rows, _MATMUL_BATCH_ROWS):
                chunk = batch.slice(start, _MATMUL_BATCH_ROWS)
                ranking_distances = _ranking_distances(
                    as_matrix(chunk), centroid_vectors
                )
                ranking_distances[
                    _find_self_matches(chunk["ticker"], centroid_tickers)
                ] = -np.inf
                yield chunk.append_column(
                    "cells",
                    to_arrow_list_array(
                        _smallest_k_indices(ranking_distances, num_probes)
                    ),
                )

    schema = "ticker string, vector array<double>, cells array<bigint>"
    return shapes.mapInArrow(append_cells, schema)


def _build_block_pairs(
    queries: DataFrame, candidates: DataFrame, block_rows: int
) -> DataFrame:
    """Split both sides of each cell into blocks, replicating rows per block of the other side."""
    is_query = F.col("seeks")
    combined = queries.withColumn("seeks", F.lit(True)).unionByName(
        candidates.withColumn("seeks", F.lit(False))
    )
    block_counts = combined.groupBy("cell").agg(
        F.greatest(F.ceil(F.count_if(is_query) / block_rows), F.lit(1)).alias(
            "seeker_blocks"
        ),
        F.greatest(F.ceil(F.count_if(~is_query) / block_rows), F.lit(1)).alias(
            "resident_blocks"
        ),
    )
    combined = salted_join(combined, stage(block_counts), ["cell"])
    for side, is_own_side in (("seeker", is_query), ("resident", ~is_query)):
        num_blocks = F.col(f"{side}_blocks")
        hashed_block = F.array(F.pmod(F.xxhash64("ticker"), num_blocks))
        all_blocks = F.sequence(F.lit(0), num_blocks - 1)
        combined = combined.withColumn(
            f"{side}_block",
            F.explode(F.when(is_own_side, hashed_block).otherwise(all_blocks)),
        )
    return combined.drop("seeker_blocks", "resident_blocks")


def _match_block_pair(block_pair: pa.Table, k: int) -> pa.Table:
    queries = block_pair.filter(block_pair["seeks"])
    candidates = block_pair.filter(pc.invert(block_pair["seeks"])).sort_by("ticker")
    query_idx = candidate_idx = np.empty(0, dtype=np.int64)
    distances = np.empty(0)
    if queries.num_rows and candidates.num_rows:
        query_vectors = as_matrix(queries)
        candidate_vectors = as_matrix(candidates)
        ranking_distances = _ranking_distances(query_vectors, candidate_vectors)
        ranking_distances[
            _find_self_matches(queries["ticker"], candidates["ticker"].combine_chunks())
        ] = np.inf
        nearest_idx = _smallest_k_indices(ranking_distances, k)
        query_idx, rank_idx = np.nonzero(
            np.take_along_axis(ranking_distances, nearest_idx, axis=1) < np.inf
        )
        candidate_idx = nearest_idx[query_idx, rank_idx]
        distances = np.linalg.norm(
            query_vectors[query_idx] - candidate_vectors[candidate_idx], axis=1
        )
    return pa.table(
        {
            "ticker": queries["ticker"].take(query_idx),
            "match_ticker": candidates["ticker"].take(candidate_idx),
            "distance": distances,
        }
    )


def _ranking_distances(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return squared distances minus each query's squared norm, which preserves the ranking."""
    return (candidates * candidates).sum(axis=1) - 2 * queries @ candidates.T


def _find_self_matches(
    query_tickers: pa.Array, candidate_tickers: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    candidate_idx = (
        pc.index_in(query_tickers, value_set=candidate_tickers).fill_null(-1).to_numpy()
    )
    return np.flatnonzero(candidate_idx >= 0), candidate_idx[candidate_idx >= 0]


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest values, smallest first."""
    k = min(k, values.shape[1])
    indices = np.argpartition(values, k - 1, axis=1)[:, :k]
    order = np.argsort(np.take_along_axis(values, indices, axis=1), axis=1)
    return np.take_along_axis(indices, order, axis=1)
