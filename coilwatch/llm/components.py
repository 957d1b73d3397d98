"""Connected components of a graph with integer nodes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwatch.llm import batches
from coilwatch.llm.frames import materialize_to_storage
from coilwatch.operators.groups import build_star_forest
from coilwatch.operators.skew import get_max_group_rows


def connected_components(df: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with the minimum node id in its component as ``least``.

    The first two columns are the edge endpoints. Each task first contracts a bounded partition of
    edges into stars, which saves most of the iterations needed to merge stars across partitions.
    """
    node_cols = df.columns[:2]
    edges_df = df.select(
        F.least(*node_cols).alias("low"), F.greatest(*node_cols).alias("high")
    )
    edges_df = materialize_to_storage(edges_df.where("low < high"))
    num_partitions = 1 + edges_df.count() // get_max_group_rows(df.sparkSession)
    contracted_df = edges_df.repartition(num_partitions).mapInArrow(
        _contract_edges, "low long, high long"
    )
    stars_df = build_star_forest(materialize_to_storage(contracted_df))
    roots_df = stars_df.select("low", "low").distinct()
    return stars_df.select("high", "low").union(roots_df).toDF("node", "least")


def _contract_edges(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars using union-find by minimum root, with path compression."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in parts
    ]
    if not endpoints:
        return
    nodes, edges = np.unique(np.hstack(endpoints), return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots_differ := roots[edges[0]] != roots[edges[1]]).any():
        edges = roots[edges[:, roots_differ]]
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_leaf = nodes[roots] != nodes
    stars = pa.record_batch({"low": nodes[roots[is_leaf]], "high": nodes[is_leaf]})
    yield from batches.iter_record_batches(stars)
