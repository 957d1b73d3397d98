"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than its diameter.
No step collects a node's adjacency list, so joins on high-degree nodes can be salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwatch.operators.skew import salted_join
from coilwatch.session import materialize


def find_connected_groups(
    tickers: DataFrame, pairs: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return each ticker's component ID (its minimum ticker), component size and degree.

    ``pairs`` must contain each edge once, with ``ticker_a < ticker_b``. If given, the ``weight``
    column is the number of tickers a node represents. Those tickers are treated as adjacent to
    each other and to all of the node's neighbours.
    """
    node_weight = F.col(weight) if weight else F.lit(1)
    nodes = tickers.select("ticker", node_weight.cast("bigint").alias("weight"))
    edges = materialize(pairs.selectExpr("ticker_a as low", "ticker_b as high"))
    weighted_edges = salted_join(
        _symmetrize_edges(edges), nodes.toDF("neighbour", "weight"), ["neighbour"]
    )
    degrees = (
        weighted_edges.groupBy("node").agg(F.sum("weight")).toDF("ticker", "links")
    )
    members = materialize(
        nodes.join(
            build_star_forest(edges).withColumnRenamed("high", "ticker"),
            "ticker",
            "left",
        )
        .join(degrees, "ticker", "left")
        .withColumn("group_ticker", F.coalesce("low", "ticker"))
        .withColumn("links", F.expr("coalesce(links, 0) + weight - 1"))
    )
    sizes = members.groupBy("group_ticker").agg(F.sum("weight").alias("group_size"))
    members_with_size = salted_join(members, sizes, ["group_ticker"])
    return members_with_size.select("ticker", "group_ticker", "group_size", "links")


def build_star_forest(edges: DataFrame) -> DataFrame:
    """Connect each node (``high``) directly to the minimum node of its component (``low``).

    ``edges`` must be materialized and satisfy ``low < high``. Root nodes get no row of their own.
    """
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward_edges = edges.selectExpr("low as node", "high as neighbour")
    return forward_edges.unionByName(
        edges.selectExpr("high as node", "low as neighbour")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    joined = salted_join(edges, min_neighbours, ["low"], "left")
    return joined.selectExpr("coalesce(least, low) as low", "high").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = salted_join(edges, min_neighbours, ["high"])
    return joined.selectExpr(
        "least as low", "if(low = least, high, low) as high"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    has_smaller_neighbour = F.min("neighbour") < F.col("node")
    is_unconverged = has_smaller_neighbour & (F.count("*") > 1)
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_unconverged.alias("open"))
        .where("open")
        .isEmpty()
    )
