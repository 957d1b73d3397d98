"""Cluster chart shapes with MLlib's k-means."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwatch.functions.literals import doubles, create_literal_df
from coilwatch.operators.skew import salted_join
from coilwatch.operators.vectors import distance
from coilwatch.session import materialize

NUM_CLUSTERS = 8
NUM_RESTARTS = 3

_MAX_ITERATIONS = 40
_CENTRE_TOLERANCE = 0.05
_SHAPES_PER_PARTITION = 20_000


def assign_clusters(
    shapes: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    num_restarts: int = NUM_RESTARTS,
) -> DataFrame:
    """Add a 1-based ``cluster_no``, ordered by each cluster's alphabetically first ticker.

    No cluster is empty, and identical shapes share a cluster. K-means initialization samples per
    partition, so partitioning depends only on the data to keep results reproducible anywhere.
    """
    num_partitions = max(1, math.ceil(shapes.count() / _SHAPES_PER_PARTITION))
    distinct_shapes = materialize(
        shapes.groupBy("vector")
        .agg(F.min("ticker").alias("first_ticker"), F.count("*").alias("copies"))
        .repartition(num_partitions, "first_ticker")
        .sortWithinPartitions("first_ticker")
    )
    if distinct_shapes.count() <= num_clusters:
        labelled_shapes = distinct_shapes.withColumn("label", F.col("first_ticker"))
    else:
        labelled_shapes = _fit_cluster_labels(
            distinct_shapes, num_clusters, num_restarts
        )
    representatives = (
        labelled_shapes.groupBy("label")
        .agg(F.min("first_ticker").alias("leader"))
        .collect()
    )
    sorted_representatives = sorted(representatives, key=lambda row: row.leader)
    mapping_rows = [
        {"label": row.label, "cluster_no": cluster_no}
        for cluster_no, row in enumerate(sorted_representatives, start=1)
    ]
    label_mapping = create_literal_df(
        shapes.sparkSession, mapping_rows, "label string, cluster_no int"
    )
    assignments = labelled_shapes.join(F.broadcast(label_mapping), "label").select(
        "vector", "cluster_no"
    )
    return materialize(salted_join(shapes, assignments, ["vector"]))


def cluster_means(assignments: DataFrame) -> DataFrame:
    """Return ``cluster_no``, ``cluster_size`` and the centroid ``mean_shape`` for each cluster.

    Sums use decimal arithmetic so the result does not depend on row order.
    """
    mean = F.sum(F.col("col").cast("decimal(18, 15)")).cast("double") / F.count("*")
    return (
        assignments.select("cluster_no", F.posexplode("vector"))
        .groupBy("cluster_no", "pos")
        .agg(F.count("*").alias("cluster_size"), mean.alias("mean"))
        .groupBy("cluster_no", "cluster_size")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias(
                "mean_shape"
            )
        )
    )


def with_distance_to_mean(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each ticker's cluster, cluster size and distance to the centroid."""
    return assignments.join(F.broadcast(centroids), "cluster_no").select(
        "ticker",
        "cluster_no",
        "cluster_size",
        distance("vector", "mean_shape").alias("distance"),
    )


def _fit_cluster_labels(
    distinct_shapes: DataFrame, num_clusters: int, num_restarts: int
) -> DataFrame:
    """Label shapes with the lowest-cost k-means run, then fill empty clusters with outliers."""
    points = distinct_shapes.withColumn("features", array_to_vector("vector"))
    kmeans = KMeans(
        k=num_clusters,
        weightCol="copies",
        maxIter=_MAX_ITERATIONS,
        tol=_CENTRE_TOLERANCE,
    )
    models = kmeans.fit(points, [{kmeans.seed: seed} for seed in range(num_restarts)])
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    labelled_shapes = best_model.transform(points).withColumn(
        "label", F.format_string("mean %d", "prediction")
    )

    representatives = labelled_shapes.groupBy("label").agg(
        F.min("first_ticker").alias("leader")
    )
    representative_tickers = [row.leader for row in representatives.collect()]
    if len(representative_tickers) == num_clusters:
        return labelled_shapes
    centroid = F.array(*map(doubles, best_model.clusterCenters()))[F.col("prediction")]
    outliers = (
        labelled_shapes.where(~F.col("first_ticker").isin(representative_tickers))
        .orderBy(distance("vector", centroid).desc(), "first_ticker")
        .select("first_ticker")
        .take(num_clusters - len(representative_tickers))
    )
    is_outlier = F.col("first_ticker").isin([row.first_ticker for row in outliers])
    singleton_label = F.format_string("shape %s", "first_ticker")
    return labelled_shapes.withColumn(
        "label", F.when(is_outlier, singleton_label).otherwise(F.col("label"))
    )
