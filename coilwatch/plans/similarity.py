"""Jobs that find tickers with correlated returns or similar chart shapes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilwatch.functions.literals import doubles
from coilwatch.operators import clusters, correlation, neighbours, vectors
from coilwatch.operators.factors import leading_factors, loadings
from coilwatch.operators.membership import get_current_members
from coilwatch.plans import inputs
from coilwatch.session import resolve_output_dir
from coilwatch.settings import CHART_BARS, DEFAULTS, ScreenSettings
from coilwatch.sources.outputs import write_table


def correlated_pairs(
    spark: SparkSession, data_dir: str, *, settings: ScreenSettings = DEFAULTS
) -> DataFrame:
    """Find ticker pairs across the market with correlated daily returns over the last year.

    Reported correlations are exact and at least 0.7. Candidates come from locality-sensitive
    hashing: recall is about 99% at a correlation of 0.8, higher above that and lower below it.
    """
    _, returns = _load_return_vectors(spark, data_dir, settings)
    return correlation.find_market_pairs(returns)


def comovement_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = correlation.CORRELATION_THRESHOLD,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Group correlated index members into connected components, each effectively one exposure."""
    _, returns = _load_return_vectors(spark, data_dir, settings)
    members = get_current_members(inputs.load_constituents(spark, data_dir))
    return correlation.find_index_groups(returns, members, threshold)


def return_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Extract the top three common factors of daily returns and return each equity's loadings.

    The factor values for each session are written to ``factor_series``.
    """
    sessions, returns = _load_return_vectors(spark, data_dir, settings)
    factors = leading_factors(returns)
    factor_columns = [
        F.get(doubles(factor), F.col("slot")).alias(f"factor_{number}")
        for number, factor in enumerate(factors, start=1)
    ]
    path = f"{resolve_output_dir(spark, output_dir)}/factor_series"
    write_table(sessions.select("bar_date", *factor_columns), path)
    return loadings(returns, factors)


def similar_charts(
    spark: SparkSession,
    data_dir: str,
    *,
    num_neighbours: int = neighbours.DEFAULT_NUM_NEIGHBOURS,
    chart_bars: int = CHART_BARS,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Find each equity's nearest neighbours by recent chart shape.

    Distances are exact, but the search is approximate and may miss a slightly closer neighbour.
    """
    shapes = vectors.build_chart_shapes(
        inputs.bars(spark, data_dir), settings.benchmark, chart_bars
    )
    return neighbours.find_nearest_shapes(shapes, num_neighbours)


def chart_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    num_clusters: int = clusters.NUM_CLUSTERS,
    chart_bars: int = CHART_BARS,
    settings: ScreenSettings = DEFAULTS,
) -> DataFrame:
    """Cluster recent charts by shape, such as bases, uptrends and downtrends.

    The cluster centroids are written to ``cluster_shapes``.
    """
    shapes = vectors.build_chart_shapes(
        inputs.bars(spark, data_dir), settings.benchmark, chart_bars
    )
    assignments = clusters.assign_clusters(shapes, num_clusters)
    path = f"{resolve_output_dir(spark, output_dir)}/cluster_shapes"
    centroids = write_table(clusters.cluster_means(assignments), path)
    return clusters.with_distance_to_mean(assignments, centroids)


def _load_return_vectors(
    spark: SparkSession, data_dir: str, settings: ScreenSettings
) -> tuple[DataFrame, DataFrame]:
    bars = inputs.bars(spark, data_dir)
    sessions = vectors.get_recent_sessions(bars, settings.benchmark)
    return sessions, vectors.build_return_vectors(bars, sessions, settings.benchmark)
