"""Test pairs, groups, factors, neighbours and clusters against brute-force NumPy implementations."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from coilwatch.operators import clusters, correlation, neighbours
from coilwatch.operators.factors import leading_factors
from coilwatch.operators.groups import find_connected_groups
from coilwatch.plans import similarity
from tests.support import run_sql, to_sorted_tuples


def standardize_rows(matrix: np.ndarray) -> np.ndarray:
    return (matrix - matrix.mean(axis=1, keepdims=True)) / matrix.std(
        axis=1, keepdims=True
    )


def load_standardized_series(
    query_name: str, data_dir: str
) -> tuple[list[str], np.ndarray]:
    table = run_sql(query_name, data_dir).sort_by("ticker")
    return table["ticker"].to_pylist(), standardize_rows(
        np.array(table["series"].to_pylist())
    )


def create_vector_df(spark, matrix: np.ndarray):
    tickers = [f"T{i:05}" for i in range(len(matrix))]
    return tickers, spark.createDataFrame(
        pa.table({"ticker": tickers, "vector": list(matrix)})
    )


def find_correlated_pairs(
    tickers: list[str], matrix: np.ndarray, threshold: float
) -> dict[tuple, float]:
    correlations = np.triu(np.corrcoef(matrix), 1)
    return {
        (tickers[a], tickers[b]): correlations[a, b]
        for a, b in np.argwhere(correlations >= threshold)
    }


def connected_components(nodes: list[str], edges: set[tuple]) -> list[tuple]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    degree = {node: sum(node in edge for edge in edges) for node in nodes}
    return [
        (node, min(components[node]), len(components[node]), degree[node])
        for node in sorted(nodes)
    ]


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(others - point, axis=1) for point in points])


def assert_pair_recall(pairs_df, tickers, matrix):
    rows = to_sorted_tuples(pairs_df)
    exact = find_correlated_pairs(tickers, matrix, 0.7)
    assert_allclose([value for *_, value in rows], [exact[a, b] for a, b, _ in rows])
    actual_pairs = {row[:2] for row in rows}
    high_corr_pairs = set(find_correlated_pairs(tickers, matrix, 0.8))
    assert len(actual_pairs) == len(rows)
    assert len(actual_pairs & high_corr_pairs) >= 0.97 * len(high_corr_pairs) > 0


def assert_match_accuracy(matches_df, tickers, matrix):
    exact = pairwise_distances(matrix, matrix)
    ticker_idx = {ticker: i for i, ticker in enumerate(tickers)}
    np.fill_diagonal(exact, np.inf)
    rows = to_sorted_tuples(matches_df)
    k = min(5, len(tickers) - 1)
    assert [row[:2] for row in rows] == [
        (ticker, i + 1) for ticker in tickers for i in range(k)
    ]
    assert len({(row[0], row[2]) for row in rows}) == len(rows)
    distances = np.array([row[3] for row in rows])
    assert_allclose(
        distances,
        [exact[ticker_idx[row[0]], ticker_idx[row[2]]] for row in rows],
        atol=1e-9,
    )
    assert np.mean(distances <= 1.1 * np.sort(exact)[:, :k].ravel() + 1e-9) >= 0.97


def compute_min_cost(matrix: np.ndarray, num_clusters: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(matrix, 1)
        while len(centroids) < num_clusters:
            weights = pairwise_distances(matrix, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(matrix, p=weights / weights.sum())]
            )
        for _ in range(30):
            labels = pairwise_distances(matrix, centroids).argmin(axis=1)
            centroids = np.array(
                [matrix[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append((pairwise_distances(matrix, centroids).min(axis=1) ** 2).sum())
    return min(costs)


def test_correlated_pairs(spark, sample_market):
    pairs_df = similarity.correlated_pairs(spark, sample_market)
    assert_pair_recall(
        pairs_df, *load_standardized_series("return_series", sample_market)
    )


@pytest.mark.parametrize(("copies", "block_rows"), [(0, 2_000), (400, 150)])
def test_lsh_meets_recall_target_near_correlation_threshold(spark, copies, block_rows):
    rng = np.random.default_rng(1)
    shared_signal = np.repeat(rng.normal(size=(400, 250)), 3, axis=0)
    matrix = standardize_rows(
        shared_signal + 0.5 * rng.normal(size=shared_signal.shape)
    ) / np.sqrt(250)
    matrix[:copies] = matrix[0]
    tickers, vectors_df = create_vector_df(spark, matrix)
    assert_pair_recall(
        correlation.find_market_pairs(vectors_df, block_rows=block_rows),
        tickers,
        matrix,
    )


def test_oversized_bucket_is_split_into_blocks_without_losing_pairs(spark):
    matrix = standardize_rows(np.random.default_rng(2).normal(size=(200, 9))) / 3
    tickers, vectors_df = create_vector_df(spark, matrix)
    members_df = vectors_df.selectExpr("ticker", "0 as bucket")
    pairs_df = correlation.find_pairs_in_buckets(
        members_df, vectors_df, ["bucket"], 0.7, block_rows=30
    )
    assert to_sorted_tuples(pairs_df, "ticker_a", "ticker_b") == sorted(
        find_correlated_pairs(tickers, matrix, 0.7)
    )


def test_comovement_groups(spark, sample_market):
    tickers, matrix = load_standardized_series("return_series", sample_market)
    indexes = {ticker: set() for ticker in tickers}
    for membership in run_sql("membership_history", sample_market).to_pylist():
        if membership["valid_to"] is None:
            indexes.setdefault(membership["symbol"] + ".NS", set()).add(
                membership["index_name"]
            )
    edges = {
        (a, b)
        for a, b in find_correlated_pairs(tickers, matrix, 0.7)
        if indexes[a] & indexes[b]
    }
    assert edges
    assert to_sorted_tuples(
        similarity.comovement_groups(spark, sample_market)
    ) == connected_components(tickers, edges)


def test_index_groups_handle_duplicate_vectors_and_overlapping_indexes(splitting_spark):
    rng = np.random.default_rng(5)
    matrix = standardize_rows(rng.normal(size=(90, 9))) / 3
    matrix[::3] = matrix[1]
    tickers, vectors_df = create_vector_df(splitting_spark, matrix)
    is_member = rng.random((90, 60)) < np.linspace(0, 0.3, 90)[:, None]
    is_member[:6], is_member[30:60:3] = False, is_member[80]
    rows = [
        (f"I{index_id}", tickers[ticker_idx])
        for ticker_idx, index_id in np.argwhere(is_member)
    ]
    members_df = splitting_spark.createDataFrame(
        rows, "index_name string, ticker string"
    )
    indexes = dict(zip(tickers, is_member))
    edges = {
        (a, b)
        for a, b in find_correlated_pairs(tickers, matrix, 0.7)
        if (indexes[a] & indexes[b]).any()
    }
    assert to_sorted_tuples(
        correlation.find_index_groups(vectors_df, members_df)
    ) == connected_components(tickers, edges)


def test_pair_is_emitted_only_for_first_shared_index(spark):
    matrix = standardize_rows(np.random.default_rng(6).normal(size=(60, 9))) / 3
    tickers, vectors_df = create_vector_df(spark, matrix)
    rows = [
        (f"I{size}", ticker, size)
        for size in range(5, 61, 5)
        for ticker in tickers[:size]
    ]
    members_df = spark.createDataFrame(
        rows, "index_name string, ticker string, size long"
    )
    annotated_df = correlation.with_earlier_indexes(members_df)
    pairs_df = correlation.find_pairs_in_buckets(
        annotated_df, vectors_df, ["index_name"], 0.7, block_rows=25
    )
    assert to_sorted_tuples(pairs_df, "ticker_a", "ticker_b") == sorted(
        find_correlated_pairs(tickers, matrix, 0.7)
    )


def test_connected_groups_handle_long_paths_and_high_degree_nodes(spark):
    nodes = [f"N{i}" for i in np.random.default_rng(3).permutation(300)]
    node_pairs = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[200], node) for node in nodes[201:]),
    ]
    edges = {(min(pair), max(pair)) for pair in node_pairs}
    tickers_df = spark.createDataFrame(pa.table({"ticker": nodes}))
    pairs_df = spark.createDataFrame(list(edges), "ticker_a string, ticker_b string")
    assert to_sorted_tuples(
        find_connected_groups(tickers_df, pairs_df)
    ) == connected_components(nodes, edges)


def test_return_factors(spark, sample_market, tmp_path):
    tickers, matrix = load_standardized_series("return_series", sample_market)
    matrix /= np.sqrt(matrix.shape[1])
    loadings = matrix @ np.linalg.svd(matrix).Vh[:3].T
    loadings *= np.sign(loadings.sum(axis=0))
    actual = to_sorted_tuples(
        similarity.return_factors(spark, sample_market, output_dir=str(tmp_path))
    )
    assert [row[0] for row in actual] == tickers
    expected = np.column_stack([loadings, 1 - (loadings**2).sum(axis=1)])
    assert_allclose([row[1:] for row in actual], expected, atol=1e-9)
    saved_factors = [
        row[1:]
        for row in to_sorted_tuples(spark.read.parquet(f"{tmp_path}/factor_series"))
    ]
    assert_allclose(matrix @ saved_factors, loadings, atol=1e-9)


def test_factors_beyond_matrix_rank_are_zero(spark):
    _, vectors_df = create_vector_df(spark, np.array([[0.6, -0.8, 0, 0]] * 3))
    expected = [[0.6, -0.8, 0, 0], [0] * 4, [0] * 4]
    assert_allclose(leading_factors(vectors_df), expected, atol=1e-12)


def test_similar_charts(spark, sample_market):
    matches_df = similarity.similar_charts(spark, sample_market)
    assert_match_accuracy(
        matches_df, *load_standardized_series("chart_series", sample_market)
    )


@pytest.mark.parametrize(("count", "block_rows"), [(3, 200), (2_400, 200), (900, 30)])
def test_nearest_shapes_with_duplicate_vectors(spark, count, block_rows):
    matrix = standardize_rows(
        np.random.default_rng(4).normal(size=(count, 90)).cumsum(axis=1)
    )
    matrix[::3] = matrix[1]
    tickers, shapes_df = create_vector_df(spark, matrix)
    assert_match_accuracy(
        neighbours.find_nearest_shapes(shapes_df, block_rows=block_rows),
        tickers,
        matrix,
    )


def test_chart_shape_clusters(spark, sample_market, tmp_path):
    expected_tickers, matrix = load_standardized_series("chart_series", sample_market)
    actual = to_sorted_tuples(
        similarity.chart_shape_clusters(spark, sample_market, output_dir=str(tmp_path))
    )
    tickers, labels, sizes, distances = map(np.array, zip(*actual))
    assert tickers.tolist() == expected_tickers
    assert list(dict.fromkeys(labels)) == list(range(1, 9))
    assert sizes.tolist() == np.bincount(labels)[labels].tolist()

    centroids = np.array(
        [matrix[labels == label].mean(axis=0) for label in range(1, 9)]
    )
    saved_shapes = to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/cluster_shapes"), "cluster_no", "mean_shape"
    )
    assert_allclose([shape for _, shape in saved_shapes], centroids, atol=1e-9)
    assert_allclose(
        distances, np.linalg.norm(matrix - centroids[labels - 1], axis=1), atol=1e-9
    )
    assert (
        np.mean(pairwise_distances(matrix, centroids).argmin(axis=1) == labels - 1)
        >= 0.95
    )
    assert (distances**2).sum() <= 1.2 * compute_min_cost(matrix, 8)


def test_one_cluster_per_distinct_shape_when_fewer_than_k(splitting_spark):
    _, shapes_df = create_vector_df(
        splitting_spark, np.array([[1.0, -1], [-1, 1], [1, -1]] * 9)
    )
    assignments_df = clusters.assign_clusters(shapes_df)
    assert [
        label for _, label in to_sorted_tuples(assignments_df, "ticker", "cluster_no")
    ] == [1, 2, 1] * 9
