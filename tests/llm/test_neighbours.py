"""Tests for approximate nearest neighbour search, using brute force as the ground truth."""

import math
from collections import defaultdict

import numpy as np
import pytest

from shelfready.llm import cells, hnsw, jobs, neighbours
from shelfready.llm.neighbours import Index, build_index, search
from tests.llm.support import corpus, stored, write_corpus

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows, query_ids, k=20):
    ids = np.array([row[0] for row in rows])
    points = np.array([row[1] for row in rows])
    nearest = {}
    for query_id in query_ids:
        scores = np.cumsum(points * points[ids == query_id], axis=1)[:, -1]
        top_k = [idx for idx in np.lexsort((ids, -scores)) if ids[idx] != query_id][:k]
        nearest[query_id] = list(zip(ids[top_k].tolist(), scores[top_k].tolist()))
    return nearest


def listed(result_df):
    nearest = defaultdict(list)
    for row in result_df.orderBy("query_id", "rank").collect():
        nearest[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(nearest[row.query_id])
    return nearest


def recall(actual, expected):
    assert actual.keys() == expected.keys()
    hits = sum(
        len(set(actual[query]) & set(nearest)) for query, nearest in expected.items()
    )
    return hits / sum(map(len, expected.values()))


def test_job_returns_nearest_neighbours_with_exact_scores(
    spark, large_sample_dir, empty_dir
):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in stored(large_sample_dir, "embeddings")
    ]
    expected = brute_force_knn(rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0])
    assert (
        recall(listed(jobs.nearest_neighbours(spark, large_sample_dir)), expected)
        >= 0.99
    )
    assert jobs.nearest_neighbours(spark, empty_dir).count() == 0


def test_job_maintains_recall_on_shards_much_larger_than_beam_width(spark, tmp_path):
    points = np.random.default_rng(3).normal(size=(18_000, 32)).astype(np.float32)
    rows = list(enumerate(points.tolist()))
    result_df = jobs.nearest_neighbours(
        spark, write_corpus(tmp_path, embeddings=rows), every=300
    )
    assert (
        recall(listed(result_df), brute_force_knn(rows, range(0, 18_000, 300))) >= 0.95
    )


@pytest.mark.parametrize(
    "kind", ["on a sphere", "of many lengths", "in tight clusters"]
)
def test_narrow_beam_has_high_recall_on_large_graph(kind):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4000, 32))
    if kind == "in tight clusters":
        points = rng.normal(size=(30, 32))[rng.integers(30, size=4000)] + 0.1 * points
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if kind == "of many lengths":
        points *= rng.lognormal(0, 0.5, (4000, 1))
    graph = hnsw.build_graph(points, 16, 64)
    assert [len(layer) for layer in graph.layers] == [4000, 250, 15]
    actual = graph.search(points[-200:], 64)
    expected = np.argsort(-points[-200:] @ points.T)[:, :10]
    assert (
        np.mean(
            [np.isin(exact, approx).mean() for exact, approx in zip(expected, actual)]
        )
        >= 0.95
    )


@pytest.mark.parametrize("max_cells", [1, 3])
def test_index_handles_skew_from_duplicate_vectors(spark, tmp_path, max_cells):
    points = np.random.default_rng(1).normal(size=(3000, 16))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors = corpus(spark, rows, SCHEMA)
    build_index(
        vectors, f"{tmp_path}/index", shard_rows=1000, min_shards=1, max_cells=max_cells
    )
    index = Index.read(spark, f"{tmp_path}/index")
    if max_cells == 1:
        assert index.n_shards == 3 and index.nodes.count() == 2000 + 3
    shards = index.nodes.selectExpr("cell", "shard", "size(vec_ids) AS n").groupBy(
        "cell", "shard"
    )
    shard_sizes = [row[-1] for row in shards.sum("n").collect()]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) <= 1100
    actual = listed(search(index, vectors.where("vec_id % 20 = 0"), block_rows=40))
    assert recall(actual, brute_force_knn(rows, range(0, 3000, 20))) >= 0.98


def test_compute_recall_matches_brute_force(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(1500, 48)).tolist()))
    vectors = corpus(spark, rows, SCHEMA)
    low_recall_index = build_index(
        vectors, f"{tmp_path}/index", degree=3, beam_width=4, min_shards=1
    )
    queries = vectors.where("vec_id < 40")
    result_df = search(low_recall_index, queries, beam_width=1)
    expected = recall(listed(result_df), brute_force_knn(rows, range(40)))
    assert expected < 0.9 and neighbours.compute_recall(
        low_recall_index, queries, result_df
    ) == pytest.approx(expected)


def test_search_handles_invalid_vectors_ties_and_duplicate_rows(spark, tmp_path):
    valid_rows = [(0, [1.0, 0.0]), (1, [2.0, 5.0]), (2, [2.0, -5.0]), (3, [-1.0, 0.0])]
    valid_rows.append((-4, [1e150, 1.0]))
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    other_dim_rows = [(20, [1.0, 1.0, 1.0]), (21, [1.0, 2.0, 3.0]), (22, [7.0])]
    rows = [
        *valid_rows,
        *valid_rows,
        *enumerate(invalid_vectors, 10),
        *other_dim_rows,
        (None, [1.0, 1.0]),
    ]
    vectors = corpus(spark, rows, SCHEMA)
    actual = listed(search(build_index(vectors, f"{tmp_path}/index"), vectors))
    assert actual == brute_force_knn(valid_rows, [0, 1, 2, 3, -4]) | {
        20: [(21, 6.0)],
        21: [(20, 6.0)],
    }
    assert actual[0] == [(-4, 1e150), (1, 2.0), (2, 2.0), (3, -1.0)]


def generate_clustered_vectors(n_clusters, cluster_size=300):
    rng = np.random.default_rng(n_clusters)
    centres = rng.normal(size=(n_clusters, 32))[
        rng.integers(n_clusters, size=n_clusters * cluster_size)
    ]
    points = centres + 0.3 * rng.normal(size=centres.shape)
    return list(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )


@pytest.fixture
def rows_sent(spark, monkeypatch):
    """Record how many rows each repartitionById call shuffles to the shard tasks."""
    counts, df_class = [], type(spark.range(0))
    original_repartition = df_class.repartitionById

    def count_and_repartition(df, *args):
        counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(df_class, "repartitionById", count_and_repartition)
    return counts


def test_shuffle_size_scales_linearly_for_clustered_vectors(spark, tmp_path, rows_sent):
    shuffle_totals = []
    for n_clusters in (8, 32):
        rows = generate_clustered_vectors(n_clusters)
        vectors = corpus(spark, rows, SCHEMA)
        index = build_index(vectors, f"{tmp_path}/{n_clusters}", shard_rows=400)
        rows_sent.clear()
        actual = listed(search(index, vectors.where("vec_id % 20 = 0"), block_rows=100))
        assert recall(actual, brute_force_knn(rows, range(0, len(rows), 20))) >= 0.97
        shuffle_totals.append(sum(rows_sent))
    assert shuffle_totals[1] <= 6 * shuffle_totals[0]

    rows_sent.clear()
    search(index, vectors.where("vec_id % 20 = 0"), block_rows=100, coverage=1)
    assert rows_sent == [5 * len(rows), 480 * index.n_shards]


def test_identical_queries_are_deduplicated(spark, tmp_path, rows_sent):
    rows = [(vec_id, [3.0, 1.0]) for vec_id in range(200)] + [(200, [1.0, 9.0])]
    vectors = corpus(spark, rows, SCHEMA)
    index = build_index(vectors, f"{tmp_path}/index", shard_rows=50)
    assert listed(search(index, vectors, coverage=1)) == brute_force_knn(
        rows, range(201)
    )
    assert rows_sent[-1] == 2 * index.n_shards


def test_ids_are_deduplicated_across_cells(spark, tmp_path):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 2.0]), (2, [1.0, 1.0]), (3, [-1.0, 0.25])]
    vectors = corpus(spark, rows, SCHEMA).selectExpr(
        "*", "7 AS cell", "'x' AS cells", "0 AS task"
    )
    index = build_index(vectors, f"{tmp_path}/index")
    expected = {
        1: [(2, 2.0), (3, 0.5)],
        2: [(1, 2.0), (3, -0.75)],
        3: [(1, 0.5), (2, -0.75)],
    }
    assert listed(search(index, vectors)) == expected
    with pytest.raises(ValueError, match="coverage"):
        search(index, vectors, coverage=0)


@pytest.mark.parametrize("coverage", [0.5, 0.9])
def test_estimated_probe_count_matches_brute_force(spark, coverage):
    points = np.random.default_rng(4).normal(size=(2500, 8))
    rows = list(enumerate(points.tolist()))
    vectors = corpus(spark, rows, SCHEMA).selectExpr("*", "8 AS dimensions")
    quantizer = cells.fit(vectors, len(rows), 8, 40)
    ranked_cells = quantizer.nearest(points, 40).tolist()
    required_probes = sorted(
        ranked_cells[query].index(ranked_cells[vec_id][0]) + 1
        for query, nearest in brute_force_knn(rows, range(50)).items()
        for vec_id, _ in nearest
    )
    assigned_df = cells.with_nearest_cells(vectors, quantizer, 1).selectExpr(
        "*", "cells[0] AS cell"
    )
    n_probes = cells.estimate_n_probes(
        assigned_df, quantizer, vectors.where("vec_id < 50"), 20, coverage
    )
    assert n_probes == required_probes[math.ceil(coverage * 1000) - 1] < 40
