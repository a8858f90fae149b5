"""Cluster vectors into cells by direction, so a search only has to probe part of an index.

Centroids are trained with spherical k-means on a bounded sample. The number of cells a query must
probe depends on how clustered the vectors are, so it is calibrated from the data.

All input rows must have a finite, non-zero ``embedding`` and its length in ``dimensions``.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.llm.arrays import matrix_to_list_array
from shelfready.operators.skew import top_per_group

# Limits on the centroid training sample: vectors per cell and total values (128 MB).
SAMPLE_ROWS_PER_CELL = 256
SAMPLE_VALUES = 1 << 24
# Maximum number of hash-sampled queries scored against all vectors to calibrate the probe count.
MAX_CALIBRATION_QUERIES = 256

_KMEANS_ITERATIONS = 8
_BATCH_ROWS = 1024
# Vectors are scaled to this norm and rounded to integers. Their dot products are then exact in
# float32, so a retried task assigns the same cells regardless of batch boundaries.
_QUANTIZATION_SCALE = 2048


class CoarseQuantizer(NamedTuple):
    """One centroid direction per cell. Vectors of a different dimension are assigned to cell 0."""

    centroids: np.ndarray

    def nearest(self, points: np.ndarray, n_nearest: int) -> np.ndarray:
        """Return up to ``n_nearest`` cells per point, nearest first, breaking ties by lowest id."""
        if points.shape[1] != self.centroids.shape[1]:
            return np.zeros((len(points), 1), np.int32)
        scores = _quantize_directions(points) @ self.centroids.T
        if n_nearest == 1:
            return scores.argmax(axis=1, keepdims=True).astype(np.int32)
        return np.argsort(-scores, axis=1, kind="stable")[:, :n_nearest].astype(
            np.int32
        )


def to_embedding_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the ``embedding`` column as a matrix. All embeddings must have the same dimension."""
    return pc.list_flatten(batch["embedding"]).to_numpy().reshape(len(batch), -1)


def fit(
    vectors_df: DataFrame, n_rows: int, dimensions: int, n_cells: int
) -> CoarseQuantizer:
    """Train between 1 and ``n_cells`` centroids for ``n_rows`` vectors of the given dimension."""
    sample_size = max(
        1, min(SAMPLE_ROWS_PER_CELL * n_cells, SAMPLE_VALUES // dimensions)
    )
    row_hash = F.xxhash64("vec_id", "embedding")
    sampled_df = vectors_df.where(F.col("dimensions") == dimensions).where(
        row_hash % max(1, n_rows // sample_size) == 0
    )
    sample = (
        sampled_df.orderBy(row_hash).limit(sample_size).select("embedding").toArrow()
    )
    if not len(sample):
        return CoarseQuantizer(np.ones((1, dimensions), np.float32))
    # Deduplicate so that a large group of identical vectors does not attract many centroids.
    points = np.unique(_quantize_directions(to_embedding_matrix(sample)), axis=0)
    quantizer = CoarseQuantizer(
        _init_kmeans_plus_plus(points, min(n_cells, len(points)))
    )
    batches = np.array_split(points, math.ceil(len(points) / _BATCH_ROWS))
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros(quantizer.centroids.shape)
        for batch in batches:
            np.add.at(sums, quantizer.nearest(batch, 1)[:, 0], batch)
        quantizer = CoarseQuantizer(
            _quantize_directions(
                np.where(sums.any(axis=1)[:, None], sums, quantizer.centroids)
            )
        )
    return quantizer


def with_nearest_cells(
    df: DataFrame, quantizer: CoarseQuantizer, n_nearest: int
) -> DataFrame:
    """Add a ``cells`` array column of each row's ``n_nearest`` closest cells, without a shuffle."""

    def assign_cells(batches):
        for batch in _split_by_dimension(batches):
            yield batch.append_column(
                "cells",
                matrix_to_list_array(
                    quantizer.nearest(to_embedding_matrix(batch), n_nearest)
                ),
            )

    return df.mapInArrow(assign_cells, f"{df.schema.toDDL()}, cells array<int>")


def estimate_n_probes(
    vectors_df: DataFrame,
    quantizer: CoarseQuantizer,
    queries_df: DataFrame,
    k: int,
    target_recall: float,
) -> int:
    """Estimate how many cells to probe to reach ``target_recall`` on the ``k`` nearest neighbors.

    ``vectors_df`` must have a ``cell`` column. It is scored by inner product against up to
    ``MAX_CALIBRATION_QUERIES`` queries in one scan, excluding vectors with the query's own
    ``vec_id``. Returns the total number of cells if no neighbors are found.
    """
    n_cells, dimensions = quantizer.centroids.shape
    matches_dimension = F.col("dimensions") == dimensions
    query_sample = (
        queries_df.where(matches_dimension)
        .orderBy(F.xxhash64("vec_id", "embedding"))
        .limit(MAX_CALIBRATION_QUERIES)
    )
    if (
        target_recall >= 1
        or n_cells == 1
        or not len(query_sample := query_sample.toArrow())
    ):
        return n_cells
    query_matrix = to_embedding_matrix(query_sample)
    query_ids = query_sample["vec_id"].to_numpy()
    probe_ranks = np.argsort(quantizer.nearest(query_matrix, n_cells), axis=1) + 1

    def find_partition_top_k(batches):
        scores, probes = np.empty((len(query_matrix), 0)), np.empty(
            (len(query_matrix), 0), np.int64
        )
        for batch in _split_by_dimension(batches):
            is_self_match = query_ids[:, None] == batch["vec_id"].to_numpy()
            scores = np.hstack(
                [
                    scores,
                    np.where(
                        is_self_match,
                        -np.inf,
                        query_matrix @ to_embedding_matrix(batch).T,
                    ),
                ]
            )
            probes = np.hstack([probes, probe_ranks[:, batch["cell"].to_numpy()]])
            top_indices = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[
                :, :k
            ]
            scores, probes = (
                np.take_along_axis(values, top_indices, 1)
                for values in (scores, probes)
            )
        is_valid = scores > -np.inf
        columns = [np.nonzero(is_valid)[0], scores[is_valid], probes[is_valid]]
        yield pa.record_batch(columns, names=["trial", "score", "probes"])

    candidates_df = vectors_df.where(matches_dimension).mapInArrow(
        find_partition_top_k, "trial long, score double, probes long"
    )
    neighbors_df = top_per_group(
        candidates_df, "trial", [F.desc("score"), "probes"], k, "rank"
    )
    probe_counts = sorted(row.probes for row in neighbors_df.collect())
    return (
        probe_counts[math.ceil(target_recall * len(probe_counts)) - 1]
        if probe_counts
        else n_cells
    )


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dimensions in batch["dimensions"].unique():
            group = batch.filter(pc.equal(batch["dimensions"], dimensions))
            for start in range(0, len(group), _BATCH_ROWS):
                yield group.slice(start, _BATCH_ROWS)


def _quantize_directions(points: np.ndarray) -> np.ndarray:
    points = points / np.abs(points).max(axis=1, keepdims=True)
    points *= _QUANTIZATION_SCALE / np.linalg.norm(points, axis=1, keepdims=True)
    return np.rint(points).astype(np.float32)


def _init_kmeans_plus_plus(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Sample k-means++ seeds, weighting each point by its squared distance to the nearest seed."""
    rng, seed_indices = np.random.default_rng(0), [0]
    squared_norms = np.einsum("ij,ij->i", points, points).astype(np.float64)
    distances = np.full(len(points), np.inf)
    while len(seed_indices) < n_centroids:
        last = seed_indices[-1]
        distances = np.minimum(
            distances, squared_norms + squared_norms[last] - 2 * (points @ points[last])
        )
        seed_indices.append(rng.choice(len(points), p=distances / distances.sum()))
    return points[seed_indices]
