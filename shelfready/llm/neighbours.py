"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Rows are partitioned into :mod:`~shelfready.llm.cells` by direction. Large cells are split into
shards by a hash of the id, so dense clusters and duplicate vectors do not skew shard sizes. Queries
search the shards of their nearest cells in bounded blocks, and the per-shard results are merged.

Both the indexed rows and the queries have an integer ``vec_id`` and an array ``embedding``. A row
is ignored if its id is null or its vector is null, empty, zero or has a null or non-finite
component. Only vectors of the same dimension are compared. If either side has no valid rows, the
search result is empty.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfready.cluster import materialize
from shelfready.llm import hnsw
from shelfready.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    positions_in_runs,
    matrix_to_list_array,
)
from shelfready.llm.cells import (
    CoarseQuantizer,
    fit,
    to_embedding_matrix,
    estimate_n_probes,
    with_nearest_cells,
)
from shelfready.operators.skew import skew_safe_join, top_per_group
from shelfready.sources.tables import create_small_table

_NODES_SCHEMA = (
    "cell int, shard int, dimensions int, node int, vec_ids array<long>, embedding array<double>,"
    " degree int, neighbours array<int>"
)
_CELLS_SCHEMA = "cell int, n_shards int, centroid array<float>"
_RESULT_SCHEMA = pa.schema(
    {"query_no": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Index:
    """A persisted index. ``nodes`` has one row per distinct vector in each shard.

    Its columns are ``cell``, ``shard`` (within the cell), ``dimensions``, ``node``, ``vec_ids``,
    ``embedding``, ``degree`` and ``neighbours``, which holds the node's adjacency lists flattened
    into one array, bottom layer first.
    """

    nodes: DataFrame
    cells: CoarseQuantizer
    shards_by_cell: Mapping[int, int]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Index":
        """Load an index written by :func:`build_index`."""
        cell_rows = sorted(
            spark.read.schema(_CELLS_SCHEMA).parquet(f"{path}/cells").collect()
        )
        return cls(
            spark.read.schema(_NODES_SCHEMA).parquet(f"{path}/nodes"),
            CoarseQuantizer(np.array([row.centroid for row in cell_rows], np.float32)),
            {row.cell: row.n_shards for row in cell_rows if row.n_shards},
        )

    @property
    def n_shards(self) -> int:
        """The total number of shards across all cells."""
        return sum(self.shards_by_cell.values())


def build_index(
    vectors: DataFrame,
    path: str,
    shard_rows: int = 25_000,
    degree: int = 16,
    beam_width: int = 64,
    min_shards: int = 6,
    max_cells: int = 4096,
) -> Index:
    """Build an index at a new ``path``, with at most roughly ``shard_rows`` rows per shard.

    There is about one cell per shard, up to ``max_cells``; beyond that, cells get more shards.
    Centroids are fitted on a bounded sample of the vectors with the most common dimension. A node
    has up to ``degree`` neighbours on each upper layer and twice as many on the bottom layer,
    selected from the top ``beam_width`` search candidates.
    """
    spark, vectors = vectors.sparkSession, _filter_valid_vectors(vectors)
    dimension_counts = (
        vectors.groupBy("dimensions").count().orderBy(F.desc("count"), "dimensions")
    )
    dimensions, n_rows = dimension_counts.first() or (1, 0)
    n_cells = min(max_cells, max(min_shards, math.ceil(n_rows / shard_rows)))
    quantizer = fit(vectors, n_rows, dimensions, n_cells)
    shards_by_cell = {
        cell: max(math.ceil(size / shard_rows), min_shards // len(quantizer.centroids))
        for cell, size in _count_by_cell(
            with_nearest_cells(vectors, quantizer, 1)
        ).items()
    }

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids = rows["vec_id"].to_numpy()
        points, first_indices, inverse = np.unique(
            to_embedding_matrix(rows), axis=0, return_index=True, return_inverse=True
        )
        order = np.argsort(mix64(ids[first_indices].view(np.uint64)), kind="stable")
        layers = hnsw.build_graph(points[order], degree, beam_width).layers
        sources = np.concatenate(
            [np.indices(links.shape)[0].ravel() for links in layers]
        )
        targets = np.concatenate([links.ravel() for links in layers])
        ids_by_point = to_list_array(
            ids[np.argsort(inverse, kind="stable")], np.bincount(inverse)
        )
        shard_keys = ("cell", "shard", "dimensions")
        columns = {
            name: pa.repeat(rows[name][0], len(points)) for name in shard_keys
        } | {
            "node": np.arange(len(points), dtype=np.int32),
            "vec_ids": ids_by_point.take(order),
            "embedding": matrix_to_list_array(points[order]),
            "degree": np.full(len(points), degree, np.int32),
            "neighbours": to_list_array(
                targets[np.argsort(sources, kind="stable")], np.bincount(sources)
            ),
        }
        return pa.table(columns)

    task_plan = _ShardTaskPlan(spark, shards_by_cell, dict.fromkeys(shards_by_cell, 1))
    # Deduplicate first: duplicate rows share an id and would all hash to the same shard.
    cell_vectors = task_plan.joined(
        _explode_cells(with_nearest_cells(vectors.distinct(), quantizer, 1))
    )
    sharded = cell_vectors.withColumn("shard", F.pmod(F.hash("vec_id"), "n_shards"))
    task_plan.dealt(sharded, "array(shard)").applyInArrow(
        build_shard, _NODES_SCHEMA
    ).write.parquet(f"{path}/nodes")
    cell_rows = [
        (cell, shards_by_cell.get(cell, 0), centroid)
        for cell, centroid in enumerate(quantizer.centroids)
    ]
    # Write the cell metadata last: the index cannot be loaded until it exists.
    create_small_table(spark, _CELLS_SCHEMA, cell_rows).coalesce(1).write.parquet(
        f"{path}/cells"
    )
    return Index.read(spark, path)


def search(
    index: Index,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = 256,
    block_rows: int = 25_000,
    coverage: float = 0.99,
    brute_force: bool = False,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    The score is the double-precision inner product, with ties broken by the smaller id. A query
    never matches its own id. Matches are deduplicated by id, keeping the highest score.

    Each query probes as many cells as sample queries need to reach the fraction ``coverage`` of
    their true neighbours: few if the vectors are clustered, and all if ``coverage`` is 1.
    Identical query vectors are searched once. A shard with at most ``beam_width`` distinct vectors
    is searched exhaustively; with ``brute_force``, so is every shard of every cell. Each task
    processes one shard and about ``block_rows`` queries.
    """
    if not 0 < coverage <= 1:
        raise ValueError("the coverage must be above 0 and at most 1")
    queries = materialize(_filter_valid_vectors(queries).distinct())
    cell_vectors = index.nodes.selectExpr(
        "vec_ids[0] AS vec_id", "embedding", "dimensions", "cell"
    )
    n_probes = estimate_n_probes(
        cell_vectors, index.cells, queries, k, 1 if brute_force else coverage
    )
    distinct_queries = with_nearest_cells(
        queries.drop("vec_id").distinct(), index.cells, n_probes
    )
    routed_queries = materialize(
        distinct_queries.withColumn("query_no", F.monotonically_increasing_id())
    )

    blocks_by_cell = {
        cell: -(-size // block_rows)
        for cell, size in _count_by_cell(routed_queries).items()
    }
    task_plan = _ShardTaskPlan(
        queries.sparkSession, index.shards_by_cell, blocks_by_cell
    )
    block_start_expr = "pmod(hash(embedding), n_blocks) * n_shards"
    node_tasks_expr = "sequence(shard, n_blocks * n_shards - 1, n_shards)"
    query_tasks_expr = (
        f"sequence({block_start_expr}, {block_start_expr} + n_shards - 1)"
    )
    grouped_nodes = task_plan.dealt(task_plan.joined(index.nodes), node_tasks_expr)
    grouped_queries = task_plan.dealt(
        task_plan.joined(_explode_cells(routed_queries)), query_tasks_expr
    )
    # Fetch one extra candidate, since one may be a self-match.
    n_candidates = k + 1

    def search_shard(nodes: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(nodes) or not len(queries):
            return _RESULT_SCHEMA.empty_table()
        return _search_shard(
            nodes, queries, n_candidates, max(beam_width, n_candidates), brute_force
        )

    candidates = grouped_nodes.cogroup(grouped_queries).applyInArrow(
        search_shard, from_arrow_schema(_RESULT_SCHEMA)
    )
    query_ids = skew_safe_join(
        queries.selectExpr("vec_id AS query_id", "embedding"),
        routed_queries.select("embedding", "query_no"),
        "embedding",
    )
    matches = skew_safe_join(
        query_ids.drop("embedding"),
        _rank_top_k(candidates, "query_no", n_candidates),
        "query_no",
    )
    return _rank_top_k(matches.where("vec_id != query_id"), "query_id", k)


def compute_recall(
    index: Index, queries: DataFrame, results: DataFrame, k: int = 20
) -> float:
    """Return recall@k of ``results`` against exact search, or 1 if there are no true neighbours."""
    join_keys = ["query_id", "vec_id"]
    hits = results.select(*join_keys, F.lit(1).alias("hit"))
    ground_truth = search(index, queries, k, brute_force=True).join(
        hits, join_keys, "left"
    )
    return ground_truth.selectExpr("coalesce(avg(zeroifnull(hit)), 1D)").first()[0]


class _ShardTaskPlan:
    """Assigns one task to each pair of a cell's shard and a block of rows routed to that cell.

    The broadcast table has only one row per cell.
    """

    def __init__(
        self,
        spark: SparkSession,
        shards_by_cell: Mapping[int, int],
        blocks_by_cell: Mapping[int, int],
    ):
        self._spark = spark
        self._rows = []
        self._n_tasks = 0
        for cell in sorted(shards_by_cell.keys() & blocks_by_cell.keys()):
            self._rows.append(
                (cell, self._n_tasks, shards_by_cell[cell], blocks_by_cell[cell])
            )
            self._n_tasks += shards_by_cell[cell] * blocks_by_cell[cell]

    def joined(self, df: DataFrame) -> DataFrame:
        """Inner-join the plan on ``cell``, adding ``first_task``, ``n_shards`` and ``n_blocks``."""
        schema = "cell int, first_task int, n_shards int, n_blocks int"
        return df.join(
            F.broadcast(create_small_table(self._spark, schema, self._rows)), "cell"
        )

    def dealt(self, joined_df: DataFrame, tasks_expr: str) -> GroupedData:
        """Replicate each row to its cell's tasks in ``tasks_expr``; group by task and dimension."""
        exploded = joined_df.withColumn("task", F.expr(f"explode({tasks_expr})"))
        with_task_ids = exploded.withColumn("task", F.expr("first_task + task"))
        projected = with_task_ids.drop("first_task", "n_shards", "n_blocks")
        return projected.repartitionById(max(1, self._n_tasks), "task").groupBy(
            "task", "dimensions"
        )


def _explode_cells(df: DataFrame) -> DataFrame:
    return df.withColumn("cell", F.explode("cells")).drop("cells")


def _count_by_cell(df: DataFrame) -> dict[int, int]:
    return dict(_explode_cells(df).groupBy("cell").count().collect())


def _rank_top_k(candidates: DataFrame, query_col: str, k: int) -> DataFrame:
    deduplicated = (
        candidates.repartition(query_col)
        .groupBy(query_col, "vec_id")
        .agg(F.max("score").alias("score"))
    )
    ranked = top_per_group(
        deduplicated, query_col, [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select(query_col, "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
        )
        .where("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .where("forall(embedding, x -> abs(x) < double('inf'))")
        .withColumn("dimensions", F.size("embedding"))
    )


def _load_graph(nodes: pa.Table, points: np.ndarray) -> hnsw.Graph:
    neighbours = pc.list_flatten(nodes["neighbours"]).to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(nodes["neighbours"]).to_numpy())
    layers = []
    for n_nodes, width in hnsw.layer_shapes(len(nodes), nodes["degree"][0].as_py()):
        layers.append(neighbours[offsets[:n_nodes, None] + np.arange(width)])
        offsets = offsets + width
    return hnsw.Graph(hnsw.scale_vectors(points), layers)


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, beam_width: int, brute_force: bool
) -> pa.Table:
    nodes = nodes.sort_by("node")
    points = to_embedding_matrix(nodes)
    query_vectors = to_embedding_matrix(queries)
    query_nos = queries["query_no"].to_numpy()
    graph = _load_graph(nodes, points)
    # Duplicate vectors tie on score, so only their k smallest ids can reach the top k.
    ids_by_node = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, k)

    def search_batch(batch: np.ndarray) -> pa.Table:
        if brute_force:
            candidates = np.argsort(-query_vectors[batch] @ points.T)[:, :beam_width]
        else:
            candidates = graph.search(query_vectors[batch], beam_width)
        scores = np.zeros(candidates.shape)
        # Sum in a fixed order so identical vectors get identical scores in every shard.
        for point_components, query_components in zip(points.T, query_vectors[batch].T):
            scores += point_components[candidates] * query_components[:, None]
        hits = ids_by_node.take(candidates[candidates >= 0])
        parent_indices = pc.list_parent_indices(hits).to_numpy()
        hit_query_nos = query_nos[batch][np.nonzero(candidates >= 0)[0]]
        columns = [
            hit_query_nos[parent_indices],
            hits.flatten(),
            scores[candidates >= 0][parent_indices],
        ]
        return _select_local_top_k(pa.table(columns, schema=_RESULT_SCHEMA), k)

    batches = np.array_split(
        np.arange(len(query_vectors)),
        math.ceil(len(query_vectors) / hnsw.SEARCH_BATCH_SIZE),
    )
    return _select_local_top_k(pa.concat_tables(map(search_batch, batches)), k)


def _select_local_top_k(candidates: pa.Table, k: int) -> pa.Table:
    deduplicated = candidates.group_by(
        ["query_no", "vec_id"], use_threads=False
    ).aggregate([("score", "max")])
    sort_keys = [
        ("query_no", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    ranked = deduplicated.rename_columns({"score_max": "score"}).sort_by(sort_keys)
    return ranked.filter(positions_in_runs(ranked["query_no"].to_numpy()) < k)
