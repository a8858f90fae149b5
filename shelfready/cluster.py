"""Utilities for the Spark session and the shared directory that stores intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    # Joins are structured so that adaptive query execution (AQE) can split a hot key across tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark reports average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A daily run compiles more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs share one session, and artifact isolation slows down class compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    # AQE regenerates the full plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
}

_MAX_CONCURRENT_ACTIONS = 8
_SETTINGS_LOCK = threading.Lock()


def create_session_builder(app_name: str = "shelfready") -> SparkSession.Builder:
    """Create a session builder with the settings the jobs are tuned for; the master is not set."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="shelfready-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/shelfready-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    get_shared_dir(dfs[0].sparkSession)
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def parallelism(spark: SparkSession) -> int:
    """Return the target task count. A cluster may scale up, so its core count is a lower bound."""
    n_cores = spark.sparkContext.defaultParallelism
    if _is_local_mode(spark):
        return n_cores
    return max(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_if_small(rows: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition ``rows`` across all cores if its scan has too few partitions to use them.

    Useful before expensive per-row work. Cluster-scale input is returned unchanged. If ``rows``
    is the output of a join, pass the underlying scan as ``scan``.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = (rows if scan is None else scan).rdd.getNumPartitions()
    return rows.repartition(n_cores) if 2 * n_partitions <= n_cores else rows


def range_partition_for_write(rows: DataFrame, *sort_cols: str) -> DataFrame:
    """Range-partition and sort ``rows`` before a write partitioned by ``sort_cols[0]``.

    This keeps the file count per directory low while still writing large partitions in parallel.
    """
    partitioned_df = rows.repartitionByRange(parallelism(rows.sparkSession), *sort_cols)
    return partitioned_df.sortWithinPartitions(*sort_cols)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results; failures propagate."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def batched_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which readers list multiple directories per task instead of one."""
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism(spark)
    }
    return session_defaults(spark, settings)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
