"""Streaming lookup metrics. Each response is counted exactly once, however late it arrives.

A watermark would drop late responses, and without one Spark's state would be unbounded. Responses
are instead deduplicated against a table of seen IDs partitioned by day. Duplicates share a day, so
each batch reads only the partitions it touches, then adds its counts to the stored totals.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfready.cluster import materialize
from shelfready.functions.dates import time_bucket_start
from shelfready.operators.responses import LOOKUP_KEY, OUTCOMES, triaged
from shelfready.sources.files import Folder
from shelfready.sources.tables import Tables
from shelfready.sources.versioned import VersionedTable
from shelfready.sources.workspace import Workspace
from shelfready.streaming.job import StreamJob

BURST_GAP_MINUTES = 30


def lookup_health(tables: Tables, workspace: Workspace) -> StreamJob:
    """Maintain hourly response counts for each outcome, by identifier type."""
    count_exprs = {"n_responses": F.lit(1)}
    count_exprs |= {
        f"n_{name}": F.expr(f"int(outcome = '{name}')") for name in OUTCOMES
    }
    return _build_aggregation_job(
        workspace.stream_folder("lookup_health"),
        triaged(tables.stream("lookup_responses")),
        key=["id_kind", time_bucket_start("fetched_at", 60).alias("hour_start")],
        **{name: (F.sum, expr) for name, expr in count_exprs.items()},
    )


def lookup_slots(tables: Tables, workspace: Workspace) -> StreamJob:
    """Maintain the first and last fetch time and the response count per key and time slot.

    A slot is one burst gap long and never spans two bursts, so :func:`detect_bursts` needs only
    slots. Unlike a session window, they spread a hot key over many tasks and need no watermark.
    """
    return _build_aggregation_job(
        workspace.stream_folder("lookup_slots"),
        tables.stream("lookup_responses"),
        key=[
            *LOOKUP_KEY,
            time_bucket_start("fetched_at", BURST_GAP_MINUTES).alias("slot"),
        ],
        first_at=(F.min, F.col("fetched_at")),
        last_at=(F.max, F.col("fetched_at")),
        n_responses=(F.sum, F.lit(1)),
    )


def detect_bursts(slots_df: DataFrame) -> DataFrame:
    """Sessionize time slots into bursts and return those with at least two responses."""
    key_window = Window.partitionBy(*LOOKUP_KEY).orderBy("slot")
    gap_cutoff = F.lag("last_at").over(key_window) + F.expr(
        f"INTERVAL {BURST_GAP_MINUTES} MINUTES"
    )
    return (
        slots_df.withColumn("follows_pause", F.col("first_at") >= gap_cutoff)
        .withColumn("burst", F.count_if("follows_pause").over(key_window))
        .groupBy("id_kind", "identifier", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_responses").alias("n_responses"),
        )
        .where("n_responses > 1")
        .drop("burst")
    )


def _build_aggregation_job(
    folder: Folder,
    responses_df: DataFrame,
    key: Sequence[Column | str],
    **metrics: tuple[Callable[[str], Column], Column],
) -> StreamJob:
    """Build a job that aggregates by ``key``. Each metric is a sum, min or max over responses."""
    key_names = responses_df.select(*key).columns
    stream_df = responses_df.select(
        "response_id",
        F.expr("coalesce(string(date(fetched_at)), '') AS day"),
        *key,
        *(expr.alias(name) for name, (_, expr) in metrics.items()),
    )

    def aggregate(df: DataFrame) -> DataFrame:
        agg_exprs = (agg_fn(name).alias(name) for name, (agg_fn, _) in metrics.items())
        return df.groupBy(*key_names).agg(*agg_exprs)

    totals_table = VersionedTable(
        folder / "totals", aggregate(stream_df).schema.toNullable().toDDL(), aggregate
    )
    seen_table = VersionedTable(
        folder / "seen", "response_id bigint, day string", partition_by=["day"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # IDs are committed last, so an interrupted batch is not dropped as duplicates on replay.
        if seen_table.has_batch(batch_id):
            return
        batch_df = materialize(batch_df.distinct())
        days = [row.day for row in batch_df.select("day").distinct().collect()]
        new_df = batch_df.join(
            seen_table.read().where(F.col("day").isin(days)), "response_id", "left_anti"
        )
        if not totals_table.has_batch(batch_id):
            totals_table.add(aggregate(new_df), batch_id)
        seen_table.add(new_df, batch_id)

    return StreamJob(folder, stream_df, process_batch, totals_table)
