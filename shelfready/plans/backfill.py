"""Jobs that rebuild a lost cache, the count history and past picklists from the response log."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfready.cluster import materialize, run_concurrently
from shelfready.functions.dates import get_run_days
from shelfready.operators import history_feeds
from shelfready.operators.replay import METRICS_SCHEMA, Replay
from shelfready.plans.run import PicklistRun
from shelfready.settings import FIRST_LOGGED_DAY, MAX_CACHE_AGE_DAYS, RUN_DATE
from shelfready.sources.journal import RunJournal
from shelfready.sources.tables import SCHEMAS, create_small_table
from shelfready.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def run_backfill(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    first_day: date = FIRST_LOGGED_DAY,
    last_day: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
) -> DataFrame:
    """Replay every run day from the response log and return metrics per profile and day.

    Each day uses the current candidates created by that day and the responses fetched by then. The
    workspace's cache (empty in a new workspace) is carried forward between days, and its final
    state is persisted. Each day's picklist sizes are appended to the history.

    Days already replayed in the workspace are skipped, so a later ``last_day`` continues from the
    stored cache and repeating a call resumes an interrupted backfill. Raises ``ValueError`` if a
    requested day, up to the last replayed one, was never replayed or used a different ``max_age``.
    """
    run = PicklistRun.open(spark, data_dir, work_dir)
    run.require_inputs()
    tables, workspace = run.tables, run.workspace
    backfill_dir = workspace.root / "backfill"
    metrics_table = VersionedTable(
        backfill_dir / "figures", f"{METRICS_SCHEMA}, max_age int"
    )
    replayed = dict(
        metrics_table.read().select("run_date", "max_age").distinct().collect()
    )
    pending_days = [
        day for day in get_run_days(first_day, last_day) if replayed.get(day) != max_age
    ]
    if pending_days and pending_days[0] <= max(replayed, default=date.min):
        raise ValueError(
            f"the cache is past {pending_days[0]}; replay that day in a new workspace"
        )

    if pending_days:
        # Metrics are committed last. Until then, every retry starts from the same cache version.
        journal = RunJournal(backfill_dir / f"after-{metrics_table.version()}")
        start_versions = journal.begin(
            workspace.cache.version(), workspace.history.version()
        )
        metrics, cache_entries = Replay(pending_days[0], pending_days[-1], max_age).run(
            run.selected_once("create_date"),
            tables.report_profiles,
            workspace.responses.read(tables, with_archive=True),
            workspace.cache.read(start_versions.cache_version),
        )
        metrics = materialize(metrics)
        picklist_sizes = metrics.withColumnRenamed("n_picklist", "n_items")
        sort_key = F.struct("run_date", "profile")
        run_concurrently(
            spark,
            partial(workspace.cache.add, cache_entries),
            partial(
                history_feeds.append,
                workspace.history,
                picklist_sizes,
                "replay",
                sort_key,
            ),
        )
        metrics_table.add(metrics.withColumn("max_age", F.lit(max_age)))
        log.info("replayed %d run days through %s", len(pending_days), pending_days[-1])
    return (
        metrics_table.read()
        .where(F.col("run_date").between(first_day, last_day))
        .drop("max_age")
    )


def picklist_stays(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    first_day: date = FIRST_LOGGED_DAY,
    last_day: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
) -> DataFrame:
    """Return the intervals each item spent on each picklist, to find items that are never picked.

    Every run overwrites the picklists, so their history is replayed as in :func:`run_backfill`,
    from an empty cache and without modifying the workspace. Each row is one contiguous interval.
    The intervals covering a day make up that day's picklist, and their ``n_rows`` sum to its size.
    """
    run = PicklistRun.open(spark, data_dir, work_dir)
    run.require_inputs()
    return Replay(first_day, last_day, max_age).stays(
        run.selected_once("create_date"),
        run.workspace.responses.read(run.tables, with_archive=True),
        create_small_table(spark, SCHEMAS["lookup_cache"]),
    )
