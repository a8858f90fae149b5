"""Maintenance jobs for the catalog extract, the response log and the cache."""

import hashlib
import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfready.cluster import materialize, run_concurrently
from shelfready.operators import cache_migration, catalog_changes, compaction
from shelfready.operators.cache import CACHE_KEY
from shelfready.operators.catalog_changes import ChangeFeed
from shelfready.plans.run import PicklistRun
from shelfready.settings import MAX_CACHE_AGE_DAYS, RUN_DATE
from shelfready.sources.files import Folder
from shelfready.sources.tables import CATALOG_TABLES, SCHEMAS, Tables, read_with_schema
from shelfready.sources.workspace import Workspace

log = logging.getLogger(__name__)

_EXTRACT_TABLES = ("report_profiles", *CATALOG_TABLES)


def refresh_catalog(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    feed_dir: str,
    feed_name: str | None = None,
) -> DataFrame:
    """Apply a change feed to the extract and staged data, and return added and removed candidates.

    ``feed_dir`` holds ``<table>.parquet`` for any catalog table, with a ``change`` column set to
    ``insert`` or ``delete``. The first feed is applied to the extract in ``data_dir``. Later feeds
    are applied to the current version of the workspace's ``extracts``, which other jobs use as
    their ``data_dir``. Candidates are restaged, so the next run can skip selection.

    A feed is identified by its content hash, so reapplying it is idempotent and only completes an
    interrupted run. If identical changes can occur twice, give each feed a unique ``feed_name``.
    """
    workspace = Workspace(spark, work_dir)
    feed = _read_feed(Folder(spark, feed_dir))
    feed_id = feed_name or catalog_changes.compute_feed_digest(feed)
    batch_id = int.from_bytes(hashlib.sha256(feed_id.encode()).digest()[:12])
    if workspace.extracts.current(batch_id) is None:
        _apply_feed(Tables(spark, data_dir), workspace, feed, batch_id)

    latest_extract = workspace.extracts.current()
    if not (latest_extract / "_staged").exists():
        profiles = PicklistRun(Tables(spark, latest_extract.path), workspace).profiles
        workspace.stage.write(
            spark.read.parquet((latest_extract / "candidates").path), profiles
        )
        latest_extract.mark("_staged")
    log.info("the refreshed extract is %s", latest_extract.path)
    return spark.read.parquet((workspace.extracts.current(batch_id) / "movements").path)


def response_log_compaction(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
) -> DataFrame:
    """Deduplicate the response log and archive superseded responses.

    A response stays live if it is the latest response or latest answer for its key, the latest
    version of its record, or less than ``max_age`` days old. After compaction, this workspace's
    batch jobs read the live log plus newer files. Returns each response's reason and store.
    """
    tables = Tables(spark, data_dir)
    stores = Workspace(spark, work_dir).responses
    tables.require("lookup_responses")
    retention_reasons_df = compaction.compact(stores, tables, run_date, max_age)
    return (
        tables.lookup_responses.groupBy("response_id")
        .agg(F.count("*").alias("n_deliveries"))
        .join(stores.outcomes.read().drop("oclcnum"), "response_id")
        .join(retention_reasons_df, "response_id", "left")
        .withColumn("store", F.expr("if(reason IS NULL, 'archive', 'live')"))
        .fillna({"reason": "superseded"})
    )


def migrate_cache(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, old_cache: str
) -> DataFrame:
    """Migrate a legacy cache, a Parquet table keyed only by item, into the workspace's cache.

    A missing column or a null or duplicate ``item_id`` fails validation before any write. Existing
    workspace entries are preserved, so the migration is idempotent, even after later runs.
    Returns the migrated entries with their ``action``.
    """
    run = PicklistRun.open(spark, data_dir, work_dir)
    legacy_df = read_with_schema(spark, old_cache, cache_migration.LEGACY_CACHE_SCHEMA)
    cache_migration.validate_unique_item_ids(legacy_df)
    migrated_df = materialize(
        cache_migration.migrate_entries(legacy_df, run.selected_once())
    )
    new_entries_df = migrated_df.join(
        run.workspace.cache.read(), CACHE_KEY, "left_anti"
    )
    if not run.workspace.cache.version() or not new_entries_df.isEmpty():
        run.workspace.cache.add(new_entries_df)
    return migrated_df


def _read_feed(folder: Folder) -> ChangeFeed:
    if not folder.exists():
        raise FileNotFoundError(f"there is no feed under {folder.path}")
    paths = {
        name.removesuffix(".parquet"): (folder / name).path for name in folder.names()
    }
    if unknown_tables := paths.keys() - set(CATALOG_TABLES):
        raise ValueError(f"no catalog tables: {', '.join(sorted(unknown_tables))}")
    return {
        table: read_with_schema(folder.spark, path, f"{SCHEMAS[table]}, change string")
        for table, path in paths.items()
    }


def _apply_feed(
    initial_tables: Tables, workspace: Workspace, feed: ChangeFeed, batch_id: int
) -> None:
    """Write the updated extract, its candidates and the candidate changes as a single version."""
    spark = initial_tables.spark
    previous_extract = workspace.extracts.current()
    tables = (
        Tables(spark, previous_extract.path) if previous_extract else initial_tables
    )
    tables.require(*_EXTRACT_TABLES)
    affected_counts = catalog_changes.count_affected_rows(tables, feed)
    catalog_changes.validate_changes(affected_counts)
    old_candidates_df = (
        spark.read.parquet((previous_extract / "candidates").path)
        if previous_extract
        else _staged(tables, workspace)
    )

    with workspace.extracts.next_version(batch_id) as folder:
        refreshed_tables = Tables(spark, folder.path)

        def write_table(name: str) -> None:
            df = getattr(tables, name)
            if name in feed:
                df = catalog_changes.changed(df, feed[name], affected_counts[name])
            df.write.parquet(refreshed_tables.path(name))

        run_concurrently(
            spark, *(partial(write_table, name) for name in _EXTRACT_TABLES)
        )
        path = (folder / "candidates").path
        catalog_changes.refresh_candidates(
            old_candidates_df, refreshed_tables, feed
        ).write.parquet(path)
        changes_df = catalog_changes.movements(
            old_candidates_df, spark.read.parquet(path)
        )
        changes_df.write.parquet((folder / "movements").path)


def _staged(tables: Tables, workspace: Workspace) -> DataFrame:
    run = PicklistRun(tables, workspace)
    if not all(map(workspace.stage.has, run.profiles)):
        run.stage()
    return workspace.stage.read(run.profiles)
