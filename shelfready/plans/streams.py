"""Incremental jobs that process files added since their last run and return the stored table.

To run a stream continuously instead, get its job from :mod:`shelfready.streaming` and ``start`` it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfready.functions import copy_rules, marc
from shelfready.settings import MAX_CACHE_AGE_DAYS, RUN_DATE
from shelfready.sources.tables import Tables
from shelfready.sources.workspace import Workspace
from shelfready.streaming import counts, monitoring, records


def stream_cache_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
) -> DataFrame:
    """Evaluate incoming responses and upsert the verdicts into the cache."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    return records.cache_refresh(tables, workspace, run_date, max_age).catch_up()


def stream_record_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the latest version of each union record and return an index of the store."""
    records_df = records.record_store(
        Tables(spark, data_dir), Workspace(spark, work_dir)
    ).catch_up()
    derived_columns = {
        **copy_rules.features("marc"),
        "title": marc.title_proper("marc"),
    }
    return records_df.withColumns(derived_columns).select(
        "oclcnum", "response_id", "fetched_at", "first_seen", "elvi", "callno", "title"
    )


def stream_member_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Record when member copy was first seen for each waiting title."""
    alerts_df = records.member_alerts(
        Tables(spark, data_dir), Workspace(spark, work_dir)
    ).catch_up()
    return alerts_df.withColumnsRenamed(
        {"identifier": "isbn", "fetched_at": "member_since"}
    )


def stream_lookup_health(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of lookup outcomes to monitor the union catalog during a run."""
    return monitoring.lookup_health(
        Tables(spark, data_dir), Workspace(spark, work_dir)
    ).catch_up()


def stream_lookup_bursts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect bursts of repeated lookups for the same key, which abuse the remote service."""
    slots_df = monitoring.lookup_slots(
        Tables(spark, data_dir), Workspace(spark, work_dir)
    ).catch_up()
    return monitoring.detect_bursts(slots_df)


def stream_backlog_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update backlog size and age by language as item statuses arrive."""
    totals_df = counts.backlog_counts(
        Tables(spark, data_dir), Workspace(spark, work_dir)
    ).catch_up()
    return totals_df.drop("last_batch")


def stream_history_append(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest and deduplicate count history rows as runs report them."""
    return counts.history_lines(
        Tables(spark, data_dir), Workspace(spark, work_dir)
    ).catch_up()
