"""Jobs that maintain and audit the lookup cache and build the worklist of pending lookups."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfready.functions.text import strip_delimiters
from shelfready.operators import cache, cache_reports, lookup_log
from shelfready.plans.run import PicklistRun
from shelfready.settings import LOOKUPS_PER_HOUR, MAX_CACHE_AGE_DAYS, RUN_DATE
from shelfready.sources.tables import Tables
from shelfready.sources.workspace import Workspace


def cache_freshness(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
) -> DataFrame:
    """Report each candidate's cache state (missing, stale or fresh), with the values if fresh."""
    run = PicklistRun.open(spark, data_dir, work_dir, run_date, max_age)
    return cache_reports.report_freshness(run.states(run.selected_once()))


def cache_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
) -> DataFrame:
    """Upsert the day's lookup results into the stored cache and return it. Nothing is deleted."""
    run = PicklistRun.open(spark, data_dir, work_dir, run_date, max_age)
    run.update_cache(run.results_for_update(run.selected_once()))
    return run.workspace.cache.read()


def lookup_worklist(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
) -> DataFrame:
    """Write the distinct identifiers that need a lookup to ``worklist`` for the fetcher."""
    run = PicklistRun.open(spark, data_dir, work_dir, run_date, max_age)
    return run.workspace.publish("worklist", _build_worklist(run))


def lookup_schedule(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
    per_batch: int = LOOKUPS_PER_HOUR,
) -> DataFrame:
    """Split the worklist into rate-limited hourly batches, longest-waiting items first."""
    run = PicklistRun.open(spark, data_dir, work_dir, run_date, max_age)
    return lookup_log.schedule_lookups(_build_worklist(run), per_batch)


def cache_callno_clean(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Strip stray delimiters from call numbers, overwrite the cache and flag changed entries."""
    workspace = Workspace(spark, work_dir)
    cleaned_callno = strip_delimiters("callno")
    entries = workspace.read_cache(Tables(spark, data_dir)).withColumns(
        {
            "callno": cleaned_callno,
            "changed": ~cleaned_callno.eqNullSafe(F.col("callno")),
        }
    )
    workspace.cache.replace(entries)
    return entries.select(*cache.CACHE_KEY, "callno", "changed")


def cache_entry_audit(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
) -> DataFrame:
    """Identify cache entries that are unused or based on an ISBN that has since been corrected."""
    run = PicklistRun.open(spark, data_dir, work_dir, run_date, max_age)
    entries = run.workspace.read_cache(run.tables)
    items = run.tables.mfhd_item
    return cache_reports.audit_entries(
        entries, run.selected_once(), items, run_date, max_age
    )


def cache_expiry_calendar(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
) -> DataFrame:
    """Return the upcoming run days on which fresh entries expire, to forecast lookup load."""
    run = PicklistRun.open(spark, data_dir, work_dir, run_date, max_age)
    return cache_reports.build_expiry_calendar(run.states(run.selected_once()), max_age)


def cache_age_tradeoff(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    lifetimes: Sequence[int] = (0, 7, 14, 30, 60, 90, 180),
) -> DataFrame:
    """Compare lookups saved with member copy missed for several cache TTLs, given in days."""
    run = PicklistRun.open(spark, data_dir, work_dir, run_date)
    cache_states = run.states(run.selected_once())
    return cache_reports.compare_cache_ttls(
        cache_states, run.workspace.responses.read(run.tables), lifetimes
    )


def cache_provenance(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Trace each cache entry to the latest response as of its date and check that they agree."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    responses = workspace.responses.read(tables, with_archive=True)
    return cache_reports.trace_provenance(workspace.read_cache(tables), responses)


def _build_worklist(run: PicklistRun) -> DataFrame:
    return cache.worklist(run.states(run.selected_once()), run.tables.mfhd_item)
