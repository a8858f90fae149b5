"""Jobs that record picklist sizes and track them over time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfready.cluster import materialize, run_concurrently
from shelfready.operators import history, history_feeds
from shelfready.plans.daily import run_day
from shelfready.plans.imports import import_history
from shelfready.plans.run import PicklistRun
from shelfready.settings import MAX_CACHE_AGE_DAYS, RUN_DATE
from shelfready.sources.history_files import write_series
from shelfready.sources.tables import SCHEMAS, Tables, create_small_table
from shelfready.sources.workspace import Workspace
from shelfready.streaming.counts import history_lines


def history_append(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
) -> DataFrame:
    """Export and count the picklists, record the counts, and return the history with ``is_new``."""
    run = PicklistRun.open(spark, data_dir, work_dir, run_date, max_age)
    run_concurrently(spark, run.adopt_history, run.build_picklists)
    existing_rows = run.workspace.history.read()
    new_rows = run.record(run.exported_counts())
    return existing_rows.withColumn("is_new", F.lit(False)).union(
        new_rows.withColumn("is_new", F.lit(True))
    )


def picklist_trends(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each picklist's time series to ``trends``, scaled for its sparkline, and return it."""
    points = materialize(
        history.build_sparklines(_load_history(spark, data_dir, work_dir))
    )
    write_series(points, (Workspace(spark, work_dir).root / "trends").path)
    return points


def update_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    old_files: str | None = None,
    reported_dir: str | None = None,
    run_date: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
) -> DataFrame:
    """Update the history from legacy files, reported counts and a daily run, then publish trends.

    ``old_files`` is a directory of CSV histories. Reported counts are streamed from the
    ``count_history`` table in ``reported_dir``, which defaults to the extract. Each source appends
    only rows missing from the history, so the job is idempotent and safe to retry if interrupted.
    """
    workspace = Workspace(spark, work_dir)
    tables = Tables(
        spark,
        data_dir,
        count_history=create_small_table(spark, SCHEMAS["count_history"]),
    )
    run = PicklistRun(tables, workspace, run_date, max_age)
    run.require_inputs()
    if old_files is not None:
        import_history(spark, old_files, workspace.root.path)
    history_lines(Tables(spark, reported_dir or data_dir), workspace).catch_up()
    run_day(run)
    return publish_history(spark, workspace.root.path)


def publish_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return ``trends`` using only the history stored in the workspace at ``data_dir``.

    Each distinct history row becomes one point, tagged with the ``origin`` that first supplied it.
    """
    workspace = Workspace(spark, data_dir)
    points = materialize(history_feeds.build_chart_points(workspace.history.entries()))
    write_series(points, (workspace.root / "trends").path, "point_no")
    return points


def picklist_index(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return each picklist's size, latest change and freshness, for a download page."""
    return history.get_latest_state(_load_history(spark, data_dir, work_dir), run_date)


def trend_extent(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the date range, count range and latest point of each time series."""
    return history.compute_extents(_load_history(spark, data_dir, work_dir)).drop(
        "latest_seq"
    )


def history_quarterly(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return quarterly metrics per picklist, for grouped and stacked charts."""
    return history.summarize_by_quarter(_load_history(spark, data_dir, work_dir))


def history_missed_runs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Find periods in which a picklist missed its Tuesday-to-Saturday refresh schedule."""
    return history.find_missed_runs(_load_history(spark, data_dir, work_dir), run_date)


def history_jumps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect spikes and drops in picklist size, which suggest failed runs or bulk removals."""
    return history.detect_outliers(_load_history(spark, data_dir, work_dir))


def picklist_count_forecast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    days_ahead: int = 30,
) -> DataFrame:
    """Fit a linear trend per picklist and forecast its size in ``days_ahead`` days."""
    target_date = run_date + timedelta(days=days_ahead)
    return history.forecast_counts(
        _load_history(spark, data_dir, work_dir), target_date
    )


def _load_history(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> DataFrame:
    history_table = Workspace(spark, work_dir).history
    return history_feeds.get_full_history(
        history_table, Tables(spark, data_dir).count_history
    )
