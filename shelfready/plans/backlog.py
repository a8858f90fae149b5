"""Jobs that report backlog size and age."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfready.operators import backlog, waiting_times
from shelfready.settings import RUN_DATE
from shelfready.sources.tables import Tables
from shelfready.sources.workspace import Workspace


def backlog_summary(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE
) -> DataFrame:
    """Write the daily snapshot of backlog size and age by language, and return it as written."""
    backlog_files = Workspace(spark, work_dir).backlog
    backlog_files.write_snapshot(
        backlog.summarize_backlog(Tables(spark, data_dir), run_date), run_date
    )
    return backlog_files.read_snapshot(run_date)


def treemap_export(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE
) -> DataFrame:
    """Write the daily snapshot and export it as JSON for the treemap."""
    workspace = Workspace(spark, work_dir)
    snapshot = backlog_summary(spark, data_dir, workspace.root.path, run_date=run_date)
    tiles = backlog.build_treemap_tiles(snapshot)
    workspace.backlog.write_treemap(tiles)
    return tiles


def backlog_rollup(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Roll up backlog size and age by language, by language group and overall."""
    return backlog.rollup(backlog.summarize_backlog(Tables(spark, data_dir), run_date))


def backlog_age_bands(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count waiting items by location and age band."""
    return backlog.count_by_age_band(Tables(spark, data_dir), run_date)


def backlog_quarterly_stack(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the current backlog's growth by quarter and language group, for a stacked chart."""
    return backlog.compute_quarterly_growth(Tables(spark, data_dir), run_date)


def oldest_per_location(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, size: int = 25
) -> DataFrame:
    """Return the ``size`` longest-waiting items per location; the default fits a book cart."""
    return backlog.get_oldest_items(Tables(spark, data_dir), run_date, size)


def approx_backlog_age_quantiles(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return approximate wait time quantiles for each language."""
    return backlog.estimate_age_quantiles(Tables(spark, data_dir), run_date)


def time_to_catalogue(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate backlog survival curves per language group, treating waiting items as censored."""
    return waiting_times.estimate_survival_curves(
        waiting_times.compute_wait_times(Tables(spark, data_dir), run_date)
    )
