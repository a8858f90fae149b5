"""Daily pipeline: select and look up candidates, update the cache, export and count picklists."""

import hashlib
import logging
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfready.cluster import run_concurrently
from shelfready.functions.dates import format_date_stamp
from shelfready.operators.cache import METRIC_CONDITIONS
from shelfready.operators.candidates import Selection
from shelfready.operators.history import get_unrecorded_counts
from shelfready.operators.profiles import filter_profiles
from shelfready.plans.run import PicklistRun
from shelfready.settings import MAX_CACHE_AGE_DAYS, RUN_DATE
from shelfready.sources.journal import RunJournal
from shelfready.sources.tables import Tables, create_small_table
from shelfready.sources.workspace import Workspace

log = logging.getLogger(__name__)

_COUNTS_SCHEMA = ", ".join(
    f"{name} bigint" for name in (*METRIC_CONDITIONS, "n_picklist")
)
_SUMMARY_SCHEMA = f"profile string, {_COUNTS_SCHEMA}, history_added boolean"


def daily_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    profiles: Sequence[str] | None = None,
    run_date: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
    select: bool = True,
    look_up: bool = True,
    first_item: int | None = None,
    last_item: int | None = None,
) -> DataFrame:
    """Run the daily pipeline for the given profiles (default: all) and summarize it per profile.

    ``select`` stages the candidates, optionally limited to a range of item ids. ``look_up``
    evaluates the staged candidates, updates the cache and exports the picklists. The sizes of
    existing picklists are recorded regardless of these flags.

    To resume an interrupted run, call it again with the same arguments. Retries read the same cache
    version as the first attempt and all writes are idempotent, so the outputs and summary match an
    uninterrupted run. The summary is also stored under ``runs`` in the workspace.
    """
    tables = filter_profiles(Tables(spark, data_dir), profiles)
    run = PicklistRun(tables, Workspace(spark, work_dir), run_date, max_age)
    run.require_inputs(select, look_up)
    return run_day(run, select, look_up, first_item, last_item)[0]


def run_day(
    run: PicklistRun,
    select: bool = True,
    look_up: bool = True,
    first_item: int | None = None,
    last_item: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Execute the steps of :func:`daily_run` and return the summary and evaluated candidates."""
    spark = run.tables.spark
    workspace = run.workspace
    run_date = run.run_date

    def select_candidates() -> Selection | None:
        return Selection.of(run.tables, first_item, last_item) if select else None

    _, selection = run_concurrently(spark, run.adopt_history, select_candidates)

    options = repr(
        (run.profiles, run.max_age, select, look_up, first_item, last_item)
    ).encode()
    run_path = (
        f"runs/{format_date_stamp(run_date)}-{hashlib.sha256(options).hexdigest()[:12]}"
    )
    journal = RunJournal(workspace.root / run_path)
    start_versions = journal.begin(
        workspace.cache.version(), workspace.history.version()
    )
    log.info("%s starts from %s", run_path, start_versions)

    def process_candidates() -> DataFrame:
        if look_up:
            return run.look_up_staged(start_versions.cache_version, selection)[0]
        if selection:
            run.stage_selection(selection)
        return _get_unevaluated_rows(run)

    candidates, history_tail = run_concurrently(
        spark, process_candidates, run.history_end
    )
    counts, metrics = run_concurrently(
        spark, run.exported_counts, partial(_figures, candidates)
    )
    # History rows written by an interrupted attempt count as added by this run.
    history_unchanged = workspace.history.version() == start_versions.history_version
    prior_history = (
        history_tail.lines_of_the_day
        if history_unchanged
        else workspace.history.read(start_versions.history_version)
    )

    def publish_summary() -> DataFrame:
        new_counts = get_unrecorded_counts(prior_history, counts, run_date)
        summary_rows = [
            (profile, *metrics[profile], counts.get(profile, 0), profile in new_counts)
            for profile in run.profiles
        ]
        return workspace.publish(
            f"{run_path}/summary",
            create_small_table(spark, _SUMMARY_SCHEMA, summary_rows).coalesce(1),
        )

    _, summary = run_concurrently(
        spark, partial(run.record, counts, history_tail), publish_summary
    )
    journal.finish(start_versions)
    return summary, candidates


def _get_unevaluated_rows(run: PicklistRun) -> DataFrame:
    stage = run.workspace.stage
    staged_rows = stage.read(
        [profile for profile in run.profiles if stage.has(profile)]
    )
    return staged_rows.selectExpr("profile", "'' AS source", "'' AS guess")


def _figures(rows: DataFrame) -> dict[str, Sequence[int]]:
    """Collect metrics per profile, defaulting to zeros for profiles without candidates."""
    metrics = rows.groupBy("profile").agg(
        *(F.count_if(F.expr(condition)) for condition in METRIC_CONDITIONS.values())
    )
    return defaultdict(
        lambda: [0] * len(METRIC_CONDITIONS),
        {row[0]: row[1:] for row in metrics.collect()},
    )
