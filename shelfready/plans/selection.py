"""Jobs that find the waiting items and route them to the report profiles."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfready.cluster import run_concurrently
from shelfready.operators import selection_reports
from shelfready.operators.candidates import candidates, select_distinct_candidates
from shelfready.operators.profiles import filter_profiles
from shelfready.operators.waiting import WAITING_COLUMNS, get_waiting_rows
from shelfready.plans.run import PicklistRun
from shelfready.sources.stage import CandidateStage
from shelfready.sources.tables import Tables
from shelfready.sources.workspace import Workspace

# Inclusive lower and upper item id bounds; None leaves that end unbounded.
ItemRange = tuple[int | None, int | None]


def waiting_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items likely still waiting to be catalogued, with one row per linked title."""
    return get_waiting_rows(Tables(spark, data_dir)).select(*WAITING_COLUMNS)


def select_candidates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    profiles: Sequence[str] | None = None,
    first_item: int | None = None,
    last_item: int | None = None,
) -> DataFrame:
    """Stage waiting items for the given profiles (all by default) and return the staged rows."""
    run = PicklistRun(
        filter_profiles(Tables(spark, data_dir), profiles), Workspace(spark, work_dir)
    )
    run.stage(first_item, last_item)
    return run.workspace.stage.read(run.profiles)


def candidates_item_range(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    ranges: dict[str, ItemRange] | None = None,
) -> DataFrame:
    """Select and stage each named item id range separately, to split or resume a large run.

    The default ranges are the lowest quarter, the middle half and the highest quarter of the ids.
    """
    run = PicklistRun(Tables(spark, data_dir), Workspace(spark, work_dir))
    profiles = run.profiles

    def stage_range(name: str, bounds: ItemRange) -> DataFrame:
        stage = CandidateStage(run.workspace.root / "candidate_ranges" / name)
        stage.write(candidates(run.tables, *bounds), profiles)
        return stage.read(profiles).select(F.lit(name).alias("id_range"), "*")

    ranges = ranges or _default_item_ranges(run.tables.mfhd_item)
    staged_dfs = run_concurrently(
        spark, *(partial(stage_range, *named_range) for named_range in ranges.items())
    )
    return reduce(DataFrame.union, staged_dfs)


def selection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the waiting rows remaining after each selection filter, per profile."""
    return selection_reports.compute_funnel(Tables(spark, data_dir))


def unrouted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the waiting items that match no profile, with the reason."""
    return selection_reports.find_unrouted_items(Tables(spark, data_dir))


def profile_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure item overlap between profiles, so that two teams do not search for the same item."""
    return selection_reports.overlap(
        select_distinct_candidates(Tables(spark, data_dir))
    )


def repeated_candidate_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the causes of duplicate candidate rows that inflate a profile's counts."""
    return selection_reports.explain_duplicate_candidates(Tables(spark, data_dir))


def _default_item_ranges(mfhd_item: DataFrame) -> dict[str, ItemRange]:
    min_id, max_id = mfhd_item.agg(F.min("item_id"), F.max("item_id")).fillna(0).first()
    quarter_span = (max_id - min_id) // 4
    lower = min_id + quarter_span
    upper = max_id - quarter_span
    return {
        "low": (None, lower - 1),
        "middle": (lower, upper),
        "high": (upper + 1, None),
    }
