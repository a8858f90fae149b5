"""Jobs that evaluate candidates and build picklists from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfready.cluster import materialize
from shelfready.operators import cache, cache_reports, carts, picklists
from shelfready.operators.profiles import Profile, build_profile_table
from shelfready.plans.run import PicklistRun
from shelfready.settings import MAX_CACHE_AGE_DAYS, RUN_DATE
from shelfready.sources.cart_files import write_cart_lists
from shelfready.sources.tables import Tables
from shelfready.sources.workspace import Workspace

# A typical custom profile: ordered books in a known foreign language that have good member copy.
ORDERED_FOREIGN_BOOKS = Profile(
    profile="custom",
    languages=("eng", "und", "zxx"),
    exclude_languages=True,
    format_prefix="a",
    with_vendor=True,
    keep_rule="member_good_level",
)

_ENRICHED_COLUMNS = (
    "profile",
    "member_rule",
    "item_id",
    "bib_id",
    "isbn",
    "source",
    *cache.RESULT_DEFAULTS,
)


def enrich_candidates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
    select: bool = True,
) -> DataFrame:
    """Enrich each candidate with its verdict, from the cache if fresh, else from the union record.

    If ``select`` is false, read the staged candidates from the workspace instead of the catalog.
    """
    run = PicklistRun.open(spark, data_dir, work_dir, run_date, max_age)
    enriched_df = (
        cache.enriched(*run.selected_with_results())
        if select
        else _enrich_with_results(run, run.staged())
    )
    return enriched_df.select(*_ENRICHED_COLUMNS)


def build_picklists(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
) -> DataFrame:
    """Export and return each profile's picklist of items that are quick to catalogue."""
    return PicklistRun.open(
        spark, data_dir, work_dir, run_date, max_age
    ).build_picklists()


def cart_pull_lists(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cart_size: int = 25,
    run_date: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
) -> DataFrame:
    """Build cart lists by location from the overlapping picklists and write them to ``carts``.

    Items are deduplicated across picklists. Each is assigned to the most specialised team that
    lists it, meaning the one with the shortest picklist.
    """
    run = PicklistRun.open(spark, data_dir, work_dir, run_date, max_age)
    detail_columns = "location_id", "mfhd_id", "title"
    picklist_df = _enrich_with_results(
        run, run.selected_once(*detail_columns), *detail_columns
    ).where(picklists.is_kept())
    picklist_df = picklist_df.select("profile", "item_id", "bib_id", *detail_columns)
    carts_df = materialize(
        carts.assign_cart_slots(picklist_df, run.tables.item_barcode, cart_size)
    )
    write_cart_lists(carts_df, run.workspace.root / "carts", run.profiles)
    return carts_df


def custom_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    definition: Profile = ORDERED_FOREIGN_BOOKS,
    run_date: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
) -> DataFrame:
    """Export the picklist for a user-defined profile to a separate ``custom`` directory."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    tables = tables.replace(
        report_profiles=build_profile_table(tables.shelf_location, definition),
        lookup_cache=workspace.read_cache(tables),
    )
    custom_workspace = Workspace(spark, (workspace.root / "custom").path)
    return PicklistRun(tables, custom_workspace, run_date, max_age).build_picklists()


def recheck_one_profile(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    profile: str = "recap",
    run_date: date = RUN_DATE,
    select: bool = True,
) -> DataFrame:
    """Rebuild one picklist from its staged candidates, bypassing and then updating the cache.

    If ``select`` is true, refresh the profile's staged candidates first.
    """
    tables = Tables(spark, data_dir)
    profile_df = tables.report_profiles.where(F.col("profile") == profile)
    tables = tables.replace(report_profiles=profile_df)
    run = PicklistRun(tables, Workspace(spark, work_dir), run_date, max_age=0)
    if select:
        run.stage()
    _, picklist_df = run.look_up_staged()
    return picklist_df.drop("place", "vendor")


def copy_quality_mix(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
) -> DataFrame:
    """Count candidates by profile and copy quality, with subtotals, for workload planning."""
    run = PicklistRun.open(spark, data_dir, work_dir, run_date, max_age)
    return picklists.summarize_copy_quality(
        _enrich_with_results(run, run.selected_once(), "n_rows")
    )


def verdict_conflicts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
) -> DataFrame:
    """Find items that qualify as member copy for one team but not for another."""
    run = PicklistRun.open(spark, data_dir, work_dir, run_date, max_age)
    return picklists.find_verdict_conflicts(
        _enrich_with_results(run, run.selected_once())
    )


def picklist_changes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
) -> DataFrame:
    """Find items that a full recheck on the run date would add to or remove from each picklist."""
    run = PicklistRun.open(spark, data_dir, work_dir, run_date, max_age)
    candidates_df = materialize(run.selected_once())
    # Keys without a fresh cache entry are looked up either way, so only fresh ones can change.
    fresh_df = materialize(run.states(candidates_df).where("cache_state = 'fresh'"))
    rechecked_df = cache_reports.resolve_without_cache(
        fresh_df, run.workspace.responses.read(run.tables)
    )
    return picklists.changes(candidates_df, fresh_df, rechecked_df)


def picklist_review_sample(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    max_age: int = MAX_CACHE_AGE_DAYS,
    size: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Return a reproducible random sample of each picklist for manual review of the verdicts."""
    run = PicklistRun.open(spark, data_dir, work_dir, run_date, max_age)
    picklist_df = picklists.select_picklist_rows(
        _enrich_with_results(run, run.selected_once())
    )
    return picklists.sample_picklists(picklist_df, size, seed)


def _enrich_with_results(
    run: PicklistRun, df: DataFrame, *extra_columns: str
) -> DataFrame:
    df = materialize(
        df.select(
            "profile", "keep_rule", *cache.CACHE_KEY, "bib_id", "isbn", *extra_columns
        )
    )
    return cache.enriched(df, run.results(df))
