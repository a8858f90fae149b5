"""Jobs that evaluate union catalog records and match them to the waiting titles."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from shelfready.cluster import materialize
from shelfready.operators import copy_reports, linking, shelflist
from shelfready.sources.tables import Tables
from shelfready.sources.workspace import Workspace


def copy_confirmation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Check whether each union record matched by ISBN describes the waiting title."""
    tables = Workspace(spark, work_dir).with_live_log(Tables(spark, data_dir))
    return copy_reports.confirm_matches(tables)


def copy_overlay(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge confirmed member copy into the brief local records, and write them to ``overlays``."""
    workspace = Workspace(spark, work_dir)
    overlays_df = copy_reports.overlays(
        workspace.with_live_log(Tables(spark, data_dir))
    )
    return workspace.publish("overlays", overlays_df)


def shelflist_assignment(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign member-copy call numbers to waiting MFHDs and find their shelf positions.

    Call numbers that are unique within their location are published to ``shelflist/updates`` with
    the ``mfhd_master`` schema. Conflicting call numbers go to ``shelflist/review``.
    """
    workspace = Workspace(spark, work_dir)
    tables = workspace.with_live_log(Tables(spark, data_dir))
    assignments_df = materialize(
        shelflist.with_shelf_neighbours(
            shelflist.propose_call_numbers(tables), tables.mfhd_master
        )
    )
    update_exprs = "mfhd_id", "location_id", "call_no AS normalized_call_no"
    workspace.publish(
        "shelflist/updates",
        assignments_df.where("n_clashes = 0").selectExpr(*update_exprs),
    )
    workspace.publish("shelflist/review", assignments_df.where("n_clashes > 0"))
    return assignments_df


def vendor_copy_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vendors by how many of the waiting titles they supplied have member copy."""
    return copy_reports.compute_vendor_yield(Tables(spark, data_dir))


def language_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare catalog and union record language codes, since a wrong code misroutes an item."""
    return copy_reports.compare_languages(Tables(spark, data_dir))


def top_subject_headings(
    spark: SparkSession, data_dir: str, *, size: int = 10
) -> DataFrame:
    """Return the most common topical headings in the backlog for each language."""
    return copy_reports.get_top_headings(Tables(spark, data_dir), size)


def non_member_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reasons retrieved records fail the general member-copy rule, by encoding level."""
    return copy_reports.count_weak_copy_reasons(
        Tables(spark, data_dir).lookup_responses
    )


def rule_variant_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records gained or lost under each proposed change to the member-copy rule."""
    return copy_reports.compare_rule_variants(Tables(spark, data_dir).lookup_responses)


def marc_field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count MARC tag and subfield usage in the local and union records."""
    return copy_reports.count_field_usage(Tables(spark, data_dir))


def edition_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ISBNs that resolve to related records, so copy can be reused within a cluster."""
    return linking.cluster_editions(Tables(spark, data_dir).lookup_responses)


def copy_under_other_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member copy logged under other keys for titles whose own lookup returned none."""
    return linking.find_copy_under_other_keys(Tables(spark, data_dir))


def merged_number_resolution(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Map each merged control number to its current one and count cache entries using the old."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    responses_df = workspace.responses.read(tables, with_archive=True)
    return linking.resolve_merged_control_numbers(
        responses_df, workspace.read_cache(tables)
    )


def title_match_without_isbn(
    spark: SparkSession, data_dir: str, *, min_similarity: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Fuzzy-match waiting titles that have no ISBN to union records by title similarity."""
    return linking.match_similar_titles(Tables(spark, data_dir), min_similarity)
