"""Jobs that check the data quality of the library's local catalog."""

from pyspark.sql import DataFrame, SparkSession

from shelfready.operators import catalog_quality, linking
from shelfready.sources.tables import Tables
from shelfready.sources.workspace import Workspace


def local_marc_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cataloguer's 902$a, receipt date, 008 field and place from each local record."""
    return catalog_quality.extract_local_fields(Tables(spark, data_dir).bib_text)


def title_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip truncated UTF-8 sequences from brief titles and report how much was removed."""
    return catalog_quality.repair_titles(Tables(spark, data_dir).bib_text)


def local_subject_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each waiting title for a subject or literary form before it is looked up."""
    return catalog_quality.precheck_subjects(Tables(spark, data_dir))


def isbn_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw ISBN, normalize it to ISBN-13 and flag it if it needs repair for lookup."""
    validated_bibs = catalog_quality.with_isbn_validation(
        Tables(spark, data_dir).bib_text
    )
    return validated_bibs.select("bib_id", "isbn_state", "isbn13", "needs_repair")


def repaired_isbn_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ISBNs to fetch as ISBN-13 because hyphens or spaces break their lookups."""
    return catalog_quality.find_unqueried_repaired_isbns(Tables(spark, data_dir))


def duplicate_bibs_by_isbn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bib records that share a valid ISBN after normalization."""
    return catalog_quality.find_shared_isbns(Tables(spark, data_dir).bib_text)


def already_catalogued_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find waiting titles that duplicate an already catalogued record and need no lookup."""
    return catalog_quality.find_catalogued_duplicates(Tables(spark, data_dir))


def waiting_signal_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the three waiting signals by location to find partially processed records."""
    return catalog_quality.count_by_waiting_signals(Tables(spark, data_dir))


def catalog_integrity_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count and quarantine broken links that joins would silently drop or duplicate."""
    tables = Tables(spark, data_dir)
    broken_links = Workspace(spark, work_dir).quarantine(
        "links", catalog_quality.find_broken_links(tables)
    )
    return catalog_quality.summarize_integrity_checks(tables, broken_links)


def bound_with_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bound-with titles, which must be retrieved and catalogued together."""
    tables = Tables(spark, data_dir)
    return linking.group_bound_with_bibs(tables.bib_mfhd, tables.mfhd_item)
