"""Identify items that are waiting to be catalogued.

There is no explicit flag. An item is inferred to be waiting if its status is "in process", its
holdings record (MFHD) has no call number, and its bib record lacks the 902$a that cataloguers add.

Bibs and items join many-to-many on the MFHD. Each side is pre-aggregated so that count-only
reports avoid the join fan-out. Where the full join is needed, it is salted to handle skewed MFHDs
such as gift collections.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfready.cluster import materialize_concurrently
from shelfready.functions import marc
from shelfready.functions.text import first_token, repair_utf8
from shelfready.operators.skew import salted_join, skew_safe_join
from shelfready.rules import Rules
from shelfready.sources.tables import Tables

NO_CALL_NUMBER = "normalized_call_no IS NULL OR normalized_call_no = ''"

TITLE_TABLES = ("bib_text", "bib_mfhd", "mfhd_master", "shelf_location")

WAITING_COLUMNS = (
    "item_id",
    "bib_id",
    "mfhd_id",
    "language_code",
    "isbn",
    "title",
    "bib_format",
    "suppress_in_opac",
    "location_id",
    "location_code",
    "location_name",
    "create_date",
)


def lacks_902() -> Column:
    """Return a predicate for ``bib_text`` rows missing the 902$a that cataloguers add."""
    return marc.first_subfield("marc", "902", "a").isNull()


def get_uncatalogued_bibs(bib_text: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return bibs without a 902$a, keeping the ISBN's first token and repairing the title's UTF-8.

    ``extra_columns`` are additional expressions over ``bib_text``. They are evaluated at scan time
    to avoid shuffling full MARC records.
    """
    return bib_text.where(lacks_902()).select(
        "bib_id",
        "language_code",
        first_token("isbn").alias("isbn"),
        repair_utf8("title_brief").alias("title"),
        "bib_format",
        "suppress_in_opac",
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def get_unshelved_titles(tables: Tables, **extra_columns: Column) -> DataFrame:
    """Return one row per link from an uncatalogued bib to an MFHD without a call number."""
    holdings = tables.mfhd_master.where(NO_CALL_NUMBER).select("mfhd_id", "location_id")
    return (
        tables.bib_mfhd.join(holdings, "mfhd_id")
        .join(get_uncatalogued_bibs(tables.bib_text, **extra_columns), "bib_id")
        .join(tables.shelf_location, "location_id")
    )


def get_titles_with_link_counts(tables: Tables, **extra_columns: Column) -> DataFrame:
    """Return the distinct rows of :func:`get_unshelved_titles`, with counts in ``n_links``."""
    link_counts = tables.bib_mfhd.groupBy("bib_id", "mfhd_id").agg(
        F.count("*").alias("n_links")
    )
    return get_unshelved_titles(tables.replace(bib_mfhd=link_counts), **extra_columns)


def is_in_process(spark: SparkSession) -> Column:
    """Return a predicate for the "in process" statuses defined by the session's rules."""
    return F.col("item_status").isin(Rules.of(spark).statuses)


def in_process(item_status: DataFrame) -> DataFrame:
    """Filter to rows with an "in process" status."""
    return item_status.where(is_in_process(item_status.sparkSession))


def get_items_in_process(tables: Tables) -> DataFrame:
    """Return one row per in-process item, with its in-process status count in ``n_statuses``."""
    statuses_by_item = in_process(tables.item_status).groupBy("item_id")
    return statuses_by_item.agg(F.count("*").alias("n_statuses")).join(
        tables.mfhd_item, "item_id"
    )


def get_waiting_rows(tables: Tables) -> DataFrame:
    """Return all waiting item-bib pairs, preserving duplicates from repeated links and statuses."""
    items = get_items_in_process(tables).withColumnRenamed("n_statuses", "n_copies")
    titles = get_titles_with_link_counts(tables).withColumnRenamed(
        "n_links", "n_copies"
    )
    return salted_join(*materialize_concurrently(items, titles), "mfhd_id")


def get_waiting_titles(tables: Tables, **extra_columns: Column) -> DataFrame:
    """Return the links in :func:`get_waiting_rows`, each with ``n_rows`` and ``oldest_created``."""
    mfhd_stats = (
        get_items_in_process(tables)
        .groupBy("mfhd_id")
        .agg(
            F.sum("n_statuses").alias("n_rows"),
            F.min("create_date").alias("oldest_created"),
        )
    )
    return skew_safe_join(
        get_unshelved_titles(tables, **extra_columns), mfhd_stats, "mfhd_id"
    )


def get_waiting_bibs(tables: Tables, **extra_columns: Column) -> DataFrame:
    """Return one row per waiting bib, with its count of distinct waiting items in ``n_items``."""
    holdings = tables.mfhd_master.where(NO_CALL_NUMBER).join(
        tables.shelf_location, "location_id"
    )
    mfhd_counts = (
        get_items_in_process(tables)
        .groupBy("mfhd_id")
        .count()
        .join(holdings, "mfhd_id")
    )
    bib_counts = (
        tables.bib_mfhd.distinct()
        .transform(skew_safe_join, mfhd_counts, "mfhd_id")
        .groupBy("bib_id")
        .agg(F.sum("count").alias("n_items"))
    )
    return get_uncatalogued_bibs(tables.bib_text, **extra_columns).join(
        bib_counts, "bib_id"
    )


def get_distinct_waiting_items(tables: Tables) -> DataFrame:
    """Return one row per waiting item, with its location, lowest bib id and that bib's title."""
    first_bib_per_mfhd = (
        get_unshelved_titles(tables)
        .groupBy("mfhd_id", "location_id", "location_name")
        .agg(
            F.min("bib_id").alias("bib_id"), F.min_by("title", "bib_id").alias("title")
        )
    )
    return get_items_in_process(tables).join(first_bib_per_mfhd, "mfhd_id")
