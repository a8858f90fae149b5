"""Candidate selection: match waiting items against all report profiles in a single pass."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize, run_concurrently, get_shared_dir
from shelfready.functions import marc
from shelfready.operators.skew import salted_join, skew_safe_join
from shelfready.operators.waiting import (
    get_titles_with_link_counts,
    get_items_in_process,
)
from shelfready.sources.stage import CANDIDATE_COLUMNS
from shelfready.sources.tables import Tables

# Selection predicates for the output of join_titles_to_profiles. They never evaluate to null.
IS_UNSUPPRESSED = "(suppress_in_opac <=> 'N')"
LANGUAGE_FILTER = (
    "((language_code != '' AND (array_contains(languages, language_code) IS TRUE)"
    " != exclude_languages) IS TRUE)"
)
FORMAT_FILTER = (
    "(format_prefix IS NULL OR startswith(bib_format, format_prefix) IS TRUE)"
)
ISBN_FILTER = "CASE isbn_mode WHEN 'any' THEN true WHEN 'raw' THEN has_typed_isbn ELSE isbn IS NOT NULL END"
TITLE_FILTER = " AND ".join(
    [IS_UNSUPPRESSED, LANGUAGE_FILTER, FORMAT_FILTER, ISBN_FILTER]
)
# These expressions require the n_orders column added by with_order_counts.
VENDOR_ORDER_FILTER = "(NOT with_vendor OR n_orders IS NOT NULL)"
ROWS_PER_ITEM = "n_links * if(with_vendor, n_orders, 1)"

_ORDER_JOIN_KEY = ["bib_id", "with_vendor"]


def join_titles_to_profiles(tables: Tables, how: str = "inner") -> DataFrame:
    """Join each unshelved title, with its ``n_links``, to every profile that lists its location."""
    titles = get_titles_with_link_counts(
        tables,
        has_typed_isbn=F.expr("(isbn != '') IS TRUE"),
        place=marc.publication_place("marc"),
    )
    profile_locations = tables.report_profiles.withColumn(
        "location_code", F.explode(F.array_distinct("location_codes"))
    )
    return titles.join(profile_locations.drop("location_codes"), "location_code", how)


def get_vendor_orders(tables: Tables) -> DataFrame:
    """Return the ``bib_id`` and ``vendor`` of each order line that has both."""
    order_lines = tables.order_line.where(
        "vendor_code IS NOT NULL AND bib_id IS NOT NULL"
    )
    return order_lines.selectExpr("bib_id", "vendor_code AS vendor")


def with_order_counts(titles: DataFrame, tables: Tables) -> DataFrame:
    """Add ``n_orders``, the number of the bib's order lines that have a vendor.

    The count is null if there are none or the profile does not show vendors.
    """
    order_counts = (
        get_vendor_orders(tables).groupBy("bib_id").agg(F.count("*").alias("n_orders"))
    )
    return skew_safe_join(
        titles,
        _filter_for_vendor_profiles(order_counts, tables),
        _ORDER_JOIN_KEY,
        "left",
    )


def get_items_with_counts(tables: Tables) -> DataFrame:
    """Return one row per in-process item, with ``n_statuses`` and ``n_barcodes`` (null if none)."""
    barcode_counts = tables.item_barcode.groupBy("item_id").agg(
        F.count("*").alias("n_barcodes")
    )
    return get_items_in_process(tables).join(barcode_counts, "item_id", "left")


def get_pickable_items(
    tables: Tables, first_item: int | None = None, last_item: int | None = None
) -> DataFrame:
    """Return barcoded in-process items in an id range, with row multiplicity as ``n_copies``."""
    items = get_items_with_counts(tables).where("n_barcodes IS NOT NULL")
    if first_item is not None:
        items = items.where(F.col("item_id") >= first_item)
    if last_item is not None:
        items = items.where(F.col("item_id") <= last_item)
    n_copies_expr = "n_statuses * n_barcodes AS n_copies"
    return items.selectExpr("item_id", "mfhd_id", "create_date", n_copies_expr)


@dataclass(frozen=True)
class Selection:
    """The three inputs of the candidate join, materialized before the join fans out.

    ``titles`` holds the titles that match a profile, ``orders`` their order lines by vendor, and
    ``items`` the pickable items. Each input stores duplicate rows as a count.
    """

    titles: DataFrame
    orders: DataFrame
    items: DataFrame

    @classmethod
    def of(
        cls, tables: Tables, first_item: int | None = None, last_item: int | None = None
    ) -> "Selection":
        """Build a selection from the catalog, optionally for an inclusive range of item ids."""

        def load_titles() -> DataFrame:
            matched_titles = join_titles_to_profiles(tables).where(TITLE_FILTER)
            output_columns = [
                name for name in CANDIDATE_COLUMNS if name in matched_titles.columns
            ]
            return materialize(
                matched_titles.selectExpr(
                    *output_columns, "mfhd_id", "with_vendor", "n_links"
                )
            )

        def load_orders() -> DataFrame:
            grouped_orders = get_vendor_orders(tables).groupBy("bib_id", "vendor")
            order_counts = grouped_orders.agg(F.count("*").alias("n_orders"))
            return materialize(
                _filter_for_vendor_profiles(order_counts, tables).drop("with_vendor")
            )

        def load_items() -> DataFrame:
            return materialize(get_pickable_items(tables, first_item, last_item))

        get_shared_dir(tables.spark)
        return cls(
            *run_concurrently(tables.spark, load_titles, load_orders, load_items)
        )

    def rows(self) -> DataFrame:
        """Join the inputs to produce the rows described in :func:`candidates`."""
        vendor_titles = salted_join(
            self.titles.where("with_vendor"), self.orders, "bib_id"
        )
        non_vendor_titles = self.titles.where("NOT with_vendor").drop("place")
        titles = (
            vendor_titles.unionByName(non_vendor_titles, allowMissingColumns=True)
            .withColumn("n_copies", F.expr("n_links * coalesce(n_orders, 1)"))
            .drop("with_vendor", "n_links", "n_orders")
        )
        return salted_join(self.items, titles, "mfhd_id").selectExpr(*CANDIDATE_COLUMNS)

    def lowest_bibs(self) -> DataFrame:
        """Return one row per profile and item, with the lowest ``bib_id`` and its lookup ISBN."""
        titles = self.titles
        vendor_titles = skew_safe_join(
            titles.where("with_vendor"), self.orders, "bib_id", "left_semi"
        )
        lowest_bib_by_mfhd = (
            vendor_titles.unionByName(titles.where("NOT with_vendor"))
            .groupBy("mfhd_id", "profile")
            .agg(
                F.expr("min(bib_id) AS bib_id"), F.expr("min_by(isbn, bib_id) AS isbn")
            )
        )
        items = skew_safe_join(self.items, lowest_bib_by_mfhd, "mfhd_id")
        return items.selectExpr("profile", "item_id", "bib_id", "isbn")


def candidates(
    tables: Tables, first_item: int | None = None, last_item: int | None = None
) -> DataFrame:
    """Return the waiting items of every profile, optionally for an inclusive range of item ids.

    An item appears once per combination of link, status row and barcode row and, for profiles that
    show vendors, order line. Items without a barcode cannot be picked and are excluded. Duplicates
    are carried as counts and expanded to rows only after the final join has distributed them.
    """
    return Selection.of(tables, first_item, last_item).rows()


def select_distinct_candidates(tables: Tables, *extra_columns: str) -> DataFrame:
    """Return one row per profile and item, with its lowest bib's id and ``isbn``, and ``n_rows``.

    ``n_rows`` is the item's row count in the profile's :func:`candidates`. Titles are aggregated to
    one row per MFHD and profile before the join to items, which avoids fan-out.
    ``extra_columns`` may include ``title``, ``location_id``, ``mfhd_id`` and ``create_date``.
    """
    lowest_bib_columns = (
        "isbn",
        *(name for name in ("title", "location_id") if name in extra_columns),
    )
    titles = (
        with_order_counts(join_titles_to_profiles(tables).where(TITLE_FILTER), tables)
        .where(VENDOR_ORDER_FILTER)
        .groupBy("mfhd_id", "profile")
        .agg(
            F.min("bib_id").alias("bib_id"),
            *(F.min_by(name, "bib_id").alias(name) for name in lowest_bib_columns),
            F.expr(f"sum({ROWS_PER_ITEM}) AS n_title_rows"),
        )
    )
    return skew_safe_join(get_pickable_items(tables), titles, "mfhd_id").selectExpr(
        "profile",
        "item_id",
        "bib_id",
        "isbn",
        "n_copies * n_title_rows AS n_rows",
        *extra_columns,
    )


def with_rules(candidate_rows: DataFrame, report_profiles: DataFrame) -> DataFrame:
    """Add each candidate's ``member_rule`` and ``keep_rule``."""
    rules = report_profiles.select("profile", "member_rule", "keep_rule")
    return candidate_rows.join(rules, "profile")


def _filter_for_vendor_profiles(orders: DataFrame, tables: Tables) -> DataFrame:
    """Flag orders ``with_vendor``; return no rows and skip the scan if no profile shows vendors."""
    has_vendor_profiles = not tables.report_profiles.where("with_vendor").isEmpty()
    return orders.where(F.lit(has_vendor_profiles)).withColumn(
        "with_vendor", F.lit(True)
    )
