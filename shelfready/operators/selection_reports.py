"""Reports on candidate selection: filter funnel, unrouted items, profile overlap and duplicates.

They multiply link, status, barcode and order counts instead of materializing the join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize_concurrently
from shelfready.operators.candidates import (
    FORMAT_FILTER,
    IS_UNSUPPRESSED,
    ISBN_FILTER,
    LANGUAGE_FILTER,
    VENDOR_ORDER_FILTER,
    ROWS_PER_ITEM,
    TITLE_FILTER,
    get_items_with_counts,
    join_titles_to_profiles,
    with_order_counts,
)
from shelfready.operators.skew import salted_join, skew_safe_join
from shelfready.sources.tables import Tables


def compute_funnel(tables: Tables) -> DataFrame:
    """Count the waiting rows that remain after each successive selection filter, per profile."""
    mfhd_counts = (
        get_items_with_counts(tables)
        .groupBy("mfhd_id")
        .agg(
            F.expr("sum(n_statuses) AS n_waiting"),
            F.expr("sum(if(n_barcodes IS NULL, 0, n_statuses)) AS n_with_barcode"),
            F.expr("sum(n_statuses * n_barcodes) AS n_per_barcode"),
        )
    )
    # Each step maps to its filter condition and the number of rows a link represents at that step.
    steps = {
        "n_location": ("true", "n_waiting"),
        "n_language": (LANGUAGE_FILTER, "n_waiting"),
        "n_format": (FORMAT_FILTER, "n_waiting"),
        "n_unsuppressed": (IS_UNSUPPRESSED, "n_waiting"),
        "n_isbn": (ISBN_FILTER, "n_waiting"),
        "n_barcoded": ("true", "n_with_barcode"),
        "n_ordered": (VENDOR_ORDER_FILTER, "n_with_barcode"),
        "n_candidates": ("true", "n_per_barcode * if(with_vendor, n_orders, 1)"),
    }
    cumulative_filter, counts = "true", []
    for name, (condition, weight) in steps.items():
        cumulative_filter = f"{cumulative_filter} AND {condition}"
        counts.append(
            F.expr(
                f"sum(n_links * {weight}) FILTER (WHERE {cumulative_filter}) AS {name}"
            )
        )

    titles = with_order_counts(join_titles_to_profiles(tables), tables)
    profile_counts = (
        skew_safe_join(titles, mfhd_counts, "mfhd_id").groupBy("profile").agg(*counts)
    )
    return (
        tables.report_profiles.select("profile")
        .join(profile_counts, "profile", "left")
        .fillna(0)
    )


def find_unrouted_items(tables: Tables) -> DataFrame:
    """Return the waiting (item, bib) pairs that match no profile, with the first rejection reason."""
    filters = {
        "location": "profile IS NOT NULL",
        "format": FORMAT_FILTER,
        "language": LANGUAGE_FILTER,
        "isbn": ISBN_FILTER,
        "no_order": VENDOR_ORDER_FILTER,
    }
    first_failure = " ".join(
        f"WHEN NOT ({condition}) THEN {i}"
        for i, condition in enumerate(filters.values())
    )
    # The profile that fails latest determines the reason, which is null if one passes every filter.
    furthest_step = F.max(F.expr(f"CASE {first_failure} ELSE {len(filters)} END"))
    titles = (
        with_order_counts(join_titles_to_profiles(tables, "left"), tables)
        .groupBy(
            "mfhd_id", "bib_id", "language_code", "location_id", "suppress_in_opac"
        )
        .agg(F.get(F.lit(list(filters)), furthest_step).alias("title_reason"))
    )
    reason = F.expr(
        f"CASE WHEN NOT {IS_UNSUPPRESSED} THEN 'suppressed' WHEN NOT has_barcode THEN 'no_barcode'"
        " ELSE title_reason END"
    )
    # Include has_barcode in the join key so the join produces only pairs with a rejection reason.
    join_key = F.struct("mfhd_id", "has_barcode").alias("meeting")
    reasons = (
        titles.withColumn("has_barcode", F.explode(F.lit([True, False])))
        .select(
            join_key, "bib_id", "language_code", "location_id", reason.alias("reason")
        )
        .where("reason IS NOT NULL")
    )
    items = get_items_with_counts(tables).withColumn(
        "has_barcode", F.expr("n_barcodes IS NOT NULL")
    )
    items, reasons = materialize_concurrently(
        items.select(join_key, "item_id"), reasons
    )
    pairs = salted_join(items, reasons, "meeting")
    return pairs.select("item_id", "bib_id", "language_code", "location_id", "reason")


def explain_duplicate_candidates(tables: Tables) -> DataFrame:
    """Return the items a profile lists more than once, with the counts that cause the fan-out."""
    titles = (
        with_order_counts(join_titles_to_profiles(tables).where(TITLE_FILTER), tables)
        .where(VENDOR_ORDER_FILTER)
        .groupBy("profile", "mfhd_id")
        .agg(
            F.count("*").alias("n_bibs"),
            F.sum("n_links").alias("n_links"),
            F.expr(f"sum({ROWS_PER_ITEM}) AS n_title_rows"),
            F.sum("n_orders").alias("n_order_lines"),
        )
    )
    fanout_cols = ("n_bibs", "n_links", "n_statuses", "n_barcodes", "n_order_lines")
    return (
        get_items_with_counts(tables)
        .join(titles, "mfhd_id")
        .withColumn("n_rows", F.expr("n_title_rows * n_statuses * n_barcodes"))
        .where("n_rows > 1")
        .select("profile", "item_id", "n_rows", *fanout_cols)
    )


def overlap(candidate_rows: DataFrame) -> DataFrame:
    """Return the item counts and overlap for each pair of profiles that share items."""
    # Aggregate items to the few distinct profile combinations before exploding into pairs.
    combinations = (
        candidate_rows.groupBy("item_id")
        .agg(F.sort_array(F.collect_set("profile")).alias("profiles"))
        .groupBy("profiles")
        .count()
    )
    pair_counts = (
        combinations.withColumn("profile_a", F.explode("profiles"))
        .withColumn("profile_b", F.explode("profiles"))
        .groupBy("profile_a", "profile_b")
        .agg(F.sum("count").alias("n_shared"))
    )
    # A profile's largest overlap is with itself, so max(n_shared) is its item count.
    return (
        pair_counts.selectExpr(
            "profile_a",
            "profile_b",
            "max(n_shared) OVER (PARTITION BY profile_a) AS n_a",
            "max(n_shared) OVER (PARTITION BY profile_b) AS n_b",
            "n_shared",
        )
        .where("profile_a < profile_b")
        .withColumn("jaccard", F.expr("n_shared / (n_a + n_b - n_shared)"))
    )
