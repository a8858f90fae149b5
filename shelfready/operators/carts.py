"""Deduplicate overlapping picklists into carts, so each item is picked once and by one team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize
from shelfready.operators.skew import with_group_row_number, skew_safe_join


def assign_items_to_profiles(picklists: DataFrame) -> DataFrame:
    """Keep each item's row from the shortest picklist that contains it, and add ``n_profiles``.

    ``picklists`` has one row per profile and item. Ties are broken by ascending profile name.
    """
    picklists = materialize(picklists)
    picklist_sizes = picklists.groupBy("profile").agg(F.count("*").alias("n_listed"))
    selected_row = F.min_by(
        F.struct(*picklists.drop("item_id").columns), F.struct("n_listed", "profile")
    )
    return (
        skew_safe_join(picklists, picklist_sizes, "profile")
        .groupBy("item_id")
        .agg(selected_row.alias("row"), F.count("*").cast("int").alias("n_profiles"))
        .select("item_id", "n_profiles", "row.*")
    )


def get_active_barcodes(item_barcode: DataFrame) -> DataFrame:
    """Return the minimum trimmed, active ``barcode`` of each item that has one."""
    active_barcodes = item_barcode.where("barcode_status = 1 AND trim(barcode) != ''")
    return active_barcodes.groupBy("item_id").agg(
        F.min(F.trim("barcode")).alias("barcode")
    )


def assign_cart_slots(
    picklists: DataFrame, item_barcode: DataFrame, cart_size: int
) -> DataFrame:
    """Return one row per picklist item, with its barcode and 1-based ``cart_no`` and ``slot_no``.

    A cart belongs to one profile and one location. Items are ordered by MFHD and item id, which
    keeps a set's volumes together, and only a group's last cart may be partially filled. Row
    numbering is distributed, so no single task processes a whole location.
    """
    if cart_size < 1:
        raise ValueError("a cart must hold at least one item")
    items = assign_items_to_profiles(picklists).join(
        get_active_barcodes(item_barcode), "item_id", "left"
    )
    numbered_items = with_group_row_number(
        items, ["profile", "location_id"], ["mfhd_id", "item_id"], "turn"
    )
    return numbered_items.selectExpr(
        "item_id",
        "profile",
        "n_profiles",
        "location_id",
        f"(turn - 1) div {cart_size} + 1 AS cart_no",
        f"int((turn - 1) % {cart_size} + 1) AS slot_no",
        "bib_id",
        "title",
        "barcode",
    )
