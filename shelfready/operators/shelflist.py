"""Propose call numbers from member copy and position them in each location's existing shelflist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize
from shelfready.functions import call_numbers
from shelfready.operators.copy_reports import overlays
from shelfready.operators.skew import one_per_group, skew_safe_join, with_running_totals
from shelfready.operators.waiting import get_waiting_titles
from shelfready.sources.tables import Tables

_PROPOSAL_COLUMNS = ["mfhd_id", "bib_id", "location_id", "call_no"]


def propose_call_numbers(tables: Tables) -> DataFrame:
    """Propose a ``call_no`` per waiting MFHD from the lowest bib ID whose confirmed copy has one."""
    bib_call_numbers = overlays(tables).withColumn(
        "call_no", call_numbers.extract_call_number("datafields")
    )
    bib_call_numbers = materialize(bib_call_numbers.select("bib_id", "call_no")).where(
        "call_no IS NOT NULL"
    )
    proposals = skew_safe_join(
        get_waiting_titles(tables), bib_call_numbers, "bib_id"
    ).select(_PROPOSAL_COLUMNS)
    return one_per_group(proposals, ["mfhd_id"], F.min_by, F.col("bib_id"))


def with_shelf_neighbours(proposals: DataFrame, mfhd_master: DataFrame) -> DataFrame:
    """Add each proposal's shelved neighbours and its count of call number clashes in that location.

    All MFHDs are range-partitioned and sorted once, with a running count of the shelved ones. A
    proposal with count n falls between the shelved MFHDs with counts n and n + 1, so no task has to
    process an entire location.
    """
    shelved = mfhd_master.withColumnRenamed("normalized_call_no", "call_no")
    shelved = shelved.where(call_numbers.has_lc_class(F.col("call_no")))
    position_keys = ["location_id", "shelf_key"]
    shelflist = with_running_totals(
        proposals.unionByName(shelved, allowMissingColumns=True).withColumn(
            "shelf_key", call_numbers.shelf_key(F.col("call_no"))
        ),
        [*position_keys, "mfhd_id"],
        n_shelved=F.isnull("bib_id").cast("int"),
    )
    clash_counts = shelflist.groupBy(*position_keys).agg(
        (F.count("*") - 1).alias("n_clashes")
    )
    neighbour_keys = ["location_id", "n_shelved"]
    prev_mfhds, next_mfhds = (
        shelflist.where("bib_id IS NULL").selectExpr(
            "location_id", f"n_shelved - {offset} AS n_shelved", f"mfhd_id AS {name}"
        )
        for offset, name in enumerate(["prev_mfhd_id", "next_mfhd_id"])
    )
    return (
        skew_safe_join(
            shelflist.where("bib_id IS NOT NULL"), clash_counts, position_keys
        )
        .transform(
            skew_safe_join,
            prev_mfhds.join(next_mfhds, neighbour_keys, "full"),
            neighbour_keys,
            "left",
        )
        .select(*_PROPOSAL_COLUMNS, "prev_mfhd_id", "next_mfhd_id", "n_clashes")
    )
