"""Estimate time to cataloguing with the Kaplan-Meier estimator (1958).

Averaging only catalogued items would underestimate the wait, because the slowest items are still in
the backlog (right-censored).
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfready.operators.backlog import language_group
from shelfready.operators.skew import skew_safe_join
from shelfready.operators.waiting import NO_CALL_NUMBER, is_in_process, lacks_902
from shelfready.sources.tables import Tables


def compute_wait_times(tables: Tables, run_date: date) -> DataFrame:
    """Return ``lang_group``, ``wait_days`` and ``is_done`` for each waiting or catalogued item.

    An item is catalogued if it has a call number and is not in process; its wait ends on its
    earliest status date. Items with an unknown or negative wait are dropped. The language group
    comes from the bib with the lowest id and defaults to ``Other``.
    """
    bibs = tables.bib_text.select(
        "bib_id", "language_code", lacks_902().alias("is_brief")
    )
    known_locations = tables.shelf_location.selectExpr(
        "location_id", "true AS is_located"
    )
    holdings = (
        skew_safe_join(tables.bib_mfhd, bibs, "bib_id")
        .groupBy("mfhd_id")
        .agg(
            F.expr("min_by(language_code, bib_id) AS lang"),
            F.expr("any(is_brief) AS is_brief"),
        )
        .join(
            tables.mfhd_master.join(known_locations, "location_id", "left"), "mfhd_id"
        )
        .select(
            "mfhd_id",
            F.coalesce(language_group(tables.spark, "lang"), F.lit("Other")).alias(
                "lang_group"
            ),
            F.expr(f"NOT ({NO_CALL_NUMBER}) AS is_shelved"),
            F.expr(f"({NO_CALL_NUMBER}) AND is_brief AND is_located AS can_wait"),
        )
    )
    statuses = tables.item_status.groupBy("item_id").agg(
        F.bool_or(is_in_process(tables.spark)).alias("in_process"),
        F.to_date(F.min("item_status_date")).alias("first_status"),
    )
    as_of = F.lit(run_date)
    is_done = F.expr("is_shelved AND NOT in_process") & (F.col("first_status") <= as_of)
    end_date = F.when(is_done, F.col("first_status")).when(
        F.expr("in_process AND can_wait"), as_of
    )
    return (
        skew_safe_join(tables.mfhd_item.join(statuses, "item_id"), holdings, "mfhd_id")
        .withColumn("wait_days", F.datediff(end_date, F.to_date("create_date")))
        .where("wait_days >= 0")
        .selectExpr("lang_group", "wait_days", "NOT in_process AS is_done")
    )


def estimate_survival_curves(wait_times: DataFrame) -> DataFrame:
    """Estimate the share of items still waiting after each observed wait, per language group.

    Each window partition has one row per distinct ``wait_days``, so its size is bounded by the
    date range.
    """
    window = Window.partitionBy("lang_group")
    at_risk = F.sum(F.expr("n_done + n_open")).over(window.orderBy(F.desc("wait_days")))
    survival_prob = F.product(F.expr("1 - n_done / n_at_risk")).over(
        window.orderBy("wait_days")
    )
    return (
        wait_times.groupBy("lang_group", "wait_days")
        .agg(
            F.expr("count_if(is_done) AS n_done"),
            F.expr("count_if(NOT is_done) AS n_open"),
        )
        .select(
            "lang_group", "wait_days", at_risk.alias("n_at_risk"), "n_done", "n_open"
        )
        .withColumn("share_waiting", survival_prob)
    )
