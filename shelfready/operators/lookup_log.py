"""Lookup log analytics: answer versions, retries, outages, redundant lookups and volume.

A placeholder ISBN can heavily skew the log, so no window here runs over all raw rows of a key.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfready.cluster import materialize, repartition_if_small
from shelfready.functions.copy_rules import MEMBER
from shelfready.functions.dates import time_bucket_start
from shelfready.operators.responses import (
    IS_ANSWER,
    LOOKUP_KEY,
    evaluate_responses,
    recency_order,
    triaged,
)
from shelfready.operators.skew import (
    with_range_blocks,
    skew_safe_join,
    with_running_totals,
)
from shelfready.settings import SECONDS_PER_LOOKUP

# 2**14 buckets give a standard error of 0.8%.
_SKETCH_BITS = 14

_BUCKETS_PER_POSSIBLE_FREQUENT_KEY = 4


def schedule_lookups(worklist: DataFrame, batch_size: int) -> DataFrame:
    """Assign queue positions and batch numbers to the worklist, oldest first."""
    sort_keys = [F.asc_nulls_last("oldest_created"), "id_kind", "identifier"]
    queue = with_running_totals(
        worklist, sort_keys, queue_no=F.lit(1), items_so_far=F.col("n_items")
    )
    batch_no = F.expr(f"(queue_no - 1) div {batch_size} + 1").alias("batch_no")
    return queue.select(
        "id_kind", "identifier", "queue_no", batch_no, "n_items", "items_so_far"
    )


def build_answer_versions(responses: DataFrame) -> DataFrame:
    """Collapse each key's runs of identical answers into numbered SCD Type 2 versions.

    Runs are first detected within range blocks of the sorted log. Only a block's first and last
    runs can cross a block boundary, so only those go through a window over the whole key.
    """
    state = F.expr("struct(oclcnum, elvi, guess_general AS guess) AS state")
    answers = evaluate_responses(repartition_if_small(responses)).where(IS_ANSWER)
    answers = answers.select(*LOOKUP_KEY, "fetched_at", "response_id", state).distinct()
    runs = materialize(_find_runs_within_blocks(answers))
    is_boundary = F.expr("run_no = 1 OR valid_to IS NULL")

    key_window = Window.partitionBy(*LOOKUP_KEY).orderBy("block", "run_no")
    is_same_state = F.col("state").eqNullSafe(F.lag("state").over(key_window))
    increment = (
        F.when(F.expr("run_no > 1"), F.expr("run_no - 1"))
        .when(is_same_state, 0)
        .otherwise(1)
    )
    valid_to = F.coalesce("valid_to", F.lead("valid_from").over(key_window))
    boundary_runs = (
        runs.where(is_boundary)
        .withColumns({"step": increment, "valid_to": valid_to})
        .withColumn("version_no", F.sum("step").over(key_window))
    )
    merged_runs = boundary_runs.groupBy(*LOOKUP_KEY, "version_no", "state").agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "block").alias("valid_to"),
        F.sum("n_responses").alias("n_responses"),
    )
    block_starts = boundary_runs.where("run_no = 1").select(
        *LOOKUP_KEY, "block", "version_no"
    )
    interior_runs = (
        runs.where(~is_boundary)
        .join(block_starts, [*LOOKUP_KEY, "block"])
        .withColumn("version_no", F.expr("version_no + run_no - 1"))
        .select(*merged_runs.columns)
    )
    return merged_runs.unionByName(interior_runs).select(
        "id_kind",
        "identifier",
        "version_no",
        "state.*",
        "valid_from",
        "valid_to",
        "n_responses",
    )


def _find_runs_within_blocks(answers: DataFrame) -> DataFrame:
    block_window = Window.partitionBy(*LOOKUP_KEY, "block")
    ordered_window = block_window.orderBy("fetched_at", "response_id")
    next_run_start = F.coalesce(
        F.lead("place").over(ordered_window), F.col("n_in_block") + 1
    )
    return (
        with_range_blocks(answers, [*LOOKUP_KEY, "fetched_at", "response_id"])
        .withColumns(
            {
                "place": F.row_number().over(ordered_window),
                "n_in_block": F.count("*").over(block_window),
                "previous": F.lag("state").over(ordered_window),
            }
        )
        .where("state IS DISTINCT FROM previous")
        .select(
            *LOOKUP_KEY,
            "block",
            "state",
            F.row_number().over(ordered_window).alias("run_no"),
            F.col("fetched_at").alias("valid_from"),
            F.lead("fetched_at").over(ordered_window).alias("valid_to"),
            (next_run_start - F.col("place")).alias("n_responses"),
        )
    )


def compute_time_to_upgrade(responses: DataFrame) -> DataFrame:
    """Measure how often and how quickly ISBNs initially without member copy were upgraded to it."""
    per_isbn = (
        evaluate_responses(repartition_if_small(responses).where("id_kind = 'isbn'"))
        .where(IS_ANSWER)
        .groupBy("identifier")
        .agg(
            F.min_by("guess_general", recency_order()).alias("first_guess"),
            F.min("fetched_at").alias("first_at"),
            F.expr(
                f"min(fetched_at) FILTER (WHERE guess_general = '{MEMBER}') AS member_at"
            ),
            F.expr("min(response_id) < max(response_id) AS was_rechecked"),
        )
    )
    # The exact median keeps one counter per distinct number of days, not one value per ISBN.
    days_to_upgrade = F.datediff("member_at", "first_at")
    return (
        per_isbn.where(F.col("first_guess") != MEMBER)
        .groupBy("first_guess", F.trunc("first_at", "month").alias("first_month"))
        .agg(
            F.count("*").alias("n_identifiers"),
            F.count_if("was_rechecked").alias("n_rechecked"),
            F.count("member_at").alias("n_upgraded"),
            F.avg(days_to_upgrade).alias("mean_days"),
            F.median(days_to_upgrade).alias("median_days"),
        )
    )


def find_failing_keys(responses: DataFrame) -> DataFrame:
    """Find keys that have only failed since their last answer, or that were never answered."""
    attempts = materialize(
        triaged(repartition_if_small(responses)).select(
            *LOOKUP_KEY, "outcome", recency_order().alias("attempt")
        )
    )
    last_answers = (
        attempts.where(IS_ANSWER)
        .groupBy(*LOOKUP_KEY)
        .agg(F.max("attempt").alias("answer"))
    )
    failures = attempts.where(f"NOT {IS_ANSWER}").distinct()
    return (
        skew_safe_join(failures, last_answers, LOOKUP_KEY, "left")
        .where("answer IS NULL OR attempt > answer")
        .groupBy("id_kind", "identifier")
        .agg(
            F.max_by("outcome", "attempt").alias("last_outcome"),
            F.count("*").alias("n_failures"),
            F.min("attempt.fetched_at").alias("failing_since"),
            F.max("answer.fetched_at").alias("last_answered_at"),
        )
    )


def detect_outages(responses: DataFrame) -> DataFrame:
    """Find periods of consecutive clock hours in which more than half of the lookups failed."""
    attempts = responses.select(
        "response_id",
        *LOOKUP_KEY,
        time_bucket_start("fetched_at", 60).alias("hour"),
        F.expr("http_status IS DISTINCT FROM 200 AS failed"),
    )
    # This unpartitioned window sees one row per outage hour, so the time range bounds its size.
    hour_window = Window.orderBy("hour")
    is_consecutive = F.lag("hour_end").over(hour_window) == F.col("hour")
    outage_hours = materialize(
        attempts.select("response_id", "hour", "failed")
        .distinct()
        .groupBy("hour")
        .agg(F.count("*").alias("n_responses"), F.count_if("failed").alias("n_failed"))
        .where("2 * n_failed > n_responses")
        .withColumn("hour_end", F.expr("hour + INTERVAL 1 HOUR"))
        .withColumn(
            "opening_hour", F.when(is_consecutive, None).otherwise(F.col("hour"))
        )
        .withColumn("outage_start", F.max("opening_hour").over(hour_window))
    )
    outages = outage_hours.groupBy("outage_start").agg(
        F.max("hour_end").alias("outage_end"),
        F.sum("n_responses").alias("n_responses"),
        F.sum("n_failed").alias("n_failed"),
    )
    affected_key_counts = (
        attempts.where("failed")
        .join(outage_hours, "hour")
        .groupBy("outage_start")
        .agg(F.count_distinct(*LOOKUP_KEY).alias("n_keys"))
    )
    return outages.join(affected_key_counts, "outage_start")


def count_redundant_lookups(responses: DataFrame, max_age_days: int) -> DataFrame:
    """Count lookups of keys already answered within ``max_age_days``, by ID kind and month."""
    key_and_day = [*LOOKUP_KEY, "day"]
    attempts = responses.select(
        *LOOKUP_KEY,
        F.to_date("fetched_at").alias("day"),
        recency_order().alias("attempt"),
        "http_status",
    )
    first_answers = (
        attempts.where("http_status = 200")
        .groupBy(*key_and_day)
        .agg(F.min("attempt").alias("first_answer"))
    )
    daily_counts = (
        skew_safe_join(attempts.distinct(), first_answers, key_and_day, "left")
        .groupBy(*key_and_day)
        .agg(
            F.count("*").alias("n_lookups"),
            F.expr("count_if(attempt > first_answer) AS n_same_day"),
            F.expr("max(day) FILTER (WHERE first_answer IS NOT NULL) AS answered_on"),
        )
    )
    key_window = Window.partitionBy(*LOOKUP_KEY).orderBy("day")
    prior_days_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    is_cached = (
        F.datediff("day", F.max("answered_on").over(prior_days_window)) < max_age_days
    )
    n_redundant = F.when(is_cached, F.col("n_lookups")).otherwise(F.col("n_same_day"))
    return (
        daily_counts.withColumn("n_redundant", n_redundant)
        .groupBy("id_kind", F.trunc("day", "month").alias("month_start"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_lookups", "n_redundant", "n_same_day")
            )
        )
        .withColumn("wasted_hours", F.col("n_redundant") * SECONDS_PER_LOOKUP / 3600)
    )


def estimate_distinct_identifiers(responses: DataFrame) -> DataFrame:
    """Estimate the number of distinct identifiers requested and answered, by month and overall.

    The overall estimates merge the monthly HyperLogLog sketches, so the log is scanned only once.
    """
    requested_hash = F.xxhash64("identifier")
    answered_hash = F.when(F.expr("http_status = 200"), requested_hash)
    monthly_sketches = responses.groupBy(
        "id_kind", F.trunc("fetched_at", "month").alias("month_start")
    ).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(requested_hash, _SKETCH_BITS).alias("asked"),
        F.hll_sketch_agg(answered_hash, _SKETCH_BITS).alias("answered"),
    )
    grouping_sets = [["id_kind", "month_start"], ["id_kind"]]
    return monthly_sketches.groupingSets(grouping_sets, "id_kind", "month_start").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("asked")).alias("approx_asked"),
        F.hll_sketch_estimate(F.hll_union_agg("answered")).alias("approx_answered"),
    )


def find_frequent_keys(responses: DataFrame, min_share: float) -> DataFrame:
    """Find heavy hitters: keys that account for more than ``min_share`` of all rows.

    Rows are first counted in a fixed number of hash buckets. Only buckets above the same threshold
    can contain a frequent key, so only those are aggregated by key and few rare keys are shuffled.
    """
    n_buckets = math.ceil(_BUCKETS_PER_POSSIBLE_FREQUENT_KEY / min_share)
    bucket = F.pmod(F.xxhash64(*LOOKUP_KEY), F.lit(n_buckets))
    bucket_sizes = dict(responses.groupBy(bucket).count().collect())
    n_total = sum(bucket_sizes.values())
    candidate_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > n_total * min_share
    ]
    return (
        responses.where(bucket.isin(candidate_buckets))
        .groupBy("id_kind", "identifier")
        .agg(F.count("*").alias("approx_count"))
        .where(F.col("approx_count") > n_total * min_share)
        .withColumn("n_total", F.lit(n_total).cast("bigint"))
    )
