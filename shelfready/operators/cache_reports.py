"""Reports on the freshness, efficiency and accuracy of the lookup cache."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfready.cluster import materialize, repartition_if_small
from shelfready.functions import copy_rules
from shelfready.functions.dates import next_run_day
from shelfready.operators.cache import (
    NO_ISBN,
    CACHE_KEY,
    entry_age,
    get_lookup_pairs,
    resolve_results,
)
from shelfready.operators.responses import LOOKUP_KEY, evaluate_responses, recency_order
from shelfready.operators.skew import possibly_among, skew_safe_join


def report_freshness(cache_states: DataFrame) -> DataFrame:
    """Return the state of each cache key, with the cached values if the entry is fresh."""
    cached_value_exprs = [
        f"if(cache_state = 'fresh', coalesce(entry.{name}, ''), null) AS {name}"
        for name in ("guess", "oclcnum", "elvi", "callno")
    ]
    return cache_states.selectExpr(
        *CACHE_KEY, "entry.checked_on", "age_days", "cache_state", *cached_value_exprs
    )


def resolve_without_cache(cache_states: DataFrame, responses: DataFrame) -> DataFrame:
    """Resolve the result for each cache key, treating every entry as stale."""
    return resolve_results(
        cache_states.withColumn("cache_state", F.lit("stale")), responses
    )


def audit_entries(
    cache: DataFrame,
    candidate_rows: DataFrame,
    mfhd_item: DataFrame,
    run_date: date,
    max_age: int,
) -> DataFrame:
    """Classify each cache entry as ``item_gone``, ``not_candidate``, ``isbn_changed`` or ``ok``."""
    current_isbns = get_lookup_pairs(candidate_rows).selectExpr(
        *CACHE_KEY, f"coalesce(identifier, '{NO_ISBN}') AS current_isbn"
    )
    finding = F.expr("""
        CASE WHEN in_catalog IS NULL THEN 'item_gone'
             WHEN current_isbn IS NULL THEN 'not_candidate'
             WHEN isbn IS DISTINCT FROM current_isbn THEN 'isbn_changed'
             ELSE 'ok' END""")
    is_fresh = F.coalesce(entry_age(run_date) < max_age, F.lit(False))
    return (
        cache.join(
            mfhd_item.selectExpr("item_id", "true AS in_catalog"), "item_id", "left"
        )
        .join(current_isbns, CACHE_KEY, "left")
        .select(
            *CACHE_KEY,
            finding.alias("finding"),
            "current_isbn",
            is_fresh.alias("is_fresh"),
        )
    )


def build_expiry_calendar(cache_states: DataFrame, max_age: int) -> DataFrame:
    """Count the fresh entries due on each upcoming run day and the lookups they will need."""
    identifier = F.expr(f"if(entry.isbn IN ('', '{NO_ISBN}'), null, entry.isbn)")
    daily_counts = (
        cache_states.where("cache_state = 'fresh'")
        .groupBy(next_run_day(F.date_add("entry.checked_on", max_age)).alias("due_on"))
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct("id_kind", identifier).alias("n_lookups"),
        )
    )
    # Fresh entries are due within 2 * max_age days, which bounds this unpartitioned window.
    running_total = F.sum("n_entries").over(Window.orderBy("due_on"))
    return daily_counts.withColumn("n_entries_so_far", running_total)


def compare_cache_ttls(
    cache_states: DataFrame, responses: DataFrame, ttls: Sequence[int]
) -> DataFrame:
    """For each cache TTL, count the lookups required and the member copy missed due to caching."""
    cache_states = materialize(cache_states)
    cached_non_member_filter = (
        f"age_days < {max(ttls)} AND NOT entry.guess <=> '{copy_rules.MEMBER}'"
    )
    missed_member_copy = (
        resolve_without_cache(cache_states.where(cached_non_member_filter), responses)
        .where(F.col("guess") == copy_rules.MEMBER)
        .selectExpr(*CACHE_KEY, "true AS hides_copy")
    )
    # Aggregate all TTLs as columns in a single pass, then unpivot to rows at the end.
    counts_by_key = (
        cache_states.join(missed_member_copy, CACHE_KEY, "left")
        .groupBy(*LOOKUP_KEY)
        .agg(
            F.count("*").alias("n_pairs"),
            *(F.expr(f"count_if(age_days < {ttl}) AS fresh_{ttl}") for ttl in ttls),
            *(
                F.expr(f"count_if(age_days < {ttl} AND hides_copy) AS missed_{ttl}")
                for ttl in ttls
            ),
        )
    )
    metrics = [F.expr(f"""struct(
            {ttl} AS max_age,
            zeroifnull(sum(n_pairs)) AS n_pairs,
            zeroifnull(sum(fresh_{ttl})) AS n_fresh,
            count_if(identifier IS NOT NULL AND fresh_{ttl} < n_pairs) AS n_lookups,
            zeroifnull(sum(missed_{ttl})) AS n_missed)""") for ttl in ttls]
    return counts_by_key.agg(F.array(*metrics).alias("figures")).select(
        F.inline("figures")
    )


def trace_provenance(cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each cache entry to the latest response as of its check date and compare guesses."""
    entries = cache.select(
        *CACHE_KEY,
        "guess",
        F.nullif("isbn", F.lit(NO_ISBN)).alias("identifier"),
        copy_rules.id_kind_for_rule().alias("id_kind"),
        F.col("checked_on").alias("day"),
    )
    join_keys = [*LOOKUP_KEY, "day"]
    as_of_responses = materialize(
        _join_responses_as_of(entries.select(*join_keys).dropna(), responses)
    )
    prefiltered = possibly_among(
        repartition_if_small(responses), as_of_responses, ["response_id"]
    )
    logged_guesses = (
        evaluate_responses(prefiltered)
        .select("response_id", *copy_rules.GUESS_COLUMNS)
        .distinct()
    )
    return (
        skew_safe_join(
            entries,
            as_of_responses.join(logged_guesses, "response_id"),
            join_keys,
            "left",
        )
        .withColumn("logged_guess", copy_rules.guess_for_rule())
        .selectExpr(
            *CACHE_KEY,
            "response_id",
            "datediff(day, fetched_at) AS lag_days",
            "logged_guess",
            "logged_guess = coalesce(guess, '') AS agrees",
        )
    )


def _join_responses_as_of(requested_keys: DataFrame, responses: DataFrame) -> DataFrame:
    """As-of join each requested key and day to the latest response on or before that day.

    Both inputs are first aggregated to one row per key and day, so each window partition is
    bounded by the number of days, regardless of how often the key was looked up.
    """
    dated_responses = responses.select(
        *LOOKUP_KEY,
        F.to_date("fetched_at").alias("day"),
        recency_order().alias("response"),
    )
    as_of_window = Window.partitionBy(*LOOKUP_KEY).orderBy("day")
    return (
        dated_responses.unionByName(requested_keys, allowMissingColumns=True)
        .groupBy(*LOOKUP_KEY, "day")
        .agg(
            F.max("response").alias("response"),
            F.expr("any(response IS NULL) AS is_asked"),
        )
        .withColumn("response", F.max("response").over(as_of_window))
        .where("is_asked AND response IS NOT NULL")
        .select(*LOOKUP_KEY, "day", "response.*")
    )
