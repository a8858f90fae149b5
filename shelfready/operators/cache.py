"""TTL lookup cache: serve fresh verdicts, find the lookups that are due, and build new entries.

Verdicts depend on the rule, so entries are keyed by (item, member rule) pair. All candidate rows
for a pair share one lookup, which uses the ISBN of the bib with the lowest ID.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfready.functions import copy_rules
from shelfready.functions.dates import age_in_days
from shelfready.functions.isbn import looks_numeric
from shelfready.functions.text import strip_delimiters
from shelfready.operators.responses import IS_SETTLED, LOOKUP_KEY, current
from shelfready.operators.skew import skew_safe_join
from shelfready.rules import Rules
from shelfready.sources.tables import get_column_names

CACHE_KEY = ["item_id", "member_rule"]

# Maps each run metric to the SQL predicate for the enriched rows it counts.
METRIC_CONDITIONS = {
    "n_candidates": "true",
    **{
        f"n_{name}": f"source = '{name}'"
        for name in ("cache", "lookup", "no_isbn", "unanswered")
    },
    "n_member": f"guess = '{copy_rules.MEMBER}'",
}

# Placeholder for a missing ISBN in the cache and on picklists.
NO_ISBN = "none"

# Fields returned by a lookup, with the defaults used when no lookup was made.
RECORD_DEFAULTS = {
    "lang": "",
    "cat_lang": "",
    "oclcnum": "",
    "elvi": "",
    "lit": "",
    "callno": "",
    "pcc": copy_rules.NO,
    "lc_copy": copy_rules.NO,
}
RESULT_DEFAULTS = {"guess": "", **RECORD_DEFAULTS}
ANSWER_COLUMNS = [*RECORD_DEFAULTS, *copy_rules.GUESS_COLUMNS]

_NEEDS_LOOKUP = "(cache_state != 'fresh' AND identifier IS NOT NULL)"


def entry_age(run_date: date) -> Column:
    """Return absolute days between ``checked_on`` and the run date, so future dates also expire."""
    return F.abs(age_in_days("checked_on", run_date))


def get_lookup_pairs(candidates: DataFrame, *item_cols: str) -> DataFrame:
    """Return each distinct (item, rule) pair with its lookup key; ``identifier`` may be null.

    ``item_cols`` lists additional columns to keep, which must be constant for each item.
    """
    return (
        candidates.groupBy(*CACHE_KEY, *item_cols)
        .agg(F.min_by(_validated_isbn(candidates), "bib_id").alias("identifier"))
        .withColumn("id_kind", copy_rules.id_kind_for_rule())
    )


def get_cache_states(
    candidates: DataFrame, cache: DataFrame, run_date: date, ttl_days: int
) -> DataFrame:
    """Return each pair with its cache ``entry``, ``age_days`` and ``cache_state``.

    The state is ``new`` with no entry, ``fresh`` if under ``ttl_days`` old, otherwise ``stale``.
    """
    entries = cache.select(
        *CACHE_KEY,
        F.struct("checked_on", "isbn", *RESULT_DEFAULTS).alias("entry"),
        entry_age(run_date).alias("age_days"),
        F.when(entry_age(run_date) < ttl_days, "fresh")
        .otherwise("stale")
        .alias("cache_state"),
    )
    return (
        get_lookup_pairs(candidates)
        .join(entries, CACHE_KEY, "left")
        .fillna({"cache_state": "new"})
    )


def filter_due_pairs(states: DataFrame) -> DataFrame:
    """Return the pairs that have an identifier to look up and no fresh cache entry."""
    return states.where(_NEEDS_LOOKUP).select(*CACHE_KEY, *LOOKUP_KEY)


def worklist(states: DataFrame, mfhd_item: DataFrame) -> DataFrame:
    """Return each distinct key to fetch, with its waiting item count and earliest creation date."""
    items = (
        filter_due_pairs(states)
        .drop("member_rule")
        .distinct()
        .join(mfhd_item, "item_id")
    )
    return (
        items.groupBy("id_kind", "identifier")
        .agg(
            F.count("*").alias("n_items"), F.min("create_date").alias("oldest_created")
        )
        .withColumn("looks_numeric", looks_numeric("identifier"))
    )


def resolve_results(states: DataFrame, responses: DataFrame) -> DataFrame:
    """Resolve each pair from its fresh cache entry, falling back to its key's latest response.

    ``source`` is ``cache``, ``no_isbn``, ``lookup``, or ``unanswered`` if there is no usable
    response. Only pairs due for a lookup are shuffled, and only their responses are parsed.
    ``states`` is read multiple times, so materialize it first.
    """
    due_pairs = filter_due_pairs(states)
    latest_responses = current(responses, "outcome", *ANSWER_COLUMNS, keys=due_pairs)
    source = F.expr(f"""
        CASE WHEN cache_state = 'fresh' THEN 'cache'
             WHEN identifier IS NULL THEN 'no_isbn'
             WHEN {IS_SETTLED} THEN 'lookup'
             ELSE 'unanswered' END""")
    result_exprs = [
        f"CASE source WHEN 'cache' THEN coalesce(entry.{name}, '') WHEN 'lookup' THEN {name}"
        f" ELSE '{default}' END AS {name}"
        for name, default in RESULT_DEFAULTS.items()
    ]
    return (
        skew_safe_join(due_pairs, latest_responses, LOOKUP_KEY, "left")
        .unionByName(states.where(f"NOT {_NEEDS_LOOKUP}"), allowMissingColumns=True)
        .withColumns({"source": source, "guess": copy_rules.guess_for_rule()})
        .selectExpr(*CACHE_KEY, "identifier", "source", *result_exprs)
    )


def enriched(candidates: DataFrame, results: DataFrame) -> DataFrame:
    """Join each candidate row to its pair's result for display; ``isbn`` is never null.

    If the rules enable call number cleaning, it is applied here rather than in the cache so that
    cached values are never cleaned twice.
    """
    if Rules.of(results.sparkSession).clean_call_numbers:
        results = results.withColumn("callno", strip_delimiters("callno"))
    joined = skew_safe_join(candidates, results.drop("identifier"), CACHE_KEY)
    return joined.withColumn(
        "isbn", F.coalesce(_validated_isbn(joined), F.lit(NO_ISBN))
    )


def to_cache_entries(results: DataFrame, run_date: date | Column) -> DataFrame:
    """Convert results to cache rows, setting ``checked_on`` to the run date."""
    entry_cols = {
        "checked_on": F.lit(run_date),
        "isbn": F.coalesce("identifier", F.lit(NO_ISBN)),
    }
    return results.withColumns(entry_cols).select(*get_column_names("lookup_cache"))


def build_new_entries(results: DataFrame, run_date: date) -> DataFrame:
    """Return the cache entries to write for this run, including negative results.

    Unanswered pairs are excluded so that their existing entries are preserved.
    """
    return to_cache_entries(results.where("source IN ('lookup', 'no_isbn')"), run_date)


def _validated_isbn(df: DataFrame) -> Column:
    """Return the ``isbn`` column, with non-numeric values set to null under strict rules."""
    is_strict = Rules.of(df.sparkSession).strict_identifiers
    return F.when(looks_numeric("isbn"), F.col("isbn")) if is_strict else F.col("isbn")
