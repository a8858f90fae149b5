"""Selection of picklist rows from enriched candidates, and reports on picklist contents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize
from shelfready.functions.copy_rules import (
    LC_COPY,
    MEMBER,
    MEMBER_RULES,
    NOT_MEMBER,
    PCC_COPY,
)
from shelfready.functions.text import to_sql_list
from shelfready.operators.cache import CACHE_KEY
from shelfready.operators.skew import top_per_group

# Encoding levels (leader/17): a single space is full level; the others here are treated as full.
FULL_ENCODING_LEVEL = " "
GOOD_ENCODING_LEVELS = ("I", "L", "4", FULL_ENCODING_LEVEL)


def is_kept(guess_col: str = "guess", level_col: str = "elvi") -> Column:
    """Return a predicate that applies the row's ``keep_rule`` to a verdict and encoding level."""
    is_member = f"{guess_col} = '{MEMBER}'"
    return F.expr(f"""
        CASE keep_rule
            WHEN 'all' THEN true
            WHEN 'member_good_level' THEN {is_member} AND {level_col} IN ({to_sql_list(*GOOD_ENCODING_LEVELS)})
            WHEN 'member_or_not_full' THEN {is_member} OR {level_col} != '{FULL_ENCODING_LEVEL}'
            ELSE {is_member} END""")


def select_picklist_rows(enriched_rows: DataFrame) -> DataFrame:
    """Filter rows by their profile's ``keep_rule`` and rename columns to the picklist schema."""
    column_mapping = {"location_name": "loc", "create_date": "item_created"}
    return enriched_rows.where(is_kept()).withColumnsRenamed(column_mapping)


def summarize_copy_quality(enriched_rows: DataFrame) -> DataFrame:
    """Sum ``n_rows`` and count distinct items by profile and copy grade, with all subtotals."""
    grade = F.expr(f"""
        CASE WHEN guess = '{NOT_MEMBER}' THEN 'weak'
             WHEN guess != '{MEMBER}' THEN 'none'
             WHEN lc_copy = '{LC_COPY}' THEN 'lc'
             WHEN pcc = '{PCC_COPY}' THEN 'pcc'
             ELSE 'member' END""")
    return (
        enriched_rows.withColumn("grade", grade)
        .cube("profile", "grade")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("item_id").alias("n_items"),
        )
    )


def find_verdict_conflicts(enriched_rows: DataFrame) -> DataFrame:
    """Find items that are accepted as member copy by one rule and rejected by another."""
    effective_rule = (
        f"if(member_rule IN ({to_sql_list(*MEMBER_RULES)}), member_rule, 'general')"
    )
    guess_aggs = [
        F.expr(f"max(guess) FILTER (WHERE {effective_rule} = '{name}') AS guess_{name}")
        for name in MEMBER_RULES
    ]
    has_conflict = F.expr(
        f"any(guess = '{MEMBER}') AND any(guess = '{NOT_MEMBER}') AS disagree"
    )
    return (
        enriched_rows.groupBy("item_id")
        .agg(
            *guess_aggs,
            F.sort_array(F.collect_set("profile")).alias("profiles"),
            has_conflict,
        )
        .where("disagree")
        .drop("disagree")
    )


def changes(
    candidate_rows: DataFrame, fresh_states: DataFrame, rechecked: DataFrame
) -> DataFrame:
    """Return the picklist additions and removals that rechecking fresh cache entries would cause."""
    before = fresh_states.selectExpr(
        *CACHE_KEY,
        "coalesce(entry.guess, '') AS old_guess",
        "coalesce(entry.elvi, '') AS old_elvi",
    )
    after = rechecked.selectExpr(
        *CACHE_KEY, "guess AS new_guess", "elvi AS new_elvi", "source AS new_source"
    )
    was_included = is_kept("old_guess", "old_elvi")
    is_included = is_kept("new_guess", "new_elvi")
    change_type = F.when(is_included, "added").otherwise("removed").alias("movement")
    detail_cols = ("old_guess", "new_guess", "old_elvi", "new_elvi", "new_source")
    return (
        candidate_rows.select("profile", "keep_rule", *CACHE_KEY)
        .distinct()
        .join(before.join(after, CACHE_KEY), CACHE_KEY)
        .where(was_included != is_included)
        .select("profile", "item_id", change_type, *detail_cols)
    )


def sample_picklists(picklists: DataFrame, size: int, seed: int) -> DataFrame:
    """Take a uniform sample of up to ``size`` distinct items from each picklist.

    Items are ranked by a seeded hash, so the sample does not depend on row order or partitioning.
    """
    items = materialize(picklists.select("profile", "item_id").distinct())
    sample_hash = F.xxhash64(F.lit(seed), "profile", "item_id")
    picklist_sizes = items.groupBy("profile").agg(F.count("*").alias("n_items"))
    weight = F.col("n_items") / F.least("n_items", F.lit(size))
    return (
        top_per_group(items, "profile", [sample_hash, "item_id"], size, "draw_no")
        .join(picklist_sizes, "profile")
        .select("profile", "draw_no", "item_id", "n_items", weight.alias("weight"))
    )
