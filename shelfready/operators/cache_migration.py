"""Migrate the legacy cache, keyed by item, to the cache keyed by item and rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.functions.copy_rules import MEMBER, NOT_MEMBER
from shelfready.operators.cache import CACHE_KEY
from shelfready.sources.tables import get_column_names

LEGACY_CACHE_SCHEMA = (
    "item_id bigint, checked_on date, lang string, guess string, isbn string, elvi string,"
    " lit string, oclcnum string, callno string, pcc string, lc_copy string"
)


def validate_unique_item_ids(legacy_cache: DataFrame) -> None:
    """Raise ``ValueError`` if the legacy cache has a null or duplicate ``item_id``."""
    invalid = (
        legacy_cache.groupBy("item_id")
        .count()
        .where("item_id IS NULL OR `count` > 1")
        .first()
    )
    if invalid is not None:
        raise ValueError(
            f"the old cache has {invalid['count']} entries for item {invalid.item_id}"
        )


def migrate_entries(legacy_cache: DataFrame, candidates: DataFrame) -> DataFrame:
    """Expand each legacy entry to one row per item rule, using ``general`` for non-candidates.

    Legacy entries do not record which rule produced the verdict. If an item has multiple rules and
    its verdict is rule-dependent, ``action`` is ``recheck`` and ``checked_on`` is cleared to mark
    the entry as stale. All other entries are unchanged, with ``action`` set to ``kept``.
    """
    rules = candidates.groupBy("item_id").agg(
        F.collect_set("member_rule").alias("rules")
    )
    is_ambiguous = (F.size("rules") > 1) & F.col("guess").isin(MEMBER, NOT_MEMBER)
    value_cols = [
        name for name in get_column_names("lookup_cache") if name not in CACHE_KEY
    ]
    return (
        legacy_cache.join(rules, "item_id", "left")
        .withColumn("action", F.when(is_ambiguous, "recheck").otherwise("kept"))
        .withColumn("checked_on", F.expr("if(action = 'kept', checked_on, null)"))
        .withColumn("cat_lang", F.lit(None).cast("string"))
        .withColumn("member_rule", F.expr("explode(coalesce(rules, array('general')))"))
        .select(*CACHE_KEY, "action", *value_cols)
    )
