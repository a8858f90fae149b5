"""Record linkage for bound-with volumes, editions, merged records and similar titles."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import (
    materialize,
    materialize_concurrently,
    repartition_if_small,
)
from shelfready.functions import marc
from shelfready.functions.copy_rules import MEMBER
from shelfready.functions.text import first_token, word_set
from shelfready.operators.catalog_quality import with_isbn_validation
from shelfready.operators.graph import resolve_chain_ends, connected_components
from shelfready.operators.responses import (
    evaluate_responses,
    newest_per_number,
    parsed,
    recency_order,
    extract_record_versions,
    get_records_for_isbns,
)
from shelfready.operators.similarity import find_similar_pairs
from shelfready.operators.skew import one_per_group, skew_safe_join
from shelfready.operators.waiting import get_waiting_bibs
from shelfready.sources.tables import Tables

# Shorter titles, such as "Poems", are too generic to match on.
_MIN_TITLE_WORDS = 3


def group_bound_with_bibs(bib_mfhd: DataFrame, mfhd_item: DataFrame) -> DataFrame:
    """Group bibs that share a volume, directly or transitively, and attach each group's size."""
    # Linking each bib to its volume's lowest bib ID gives the same components without all pairs.
    volumes = bib_mfhd.groupBy("mfhd_id").agg(F.min("bib_id").alias("anchor"))
    edges = skew_safe_join(bib_mfhd, volumes, "mfhd_id").select("bib_id", "anchor")
    members = connected_components(edges).toDF("bib_id", "group_id")
    anchor_counts = (
        volumes.join(mfhd_item.groupBy("mfhd_id").count(), "mfhd_id", "left")
        .groupBy(F.col("anchor").alias("bib_id"))
        .agg(F.count("*").alias("n_mfhds"), F.sum("count").alias("n_items"))
    )
    group_sizes = (
        members.join(anchor_counts, "bib_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("n_bibs"),
            F.sum("n_mfhds").alias("n_mfhds"),
            F.zeroifnull(F.sum("n_items")).alias("n_items"),
        )
    )
    members_with_sizes = skew_safe_join(members, group_sizes, "group_id")
    return members_with_sizes.select(
        "bib_id", "group_id", "n_bibs", "n_mfhds", "n_items"
    )


def cluster_editions(responses: DataFrame) -> DataFrame:
    """Transitively cluster identifiers that resolve to, or are listed in, the same record."""
    listed_isbns = F.transform(marc.subfield_values("marc", "020", "a"), first_token)
    identifiers = F.array_distinct(
        F.array_append(F.array_compact(listed_isbns), F.col("identifier"))
    )
    links = materialize(
        extract_record_versions(
            parsed(repartition_if_small(responses), ["020"]),
            identifier=F.explode(identifiers),
        )
        .select("oclcnum", "identifier")
        .distinct()
    )
    record_anchors = links.groupBy("oclcnum").agg(F.min("identifier").alias("anchor"))
    edges = materialize(
        skew_safe_join(links, record_anchors, "oclcnum").select("identifier", "anchor")
    )
    # Each record has exactly one self-loop on its anchor, so counting self-loops counts records.
    members = (
        edges.groupBy("identifier")
        .agg(F.expr("count_if(identifier = anchor) AS n_anchored"))
        .join(
            connected_components(edges).toDF("identifier", "component"),
            "identifier",
            "left",
        )
        .withColumn("cluster_id", F.coalesce("component", "identifier"))
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("n_identifiers"), F.sum("n_anchored").alias("n_records")
    )
    members_with_sizes = skew_safe_join(members, cluster_sizes, "cluster_id")
    return members_with_sizes.select(
        "identifier", "cluster_id", "n_identifiers", "n_records"
    )


def resolve_merged_control_numbers(responses: DataFrame, cache: DataFrame) -> DataFrame:
    """Map superseded control numbers to current ones and count cache entries still using them."""
    old_number = F.explode(marc.subfield_values("marc", "019", "a"))
    merges = materialize(
        extract_record_versions(
            parsed(repartition_if_small(responses), ["019"]), old_number=old_number
        )
        .where("old_number != oclcnum")
        .groupBy("old_number")
        .agg(F.max_by("oclcnum", recency_order()).alias("successor"))
    )
    cache_counts = (
        cache.groupBy("oclcnum").count().toDF("old_number", "n_cache_entries")
    )
    return (
        merges.join(
            resolve_chain_ends(merges).toDF("old_number", "current_number", "hops"),
            "old_number",
        )
        .join(cache_counts, "old_number", "left")
        .fillna({"n_cache_entries": 0})
    )


def find_copy_under_other_keys(tables: Tables) -> DataFrame:
    """Find member copy that lists the ISBN of a waiting title whose own lookup returned none.

    ISBNs are normalized to ISBN-13 for comparison. Only the latest version of each record is
    considered, and the most recent record is selected if several match.
    """
    validated_tables = tables.replace(bib_text=with_isbn_validation(tables.bib_text))
    bibs = get_waiting_bibs(validated_tables, isbn13=F.col("isbn13")).where(
        "isbn13 IS NOT NULL"
    )
    bibs = materialize(bibs.select("bib_id", "isbn", "isbn13", "n_items"))
    is_member = F.col("guess_general") == MEMBER
    direct_matches = get_records_for_isbns(
        tables.lookup_responses, bibs, "guess_general"
    ).where(is_member)

    versions = extract_record_versions(
        evaluate_responses(repartition_if_small(tables.lookup_responses), ["020"]),
        callno=F.col("callno"),
        listed=F.when(is_member, marc.subfield_values("marc", "020", "a")),
    )
    records_by_isbn = (
        with_isbn_validation(
            newest_per_number(versions).withColumn("isbn", F.explode("listed"))
        )
        .select("isbn13", "oclcnum", "callno", "response_id", "fetched_at")
        .transform(one_per_group, ["isbn13"], F.max_by, recency_order())
    )
    return (
        skew_safe_join(bibs, direct_matches, "isbn", "left_anti")
        .transform(skew_safe_join, records_by_isbn, "isbn13")
        .select("bib_id", "isbn13", "n_items", "oclcnum", "callno", "response_id")
    )


def match_similar_titles(tables: Tables, min_similarity: Fraction) -> DataFrame:
    """Match each waiting title without an ISBN to all union records with a similar title."""
    words = word_set(marc.title_proper("marc"))
    bibs = (
        get_waiting_bibs(tables, words=words)
        .where("isbn IS NULL")
        .select("bib_id", "words")
    )
    versions = extract_record_versions(
        parsed(repartition_if_small(tables.lookup_responses), ["245"]), words=words
    )
    records = newest_per_number(versions).select("oclcnum", "words")
    has_min_words = F.size("words") >= _MIN_TITLE_WORDS
    join_inputs = materialize_concurrently(
        bibs.where(has_min_words), records.where(has_min_words)
    )
    pairs = find_similar_pairs(*join_inputs, min_similarity)
    return pairs.select("bib_id", "oclcnum", "similarity")
