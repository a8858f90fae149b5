"""Exact Jaccard similarity join on token sets, using prefix filtering to avoid a cross join."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize, materialize_concurrently
from shelfready.operators.skew import salted_join, skew_safe_join

# Join keys use two tokens up to this required overlap, and a single token above it.
_MAX_OVERLAP_FOR_WORD_PAIRS = 16


def find_similar_pairs(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all row pairs whose ``words`` have a Jaccard ``similarity`` of at least ``threshold``.

    ``words`` must be a sorted array without duplicates, and all other column names must differ
    between the sides. Both inputs are read twice, so materialize them first.

    Identical sets are deduplicated before comparison. The sizes of two sets determine their minimum
    overlap, and therefore the length of each set's prefix. With tokens sorted rarest first, the
    first two shared tokens must fall within those prefixes. These tokens and the two set sizes form
    the join key, so frequent tokens do not generate candidate pairs.
    """
    combined = left.selectExpr("words", "true AS is_left").union(
        right.selectExpr("words", "false")
    )
    token_sets = materialize(
        combined.where("size(words) > 0")
        .groupBy("words")
        .agg(F.expr("any(is_left) AS in_left"), F.expr("any(NOT is_left) AS in_right"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    ranked_sets = materialize(_sort_tokens_by_frequency(token_sets, threshold))
    intersection_size = "size(array_intersect(left_words, right_words))"
    exact_matches = token_sets.where("in_left AND in_right").selectExpr(
        "words", "words", "1D"
    )
    join_keys = [
        _generate_join_keys(ranked_sets, side, threshold) for side in ("left", "right")
    ]
    matches = materialize(
        salted_join(*materialize_concurrently(*join_keys), "key")
        .where("left_id != right_id")
        .select("left_id", "right_id")
        .distinct()
        .join(
            token_sets.selectExpr("set_id AS left_id", "words AS left_words"), "left_id"
        )
        .join(
            token_sets.selectExpr("set_id AS right_id", "words AS right_words"),
            "right_id",
        )
        .selectExpr("left_words", "right_words", f"{intersection_size} AS n_shared")
        .withColumn(
            "n_either", F.expr("size(left_words) + size(right_words) - n_shared")
        )
        .where(
            f"n_shared * {threshold.denominator} >= n_either * {threshold.numerator}"
        )
        .selectExpr("left_words", "right_words", "n_shared / n_either AS similarity")
        .union(exact_matches)
    )
    left_matches = salted_join(
        left.withColumnRenamed("words", "left_words"), matches, "left_words"
    )
    left_matches = materialize(
        left_matches.drop("left_words").withColumnRenamed("right_words", "words")
    )
    return salted_join(left_matches, right, "words").drop("words")


def _sort_tokens_by_frequency(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets that could match another, with their globally ordered hashes as ``ranked``.

    Tokens are sorted by the number of candidate pairs of distinct sets they could generate, fewest
    first. A set's first ``n_private`` tokens generate no pairs.
    """
    set_cols = ["set_id", "in_left", "in_right"]
    tokens = token_sets.select(*set_cols, F.explode("words").alias("word"))
    tokens = tokens.withColumn("word", F.xxhash64("word"))
    n_pairs = "double(count_if(in_left)) * count_if(in_right) - count_if(in_left AND in_right)"
    pair_counts = tokens.groupBy("word").agg(F.expr(f"{n_pairs} AS n_pairs"))
    return (
        skew_safe_join(tokens, pair_counts, "word")
        .groupBy(*set_cols)
        .agg(
            F.expr("sort_array(collect_list((n_pairs, word))).word AS ranked"),
            F.expr("count(*) AS n"),
            F.expr("count_if(n_pairs = 0) AS n_private"),
        )
        .where(
            f"(n - n_private) * {threshold.denominator} >= n * {threshold.numerator}"
        )
    )


def _generate_join_keys(
    ranked_sets: DataFrame, side: str, threshold: Fraction
) -> DataFrame:
    """Generate prefix join keys for one side's sets, for every possible size of a matching set."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    candidate_sizes = f"sequence(ceil(n * {numerator} / {denominator}), n * {denominator} div {numerator})"
    min_overlap = (
        f"int(ceil((n + partner_n) * {numerator} / {numerator + denominator}))"
    )
    second_token_positions = (
        f"if(overlap BETWEEN 2 AND {_MAX_OVERLAP_FOR_WORD_PAIRS},"
        " sequence(i + 1, n - overlap + 1), array(i))"
    )
    size_cols = "n, partner_n" if side == "left" else "partner_n, n"
    return (
        ranked_sets.where(f"in_{side}")
        .withColumn("partner_n", F.explode(F.expr(candidate_sizes)))
        .withColumn("overlap", F.expr(min_overlap))
        .where("n_private <= n - overlap")
        .withColumn("i", F.explode(F.expr("sequence(n_private, n - overlap)")))
        .withColumn("j", F.explode(F.expr(second_token_positions)))
        .selectExpr(
            f"set_id AS {side}_id",
            f"xxhash64({size_cols}, ranked[i], ranked[j]) AS key",
        )
    )
