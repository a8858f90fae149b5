"""Detect duplicate bibs that describe the same edition, without using ISBNs as features."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize, repartition_if_small
from shelfready.functions import marc
from shelfready.functions.text import null_if_empty, repair_utf8, word_set
from shelfready.models.classifiers import build_feature_tokens, with_score
from shelfready.operators.catalog_quality import with_isbn_validation
from shelfready.operators.similarity import find_similar_pairs
from shelfready.operators.skew import salted_join, skew_safe_join

_MIN_TITLE_SIMILARITY = Fraction(2, 3)
_IMPRINT_TAGS = ("260", "264")
_SHRINKAGE = 2.0


def predict_duplicates(bib_text: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return pairs of bibs that likely describe the same edition, with a match ``score``.

    Candidate pairs have the same publisher and year and similar titles, or identical titles when
    one bib has no imprint. A logistic regression scores how well their descriptions match. It is
    trained on pairs where both bibs have a valid ISBN and an odd ID, so pairs whose lower ID is
    even are always held out and are flagged ``is_test``.

    Bibs with identical descriptions are grouped, and each pair of groups is scored once. Only
    matching groups are expanded into bib pairs, with parallelism scaled to the output size.
    """
    bibs = materialize(
        with_isbn_validation(repartition_if_small(bib_text))
        .select("bib_id", "isbn13", _build_comparison_struct().alias("description"))
        .withColumn("group_key", F.unhex(F.md5(F.to_json("description"))))
    )
    groups = materialize(
        bibs.where("size(description.title) > 0")
        .groupBy("group_key")
        .agg(
            F.count("*").alias("n_bibs"),
            F.any_value("description").alias("description"),
        )
    )
    descriptions = groups.select("group_key", "description")
    pair_features = materialize(
        _find_candidate_group_pairs(groups)
        .transform(skew_safe_join, descriptions.toDF("group_a", "ours"), "group_a")
        .transform(skew_safe_join, descriptions.toDF("group_b", "theirs"), "group_b")
        .select(
            "group_a", "group_b", "similarity", _build_pair_features().alias("tokens")
        )
    )
    examples = _count_labelled_pairs(pair_features, bibs)
    scored = with_score(
        pair_features, "same_isbn", F.col("similarity"), _SHRINKAGE, examples
    )
    matches = scored.where(F.col("score") >= min_score).select(
        "group_a", "group_b", "score"
    )

    members = bibs.selectExpr("group_key", "(bib_id, isbn13)")
    left_expanded = salted_join(
        materialize(matches), members.toDF("group_a", "a"), "group_a"
    )
    return (
        salted_join(materialize(left_expanded), members.toDF("group_b", "b"), "group_b")
        .where("group_a != group_b OR a.bib_id < b.bib_id")
        .selectExpr(
            "least(a.bib_id, b.bib_id) AS bib_a",
            "greatest(a.bib_id, b.bib_id) AS bib_b",
            "a.isbn13 = b.isbn13 AS same_isbn",
            "least(a.bib_id, b.bib_id) % 2 = 0 AS is_test",
            "score",
        )
    )


def _count_labelled_pairs(pair_features: DataFrame, bibs: DataFrame) -> DataFrame:
    """Count the positive and negative ``same_isbn`` training pairs for each pair of groups."""
    labelled = bibs.where("isbn13 IS NOT NULL AND bib_id % 2 != 0")
    isbn_counts = materialize(labelled.groupBy("group_key", "isbn13").count())
    group_counts = (
        isbn_counts.groupBy("group_key").sum("count").toDF("group_b", "n_all")
    )
    same_isbn_counts = isbn_counts.toDF("group_b", "isbn13", "n_same")
    # Within a group, exclude self-pairs and halve the count because each pair appears twice.
    counts_expr = """stack(2,
        true, n_a * (n_same - within) / (1 + within),
        false, n_a * (n_all - n_same) / (1 + within)) AS (same_isbn, n_examples)"""
    return (
        salted_join(
            pair_features, isbn_counts.toDF("group_a", "isbn13", "n_a"), "group_a"
        )
        .transform(skew_safe_join, group_counts, "group_b")
        .transform(skew_safe_join, same_isbn_counts, ["group_b", "isbn13"], "left")
        .withColumns(
            {
                "n_same": F.zeroifnull("n_same"),
                "within": F.expr("int(group_a = group_b)"),
            }
        )
        .selectExpr("tokens", counts_expr)
    )


def _build_comparison_struct() -> Column:
    def extract_words(tags: marc.Tags, code: str) -> Column:
        return null_if_empty(
            F.array_join(word_set(marc.first_subfield("marc", tags, code)), " ")
        )

    def extract_number(tags: marc.Tags, code: str) -> Column:
        digits = F.regexp_substr(
            marc.first_subfield("marc", tags, code), F.lit("[0-9]+")
        )
        return digits.try_cast("int")

    return F.struct(
        word_set(
            F.coalesce(marc.title_proper("marc"), repair_utf8("title_brief"))
        ).alias("title"),
        extract_words(_IMPRINT_TAGS, "a").alias("place"),
        extract_words(_IMPRINT_TAGS, "b").alias("publisher"),
        extract_number(_IMPRINT_TAGS, "c").alias("year"),
        extract_words("250", "a").alias("edition"),
        extract_number("300", "a").alias("pages"),
        F.expr("nullif(lower(trim(language_code)), '') AS language"),
        F.expr("lower(bib_format) AS format"),
    )


def _find_candidate_group_pairs(groups: DataFrame) -> DataFrame:
    """Return unordered candidate pairs of groups with their title similarity."""
    columns = (
        "group_key",
        "description.title",
        "description.publisher",
        "description.year",
    )
    titles = groups.select(*columns)
    # Hash each word with the imprint so the imprint acts as a blocking key for the similarity join.
    word_hashes = (
        "sort_array(transform(title, word -> xxhash64(publisher, year, word)))"
    )
    hashed_titles = titles.selectExpr("group_key", word_hashes)
    join_sides = (hashed_titles.toDF(name, "words") for name in ("group_a", "group_b"))
    same_imprint = find_similar_pairs(*join_sides, _MIN_TITLE_SIMILARITY).where(
        "group_a < group_b"
    )

    lacks_imprint = F.expr("publisher IS NULL AND year IS NULL")
    title_key_cols = ["group_key", F.xxhash64("title")]
    without_imprint = (
        titles.where(lacks_imprint).select(*title_key_cols).toDF("group_a", "title")
    )
    with_imprint = (
        titles.where(~lacks_imprint).select(*title_key_cols).toDF("group_b", "title")
    )
    return (
        same_imprint.select("group_a", "group_b", "similarity")
        .union(
            salted_join(without_imprint, with_imprint, "title").selectExpr(
                "group_a", "group_b", "1D"
            )
        )
        .union(groups.where("n_bibs > 1").selectExpr("group_key", "group_key", "1D"))
    )


def _build_pair_features() -> Column:
    exact_match_fields = ("place", "publisher", "edition", "language", "format")
    return build_feature_tokens(
        title="floor(similarity * 10)",
        pages="ceil(log10(1 + abs(ours.pages - theirs.pages)))",
        **{field: f"ours.{field} = theirs.{field}" for field in exact_match_fields},
    )
