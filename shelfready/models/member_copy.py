"""Predict which waiting titles have member copy, using only catalog features."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize
from shelfready.functions import marc
from shelfready.functions.copy_rules import MEMBER, SUBJECT_TAGS
from shelfready.functions.dates import age_in_days
from shelfready.models.classifiers import build_feature_tokens, with_score
from shelfready.operators.catalog_quality import with_isbn_validation
from shelfready.operators.skew import skew_safe_join
from shelfready.operators.waiting import get_items_in_process, get_unshelved_titles
from shelfready.sources.tables import Tables

_SHRINKAGE = 10.0


def predict_member_copy(tables: Tables, run_date: date) -> DataFrame:
    """Return each waiting bib with its cached verdict, if any, and its member copy probability.

    Uses logistic regression, with the cache supplying only the labels. Every fifth bib is held out
    (``is_test``) to evaluate the ranking.
    """
    tokens = build_feature_tokens(
        language="language_code",
        format="bib_format",
        isbn="concat_ws(' ', isbn_state, string(needs_repair))",
        isbn_length="least(length(isbn), 14)",
        has_subject="has_subject",
        literary_form="substring(f008, 34, 1)",
        form_of_item="substring(f008, 24, 1)",
        age="floor(log2(greatest(age_days, 1)))",
        vendor="vendor",
    )
    features = materialize(
        _get_waiting_bibs_with_verdicts(tables)
        .join(_get_first_vendor_per_bib(tables.order_line), "bib_id", "left")
        .withColumn("age_days", age_in_days("oldest_created", run_date))
        .select(
            "bib_id",
            "is_member",
            F.expr("bib_id % 5 = 0 AS is_test"),
            tokens.alias("tokens"),
        )
    )
    return with_score(features, "is_member", F.lit(0.5), _SHRINKAGE).drop("tokens")


def _get_waiting_bibs_with_verdicts(tables: Tables) -> DataFrame:
    verdicts = tables.lookup_cache.where("member_rule = 'general' AND guess != ''")
    aggregations = [
        F.bool_or("is_member").alias("is_member"),
        F.min("created").alias("created"),
    ]
    holding_verdicts = (
        get_items_in_process(tables)
        .join(verdicts, "item_id", "left")
        .selectExpr(
            "mfhd_id", f"guess = '{MEMBER}' AS is_member", "create_date AS created"
        )
        .groupBy("mfhd_id")
        .agg(*aggregations)
    )
    feature_cols = {
        "isbn_state": F.col("isbn_state"),
        "needs_repair": F.col("needs_repair"),
        "has_subject": marc.has_field("marc", SUBJECT_TAGS),
        "f008": marc.first_control("marc", "008"),
    }
    validated_tables = tables.replace(bib_text=with_isbn_validation(tables.bib_text))
    return (
        skew_safe_join(
            get_unshelved_titles(validated_tables, **feature_cols),
            holding_verdicts,
            "mfhd_id",
        )
        .groupBy("bib_id", "language_code", "bib_format", "isbn", *feature_cols)
        .agg(*aggregations)
        .withColumnRenamed("created", "oldest_created")
    )


def _get_first_vendor_per_bib(order_line: DataFrame) -> DataFrame:
    with_vendor = order_line.where("vendor_code IS NOT NULL")
    return with_vendor.groupBy("bib_id").agg(
        F.min_by("vendor_code", "line_item_id").alias("vendor")
    )
