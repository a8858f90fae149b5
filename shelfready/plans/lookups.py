"""Jobs that analyze the union catalog lookup log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfready.cluster import materialize, repartition_if_small
from shelfready.functions.copy_rules import FEATURE_COLUMNS, GUESS_COLUMNS
from shelfready.operators import lookup_log
from shelfready.operators.responses import (
    current,
    deduplicate_records,
    evaluate_responses,
    triaged,
)
from shelfready.settings import MAX_CACHE_AGE_DAYS
from shelfready.sources.tables import Tables
from shelfready.sources.workspace import Workspace


def response_triage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify each distinct response by outcome and quarantine invalid ones with their bodies."""
    workspace = Workspace(spark, work_dir)
    outcomes = materialize(
        triaged(
            repartition_if_small(
                workspace.responses.read(Tables(spark, data_dir), with_archive=True)
            )
        )
        .withColumn("body", F.expr("if(outcome = 'invalid', body, null)"))
        .distinct()
    )
    workspace.quarantine("responses", outcomes.where("outcome = 'invalid'"))
    return outcomes.select(
        "response_id", "id_kind", "identifier", "fetched_at", "outcome"
    )


def marcxml_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct response's MARCXML, if any, into the nested schema of local records."""
    records = deduplicate_records(Tables(spark, data_dir).lookup_responses)
    return records.select("response_id", "marc.*")


def record_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return one flat row of cataloguing features per lookup key, from its latest response."""
    responses = Workspace(spark, work_dir).responses.read(Tables(spark, data_dir))
    features = current(responses, "outcome", *FEATURE_COLUMNS)
    return features.select(
        "id_kind",
        "identifier",
        "response_id",
        "fetched_at",
        "outcome",
        *FEATURE_COLUMNS
    )


def member_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each distinct response against the general, video and no-call-number rules."""
    evaluated = evaluate_responses(
        repartition_if_small(Tables(spark, data_dir).lookup_responses)
    )
    return evaluated.select("response_id", *GUESS_COLUMNS).distinct()


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response versions for each lookup key, with their validity intervals."""
    return lookup_log.build_answer_versions(Tables(spark, data_dir).lookup_responses)


def days_to_member_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how soon member copy appears after a first miss, to assess rechecks."""
    return lookup_log.compute_time_to_upgrade(Tables(spark, data_dir).lookup_responses)


def retry_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lookup keys whose latest attempts all failed, so they can be retried."""
    return lookup_log.find_failing_keys(Tables(spark, data_dir).lookup_responses)


def lookup_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect union catalog outages and count the lookup keys affected."""
    return lookup_log.detect_outages(Tables(spark, data_dir).lookup_responses)


def redundant_lookups(
    spark: SparkSession, data_dir: str, *, max_age: int = MAX_CACHE_AGE_DAYS
) -> DataFrame:
    """Count repeat lookups of keys that were already answered within the cache TTL."""
    return lookup_log.count_redundant_lookups(
        Tables(spark, data_dir).lookup_responses, max_age
    )


def approx_distinct_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of requested and answered identifiers, by month and overall."""
    return lookup_log.estimate_distinct_identifiers(
        Tables(spark, data_dir).lookup_responses
    )


def frequent_identifiers(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find lookup keys with a large share of requests, mostly placeholders and invalid values."""
    return lookup_log.find_frequent_keys(
        Tables(spark, data_dir).lookup_responses, min_share
    )
