"""Parse the raw log of union catalog responses into outcomes, records, features and verdicts.

Parsing is the expensive step, and response bodies make up most of the data. Every job therefore
parses as few bodies as possible, in the scan stage, and shuffles only the extracted columns.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize, repartition_if_small
from shelfready.functions import copy_rules, marc
from shelfready.functions.marcxml import with_parsed_document
from shelfready.operators.row_picks import (
    ROW_ADDRESS_COLUMNS,
    transform_selected_rows,
    with_row_addresses,
)
from shelfready.operators.skew import one_per_group, possibly_among, surely_not_among
from shelfready.rules import Rules

LOOKUP_KEY = ["identifier", "id_kind"]
RESPONSE_KEY = [*LOOKUP_KEY, "response_id", "fetched_at"]
OUTCOMES = ("record", "not_found", "invalid", "failed", "no_response")

# The union catalog reported whether it has the record.
IS_ANSWER = "outcome IN ('record', 'not_found')"
# The lookup has completed and is cached, even if it returned an error status.
IS_SETTLED = "outcome IN ('record', 'not_found', 'failed')"

_MIN_LEADER_LENGTH = 18
_MIN_008_LENGTH = 34


def recency_order() -> Column:
    """Return the sort key that orders responses by fetch time rather than arrival in the log."""
    return F.struct("fetched_at", "response_id")


def parsed(responses: DataFrame, tags: Sequence[str] | None = None) -> DataFrame:
    """Add each response's ``outcome`` and, for ``record`` outcomes, the parsed record as ``marc``.

    If ``tags`` is given, only those data fields are guaranteed to be retained. A malformed body
    never fails the job.
    """
    is_complete = (
        F.expr(f"length(marc.leader) >= {_MIN_LEADER_LENGTH}")
        & marc.first_control("marc", "001").isNotNull()
        & (F.length(marc.first_control("marc", "008")) >= _MIN_008_LENGTH)
    )
    outcome = (
        F.when(F.expr("http_status IS NULL"), "no_response")
        .when(F.expr("http_status != 200"), "failed")
        .when(F.col("is_diagnostics"), "not_found")
        .when(is_complete, "record")
        .otherwise("invalid")
    )
    return (
        with_parsed_document(
            responses, F.expr("if(http_status = 200, body, null)"), tags
        )
        .withColumn("outcome", outcome)
        .withColumn("marc", F.expr("if(outcome = 'record', marc, null)"))
        .drop("is_diagnostics")
    )


def deduplicate_records(responses: DataFrame) -> DataFrame:
    """Return ``response_id`` and ``marc`` for responses with a record, deduplicated by ID.

    Duplicates are detected from the IDs alone, so few records need to be shuffled.
    """
    responses = responses.where("http_status = 200")
    duplicate_ids = materialize(
        responses.groupBy("response_id").count().where("`count` > 1")
    )
    unique_records, possible_duplicates = (
        parsed(
            repartition_if_small(
                filter_fn(responses, duplicate_ids, ["response_id"]), scan=responses
            )
        )
        .where("outcome = 'record'")
        .select("response_id", "marc")
        for filter_fn in (surely_not_among, possibly_among)
    )
    return unique_records.union(possible_duplicates.dropDuplicates(["response_id"]))


def triaged(responses: DataFrame) -> DataFrame:
    """Add only the ``outcome`` column to each response."""
    return parsed(responses, tags=()).drop("marc")


def evaluate_responses(
    responses: DataFrame, more_tags: Sequence[str] | None = ()
) -> DataFrame:
    """Add ``outcome``, ``marc``, the features, the rule flags and one verdict per rule.

    ``marc`` contains the fields the rules read plus ``more_tags``. Pass ``None`` for all fields.
    """
    subject_tags = Rules.of(responses.sparkSession).subject_tags
    tags = (
        None
        if more_tags is None
        else (*copy_rules.RULE_INPUT_TAGS, *subject_tags, *more_tags)
    )
    feature_cols, verdict_cols = _build_evaluation_steps(tuple(subject_tags))
    return parsed(responses, tags).withColumns(feature_cols).withColumns(verdict_cols)


@cache
def _build_evaluation_steps(
    subject_tags: tuple[str, ...],
) -> tuple[dict[str, Column], ...]:
    feature_cols = copy_rules.features("marc") | copy_rules.extract_rule_flags(
        "marc", subject_tags
    )
    return feature_cols, copy_rules.verdicts()


def newest_per_key(rows: DataFrame) -> DataFrame:
    """Return the latest response for each lookup key."""
    return one_per_group(rows, LOOKUP_KEY, F.max_by, recency_order())


def evaluate_selected_responses(
    responses: DataFrame,
    select_fn: Callable[[DataFrame], DataFrame],
    *columns: Column | str,
    more_tags: Sequence[str] | None = (),
) -> DataFrame:
    """Run :func:`evaluate_responses` on the rows ``select_fn`` returns and project ``columns``.

    ``select_fn`` receives each row's lookup key, ID, fetch time and address, but not its body. Only
    the selected rows are parsed, in the scan stage, so only ``columns`` are ever sorted or shuffled.
    """

    def evaluate_and_project(rows: DataFrame) -> DataFrame:
        return evaluate_responses(
            repartition_if_small(rows, scan=responses), more_tags
        ).select(*RESPONSE_KEY, *columns)

    addressed = with_row_addresses(responses)
    return transform_selected_rows(
        addressed,
        select_fn(addressed.select(*RESPONSE_KEY, *ROW_ADDRESS_COLUMNS)),
        evaluate_and_project,
    )


def current(
    responses: DataFrame,
    *columns: Column | str,
    keys: DataFrame | None = None,
    more_tags: Sequence[str] | None = (),
) -> DataFrame:
    """Evaluate the latest response per key, limited to ``keys`` if given, and project ``columns``."""

    def select_latest(rows: DataFrame) -> DataFrame:
        latest = newest_per_key(rows)
        return (
            latest
            if keys is None
            else latest.join(keys[LOOKUP_KEY].distinct(), LOOKUP_KEY)
        )

    return evaluate_selected_responses(
        responses, select_latest, *columns, more_tags=more_tags
    )


def get_records_for_isbns(
    responses: DataFrame,
    titles: DataFrame,
    *columns: Column | str,
    more_tags: Sequence[str] | None = (),
) -> DataFrame:
    """Return ``isbn`` and ``columns`` of the current union record for each ISBN in ``titles``."""
    keys = titles.where("isbn IS NOT NULL").selectExpr(
        "isbn AS identifier", "'isbn' AS id_kind"
    )
    isbn_responses = responses.where("id_kind = 'isbn'")
    latest = current(
        isbn_responses, "outcome", *columns, keys=keys, more_tags=more_tags
    )
    records = latest.where("outcome = 'record'").withColumnRenamed("identifier", "isbn")
    return records.drop("id_kind", "response_id", "fetched_at", "outcome")


def newest_per_number(records: DataFrame) -> DataFrame:
    """Return the latest row per ``oclcnum``, with the earliest ``first_seen`` across its rows.

    The output has the same columns as the input, so partial results can be merged the same way.
    """
    version = F.struct(
        *(name for name in records.columns if name not in ("oclcnum", "first_seen"))
    )
    return (
        records.groupBy("oclcnum")
        .agg(
            F.max_by(version, recency_order()).alias("newest"),
            F.min("first_seen").alias("first_seen"),
        )
        .select("oclcnum", "first_seen", "newest.*")
    )


def extract_record_versions(
    parsed_responses: DataFrame, **extra_cols: Column
) -> DataFrame:
    """Return one row per record for :func:`newest_per_number`, with ``extra_cols`` from ``marc``."""
    return parsed_responses.where("outcome = 'record'").select(
        marc.first_control("marc", "001").alias("oclcnum"),
        "response_id",
        "fetched_at",
        F.col("fetched_at").alias("first_seen"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )
