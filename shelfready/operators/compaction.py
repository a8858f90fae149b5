"""Compact the live response log by archiving responses that no future run will need.

Retention is decided on narrow columns only. Each response body is parsed only once, and is copied
directly from its source file to the target store.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize, repartition_if_small
from shelfready.functions import marc
from shelfready.functions.dates import age_in_days
from shelfready.operators.responses import (
    RESPONSE_KEY,
    IS_ANSWER,
    LOOKUP_KEY,
    parsed,
    recency_order,
)
from shelfready.operators.row_picks import (
    ROW_ADDRESS_COLUMNS,
    transform_selected_rows,
    with_row_addresses,
)
from shelfready.sources.response_log import ResponseLog
from shelfready.sources.tables import Tables

# Reason -> (predicate, grouping key). The latest matching response in each group is retained.
_RETENTION_RULES = {
    "newest": ("true", LOOKUP_KEY),
    "last_answer": (IS_ANSWER, LOOKUP_KEY),
    "last_version": ("outcome = 'record'", ["oclcnum"]),
}


def with_retention_reasons(
    responses: DataFrame, run_date: date, max_age: int
) -> DataFrame:
    """Add ``reason``: why each response is retained, or ``superseded`` if it is not.

    ``responses`` must be deduplicated and include ``outcome`` and ``oclcnum``. A superseding
    response is retained until a newer one supersedes it. Evaluating only live and new responses
    therefore gives the same reasons as the full history, regardless of how arrivals are batched.
    """
    flagged = responses
    for reason, (predicate, key_columns) in _RETENTION_RULES.items():
        latest_id = F.max_by("response_id", recency_order()).alias("response_id")
        latest_per_key = (
            responses.where(predicate)
            .groupBy(*key_columns)
            .agg(latest_id, F.lit(reason).alias(reason))
        )
        flagged = flagged.join(latest_per_key.drop(*key_columns), "response_id", "left")
    age_reason = F.when(
        age_in_days("fetched_at", run_date) < max_age, "recent"
    ).otherwise("superseded")
    return flagged.select(
        *responses.columns, F.coalesce(*_RETENTION_RULES, age_reason).alias("reason")
    )


def compact(
    log: ResponseLog, tables: Tables, run_date: date, max_age: int
) -> DataFrame:
    """Update the log's stores and return the retention ``reason`` of each live response.

    The archive is written before the live store, and the list of compacted files last. Archived
    responses are excluded up front, so a retry after a failure at any point neither loses nor
    duplicates data.
    """
    new_files = log.new_files(tables)
    scan = log.live_and(new_files)
    addressed_rows = with_row_addresses(scan)
    deduplicated = addressed_rows.select(
        *RESPONSE_KEY, *ROW_ADDRESS_COLUMNS
    ).dropDuplicates(["response_id"])
    pending = materialize(
        deduplicated.join(log.archive.read(), "response_id", "left_anti")
    )

    def parse_outcomes(rows: DataFrame) -> DataFrame:
        oclc_number = marc.first_control("marc", "001").alias("oclcnum")
        return parsed(repartition_if_small(rows, scan), tags=()).select(
            "response_id", "outcome", oclc_number
        )

    def read_full_rows(addresses: DataFrame) -> DataFrame:
        return transform_selected_rows(addressed_rows, addresses, lambda rows: rows)

    unparsed = pending.join(log.outcomes.read(), "response_id", "left_anti")
    if not unparsed.isEmpty():
        log.outcomes.add(
            transform_selected_rows(addressed_rows, unparsed, parse_outcomes)
        )
    with_outcomes = materialize(pending.join(log.outcomes.read(), "response_id"))
    classified = materialize(with_retention_reasons(with_outcomes, run_date, max_age))
    is_superseded = F.col("reason") == "superseded"
    if not classified.where(is_superseded).isEmpty():
        log.archive.add(read_full_rows(classified.where(is_superseded)))
    log.live.replace(read_full_rows(classified.where(~is_superseded)))
    log.compacted_files.add(new_files)
    return classified.where(~is_superseded).select("response_id", "reason")
