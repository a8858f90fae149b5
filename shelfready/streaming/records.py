"""Streaming jobs that turn incoming responses into cache entries, stored records and alerts.

Each keeps the latest or earliest response per key. These merges are idempotent and independent of
input order and batching, so the jobs need no state besides the table.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize, run_concurrently, repartition_if_small
from shelfready.functions import copy_rules
from shelfready.functions.dates import format_date_stamp
from shelfready.functions.marc import RECORD_TYPE
from shelfready.operators import cache
from shelfready.operators.candidates import select_distinct_candidates, with_rules
from shelfready.operators.responses import (
    IS_SETTLED,
    LOOKUP_KEY,
    evaluate_responses,
    newest_per_key,
    newest_per_number,
    parsed,
    recency_order,
    extract_record_versions,
)
from shelfready.operators.skew import one_per_group, possibly_among, skew_safe_join
from shelfready.operators.waiting import TITLE_TABLES, get_waiting_bibs
from shelfready.sources.tables import SCHEMAS, Tables
from shelfready.sources.versioned import VersionedTable, last_write_wins
from shelfready.sources.workspace import Workspace
from shelfready.streaming.job import CatalogLookups, StreamJob, prefilter_by_keys

_RESPONSE_SCHEMA = "response_id bigint, fetched_at timestamp_ntz"
_KEY_SCHEMA = "identifier string, id_kind string"


def cache_refresh(
    tables: Tables, workspace: Workspace, run_date: date, max_age: int
) -> StreamJob:
    """Upsert the latest settled response into the cache for each item/rule pair due for refresh.

    Due pairs are snapshotted when the day's stream first starts, so an entry the stream has already
    refreshed can still be replaced by a newer response, even after a restart.
    """
    folder = workspace.stream_folder(f"cache_refresh-{format_date_stamp(run_date)}")
    due_schema = f"item_id bigint, member_rule string, {_KEY_SCHEMA}"
    due_table = VersionedTable(folder / "due", due_schema, cluster_by=LOOKUP_KEY)
    setup_tasks = [partial(workspace.adopt_cache, tables)]
    if not due_table.version():
        candidates_df = with_rules(
            select_distinct_candidates(tables), tables.report_profiles
        )
        states_df = cache.get_cache_states(
            candidates_df, workspace.read_cache(tables), run_date, max_age
        )
        setup_tasks.append(
            partial(due_table.replace, cache.filter_due_pairs(states_df))
        )
    run_concurrently(tables.spark, *setup_tasks)

    answer_fields = ", ".join(f"{name} string" for name in cache.ANSWER_COLUMNS)
    schema = f"{_KEY_SCHEMA}, {_RESPONSE_SCHEMA}, {answer_fields}"
    answers_table = VersionedTable(
        folder / "answers", schema, newest_per_key, cluster_by=LOOKUP_KEY
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Every scan, bitmap and shuffle here scales with batch size rather than table size.
        due_df = materialize(prefilter_by_keys(due_table, batch_df))
        prefiltered_df = repartition_if_small(
            possibly_among(batch_df, due_df, LOOKUP_KEY), scan=batch_df
        )
        settled_df = evaluate_responses(prefiltered_df).where(IS_SETTLED)
        written_df = answers_table.add(
            newest_per_key(settled_df.select(*answers_table.columns))
        )
        latest_df = prefilter_by_keys(answers_table, written_df)
        updated_df = latest_df.join(
            written_df, [*LOOKUP_KEY, "response_id"], "left_semi"
        )
        results_df = skew_safe_join(due_df, updated_df, LOOKUP_KEY)
        results_df = results_df.withColumn("guess", copy_rules.guess_for_rule())
        workspace.cache.add(cache.to_cache_entries(results_df, run_date))

    return StreamJob(
        folder, tables.stream("lookup_responses"), process_batch, workspace.cache
    )


def record_store(tables: Tables, workspace: Workspace) -> StreamJob:
    """Maintain the latest full record per control number and quarantine invalid responses."""
    folder = workspace.stream_folder("record_store")
    schema = f"oclcnum string, first_seen timestamp_ntz, {_RESPONSE_SCHEMA}, marc {RECORD_TYPE}"
    records_table = VersionedTable(folder / "records", schema, newest_per_number)
    quarantine_table = VersionedTable(
        folder / "quarantine",
        SCHEMAS["lookup_responses"],
        last_write_wins("response_id"),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        invalid_body = F.expr("if(outcome = 'invalid', body, null)")
        responses_df = materialize(
            parsed(repartition_if_small(batch_df)).withColumn("body", invalid_body)
        )
        records_table.add(
            newest_per_number(extract_record_versions(responses_df, marc=F.col("marc")))
        )
        invalid_df = responses_df.where("outcome = 'invalid'")
        quarantine_table.add(invalid_df.select(*quarantine_table.columns).distinct())

    return StreamJob(
        folder, tables.stream("lookup_responses"), process_batch, records_table
    )


def member_alerts(tables: Tables, workspace: Workspace) -> StreamJob:
    """Maintain the earliest response showing member copy for each waiting title's ISBN."""
    folder = workspace.stream_folder("member_alerts")
    catalog = CatalogLookups(folder, tables, *TITLE_TABLES, "mfhd_item", "item_status")
    waiting_df = get_waiting_bibs(catalog.tables).selectExpr(
        "bib_id", "isbn AS identifier", "n_items"
    )
    bibs_table = catalog.stored(
        "bibs", waiting_df.where("identifier IS NOT NULL"), "identifier"
    )

    def get_earliest_per_key(df: DataFrame, key_col: str = "bib_id") -> DataFrame:
        return one_per_group(df, [key_col], F.min_by, recency_order())

    schema = f"bib_id bigint, identifier string, {_RESPONSE_SCHEMA}, oclcnum string, n_items bigint"
    alerts_table = VersionedTable(folder / "alerts", schema, get_earliest_per_key)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = batch_df.where("id_kind = 'isbn'")
        bibs_df = materialize(prefilter_by_keys(bibs_table, batch_df))
        member_copy_df = (
            evaluate_responses(
                repartition_if_small(
                    possibly_among(batch_df, bibs_df, ["identifier"]), scan=batch_df
                )
            )
            .where(F.col("guess_general") == copy_rules.MEMBER)
            .select("identifier", "response_id", "fetched_at", "oclcnum")
        )
        alerts_table.add(
            skew_safe_join(
                bibs_df,
                get_earliest_per_key(member_copy_df, "identifier"),
                "identifier",
            )
        )

    return StreamJob(
        folder, tables.stream("lookup_responses"), process_batch, alerts_table
    )
