"""Streaming jobs that maintain backlog counts and picklist history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize
from shelfready.operators import history_feeds
from shelfready.operators.history import distinct_lines, parse_valid_rows
from shelfready.operators.skew import possibly_among, skew_safe_join
from shelfready.operators.waiting import TITLE_TABLES, in_process, get_unshelved_titles
from shelfready.sources.tables import Tables
from shelfready.sources.versioned import VersionedTable
from shelfready.sources.workspace import Workspace
from shelfready.streaming.job import CatalogLookups, StreamJob, prefilter_by_keys

_BACKLOG_SCHEMA = (
    "language_code string, total bigint, oldest_created timestamp_ntz,"
    " last_status_at timestamp_ntz, last_batch bigint"
)
_HISTORY_SCHEMA = "profile string, run_date date, n_items bigint, run_seq bigint"


def backlog_counts(tables: Tables, workspace: Workspace) -> StreamJob:
    """Maintain running totals of "in process" statuses by title language.

    The totals are stored with the last processed batch ID, so a replayed batch is not
    counted twice.
    """
    folder = workspace.stream_folder("backlog_counts")
    totals_table = VersionedTable(folder / "totals", _BACKLOG_SCHEMA)
    catalog = CatalogLookups(folder, tables, *TITLE_TABLES, "mfhd_item")
    by_holding = get_unshelved_titles(catalog.tables).groupBy(
        "mfhd_id", "language_code"
    )
    holdings_table = catalog.stored(
        "shelves", by_holding.agg(F.count("*").alias("n_links")), "mfhd_id"
    )
    unshelved_df = possibly_among(
        catalog.tables.mfhd_item, holdings_table.read(), ["mfhd_id"]
    )
    items_table = catalog.stored("items", unshelved_df, "item_id")
    last_status_at = F.max("item_status_date").alias("last_status_at")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = totals_table.read()
        if not existing_df.where(F.col("last_batch") >= batch_id).isEmpty():
            return
        statuses_df = batch_df.groupBy("item_id").agg(
            F.count("*").alias("n_statuses"), last_status_at
        )
        items_df = materialize(
            statuses_df.join(prefilter_by_keys(items_table, batch_df), "item_id")
        )
        increments_df = skew_safe_join(
            items_df, prefilter_by_keys(holdings_table, items_df), "mfhd_id"
        ).selectExpr(
            "language_code",
            "n_statuses * n_links AS total",
            "create_date AS oldest_created",
            "last_status_at",
        )
        totals_table.replace(
            increments_df.unionByName(existing_df.drop("last_batch"))
            .groupBy("language_code")
            .agg(
                F.sum("total").alias("total"),
                F.min("oldest_created").alias("oldest_created"),
                F.max("last_status_at").alias("last_status_at"),
                F.lit(batch_id).cast("bigint").alias("last_batch"),
            )
        )

    return StreamJob(
        folder, in_process(tables.stream("item_status")), process_batch, totals_table
    )


def history_lines(tables: Tables, workspace: Workspace) -> StreamJob:
    """Deduplicate and store valid count history rows, keeping the lowest ``run_seq`` of each.

    Rows missing from the workspace's history are also appended to it.
    """
    folder = workspace.stream_folder("history_lines")
    lines_table = VersionedTable(folder / "lines", _HISTORY_SCHEMA, distinct_lines)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        written_df = lines_table.add(distinct_lines(batch_df))
        history_feeds.append(workspace.history, written_df, "stream", F.col("run_seq"))

    return StreamJob(
        folder,
        parse_valid_rows(tables.stream("count_history")),
        process_batch,
        lines_table,
    )
