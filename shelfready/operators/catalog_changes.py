"""Incrementally update an extract and its candidates from a change feed.

A *feed* maps any of the catalog tables to rows of that table with a ``change`` column set to
``insert`` or ``delete``. An update is a delete plus an insert. Duplicates are significant; row
order is not.
"""

import hashlib
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize, run_concurrently, get_shared_dir
from shelfready.operators.candidates import candidates
from shelfready.operators.skew import possibly_among, skew_safe_join, surely_not_among
from shelfready.sources.tables import Tables, create_small_table

ChangeFeed = Mapping[str, DataFrame]

# Expand duplicates in batches so that a very frequent row does not need a large array.
_REPEATS_AT_ONCE = 10_000


def compute_feed_digest(feed: ChangeFeed) -> str:
    """Return a content hash of the feed, independent of row order and file layout."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)")
    checksum_dfs = [
        changes.agg(F.lit(table_name), F.count("*"), F.sum(row_hash))
        for table_name, changes in feed.items()
    ]
    checksums = reduce(DataFrame.union, checksum_dfs).collect() if checksum_dfs else []
    return hashlib.sha256(
        repr(sorted(tuple(row) for row in checksums if row[1])).encode()
    ).hexdigest()


def count_affected_rows(tables: Tables, feed: ChangeFeed) -> dict[str, DataFrame]:
    """Compute and materialize the net counts of affected rows for each table in the feed.

    Only the feed's rows and rows that may share an id with a deleted row are shuffled. ``n_rows``
    is a row's number of occurrences after the changes, and is negative if too many are deleted.
    ``n_unknown`` counts the row's changes with an unknown change type.
    """

    def compute_net_counts(table_name: str) -> DataFrame:
        rows, (_, deletes) = getattr(tables, table_name), _split_inserts_and_deletes(
            feed[table_name]
        )
        existing_rows = _prefilter_by_changed_ids(rows, deletes).withColumn(
            "change", F.lit("insert")
        )
        sign = F.expr(
            "CASE change WHEN 'insert' THEN 1 WHEN 'delete' THEN -1 ELSE 0 END"
        )
        grouped_rows = existing_rows.unionByName(feed[table_name]).groupBy(
            *rows.columns
        )
        count_exprs = F.sum(sign).alias("n_rows"), F.count_if(sign == 0).alias(
            "n_unknown"
        )
        return materialize(
            grouped_rows.agg(*count_exprs).where("n_rows != 0 OR n_unknown > 0")
        )

    get_shared_dir(tables.spark)
    return dict(
        zip(
            feed,
            run_concurrently(
                tables.spark,
                *(partial(compute_net_counts, table_name) for table_name in feed),
            ),
        )
    )


def validate_changes(counts_by_table: Mapping[str, DataFrame]) -> None:
    """Raise ``ValueError`` if the feed has an unknown change type or deletes nonexistent rows."""
    invalid_count_expr = F.expr("sum(n_unknown + greatest(-n_rows, 0))")
    summary_dfs = [
        net_counts.agg(F.lit(table_name), invalid_count_expr)
        for table_name, net_counts in counts_by_table.items()
    ]
    for table_name, n_invalid in (
        reduce(DataFrame.union, summary_dfs).collect() if summary_dfs else []
    ):
        if n_invalid:
            raise ValueError(
                f"{n_invalid} changes to {table_name} do not fit the extract"
            )


def changed(rows: DataFrame, changes: DataFrame, net_counts: DataFrame) -> DataFrame:
    """Apply changes to a table, using the net counts from :func:`count_affected_rows`."""
    _, deletes = _split_inserts_and_deletes(changes)
    unaffected_rows = surely_not_among(rows, deletes, rows.columns[:1])
    affected_rows = (
        net_counts.where("n_rows > 0")
        .withColumn(
            "n_left", F.expr(f"explode(sequence(n_rows, 1, -{_REPEATS_AT_ONCE}))")
        )
        .withColumn(
            "copy", F.expr(f"explode(sequence(1, least(n_left, {_REPEATS_AT_ONCE})))")
        )
    )
    return unaffected_rows.union(affected_rows.select(*rows.columns))


def refresh_candidates(
    before: DataFrame, tables: Tables, feed: ChangeFeed
) -> DataFrame:
    """Return the candidates of the updated ``tables``, recomputing only the affected items.

    ``before`` holds the candidates computed before the changes were applied.
    """
    affected_ids = materialize(_find_affected_items(tables, feed))
    items = materialize(_semi_join_on_ids(tables.mfhd_item, affected_ids))
    links = materialize(possibly_among(tables.bib_mfhd, items, ["mfhd_id"]))
    prefiltered_tables = tables.replace(
        mfhd_item=items,
        item_status=possibly_among(tables.item_status, items, ["item_id"]),
        item_barcode=possibly_among(tables.item_barcode, items, ["item_id"]),
        mfhd_master=possibly_among(tables.mfhd_master, items, ["mfhd_id"]),
        bib_mfhd=links,
        bib_text=possibly_among(tables.bib_text, links, ["bib_id"]),
        order_line=possibly_among(tables.order_line, links, ["bib_id"]),
    )
    unaffected_candidates = skew_safe_join(before, affected_ids, "item_id", "left_anti")
    return candidates(prefiltered_tables).unionByName(unaffected_candidates)


def movements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each candidate's row counts and label it ``entered``, ``left`` or ``stayed``."""
    key_columns = ["profile", "item_id", "bib_id"]
    movement_expr = (
        "CASE 0 WHEN n_before THEN 'entered' WHEN n_after THEN 'left' ELSE 'stayed' END"
    )
    return (
        before.selectExpr(*key_columns, "true AS was")
        .union(after.selectExpr(*key_columns, "false"))
        .groupBy(*key_columns)
        .agg(
            F.expr("count_if(was) AS n_before"), F.expr("count_if(NOT was) AS n_after")
        )
        .withColumn("movement", F.expr(movement_expr))
    )


def _split_inserts_and_deletes(changes: DataFrame) -> list[DataFrame]:
    return [
        changes.where(F.col("change") == change_type).drop("change")
        for change_type in ("insert", "delete")
    ]


def _prefilter_by_changed_ids(rows: DataFrame, changes: DataFrame) -> DataFrame:
    return possibly_among(rows, changes, rows.columns[:1])


def _semi_join_on_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    return skew_safe_join(
        possibly_among(rows, ids, ids.columns), ids, ids.columns, "left_semi"
    )


def _find_affected_items(tables: Tables, feed: ChangeFeed) -> DataFrame:
    """Return the ids of items that depend on any changed row.

    Deleted links are covered because they appear in the feed themselves.
    """

    def get_affected_ids(
        column: str, *table_names: str, extra_dfs: tuple[DataFrame, ...] = ()
    ) -> DataFrame:
        source_dfs = (
            *(feed[table_name] for table_name in table_names if table_name in feed),
            *extra_dfs,
        )
        empty_df = create_small_table(tables.spark, f"{column} bigint")
        return reduce(
            DataFrame.union, (df.select(column) for df in source_dfs), empty_df
        ).distinct()

    mfhds_by_bib = _semi_join_on_ids(
        tables.bib_mfhd, get_affected_ids("bib_id", "bib_text", "order_line")
    )
    mfhds_by_location = _semi_join_on_ids(
        tables.mfhd_master, get_affected_ids("location_id", "shelf_location")
    )
    mfhd_ids = materialize(
        get_affected_ids(
            "mfhd_id",
            "mfhd_master",
            "bib_mfhd",
            extra_dfs=(mfhds_by_bib, mfhds_by_location),
        )
    )
    items_by_mfhd = _semi_join_on_ids(tables.mfhd_item, mfhd_ids)
    return get_affected_ids(
        "item_id",
        "mfhd_item",
        "item_status",
        "item_barcode",
        extra_dfs=(items_by_mfhd,),
    )
