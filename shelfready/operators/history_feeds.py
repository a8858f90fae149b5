"""Ingestion of count history from multiple sources into a single log.

A row is identified by its profile, date and count. Each feed appends only the missing rows in one
atomic write, so rerunning a feed or resuming it after an interruption is idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize
from shelfready.functions.dates import DATE_STAMP_FORMAT
from shelfready.operators.history import (
    HISTORY_COLUMNS,
    parse_valid_rows,
    with_scaled_coordinates,
)
from shelfready.operators.skew import with_group_row_number, with_global_row_index
from shelfready.sources.history_log import ORIGINS, HistoryLog

# Sequence numbers of imported rows start from this offset, so they sort before all other rows.
_IMPORT_SEQ_OFFSET = -(10**15)


def append(log: HistoryLog, lines: DataFrame, origin: str, order: Column) -> DataFrame:
    """Deduplicate parsed ``lines``, append the new ones in ``order`` and return the rows written.

    For a stream, ``order`` is the reported ``run_seq``. If a streamed row arrives again with a lower
    sequence number, that is also recorded, so chart points do not depend on batch boundaries.
    """
    existing = parse_valid_rows(log.entries(), "origin", "reported_seq")
    incoming = lines.groupBy(*HISTORY_COLUMNS).agg(F.min(order).alias("place"))
    new_rows = incoming.join(
        existing.select(*HISTORY_COLUMNS).distinct(), HISTORY_COLUMNS, "left_anti"
    )
    entries = with_global_row_index(
        new_rows, ["place", *HISTORY_COLUMNS], "run_seq"
    ).withColumn("run_seq", F.col("run_seq") + 1 + last_seq(log, origin))
    if origin == "stream":
        duplicates = incoming.join(existing.where("origin = 'stream'"), HISTORY_COLUMNS)
        entries = entries.union(
            duplicates.where("place < reported_seq").select(entries.columns)
        )
        entries = entries.withColumnRenamed("place", "reported_seq")
    entries = materialize(
        entries.withColumn("run_stamp", F.date_format("run_date", DATE_STAMP_FORMAT))
    )
    if not entries.isEmpty():
        log.add(entries, origin)
    return entries.select("run_seq", *HISTORY_COLUMNS)


def last_seq(log: HistoryLog, origin: str) -> Column:
    """Return the ``run_seq`` high-water mark after which a feed's next rows are numbered."""
    is_import = origin == "import"
    sequence_entries = log.entries().where((F.col("origin") == "import") == is_import)
    return F.coalesce(
        sequence_entries.agg(F.max("run_seq")).scalar(),
        F.lit(_IMPORT_SEQ_OFFSET * is_import),
    )


def import_history(log: HistoryLog, count_history: DataFrame) -> None:
    """Import an extract's count history into the log, unless one has already been imported."""
    if not log.has_adopted():
        log.add(_get_rows_to_import(log, count_history), "extract")


def get_full_history(log: HistoryLog, count_history: DataFrame) -> DataFrame:
    """Return the rows the log would contain after :func:`import_history`, without writing."""
    return (
        log.read()
        if log.has_adopted()
        else log.read().union(_get_rows_to_import(log, count_history))
    )


def build_chart_points(entries: DataFrame) -> DataFrame:
    """Return the distinct valid log rows with their ``origin``, numbered and scaled for a chart.

    ``point_no`` starts at 1 for each profile. Rows are ordered by feed, following :data:`ORIGINS`,
    then by file, reported or append order within the feed.
    """
    origin_rank = F.array_position(F.lit(list(ORIGINS)), F.col("origin"))
    sort_key = F.struct(origin_rank, F.coalesce("reported_seq", "run_seq"), "run_seq")
    deduplicated = (
        parse_valid_rows(entries, "origin", "reported_seq")
        .groupBy(*HISTORY_COLUMNS)
        .agg(
            F.min_by("origin", sort_key).alias("origin"), F.min(sort_key).alias("place")
        )
    )
    numbered_rows = with_group_row_number(
        deduplicated, ["profile"], ["place"], "run_seq"
    ).drop("place")
    return with_scaled_coordinates(materialize(numbered_rows)).withColumnRenamed(
        "run_seq", "point_no"
    )


def _get_rows_to_import(log: HistoryLog, count_history: DataFrame) -> DataFrame:
    """Return all extract rows if the log is empty, else the missing ones renumbered to follow it."""
    if not log.version():
        return count_history
    join_keys = ["profile", "run_stamp", "n_items"]
    seq_offset = (
        last_seq(log, "extract") + 1 - count_history.agg(F.min("run_seq")).scalar()
    )
    missing_rows = count_history.join(
        log.read().select(join_keys).distinct(), join_keys, "left_anti"
    )
    return missing_rows.select(
        (F.col("run_seq") + seq_offset).alias("run_seq"), *join_keys
    )
