"""Persistent count history: a single log that every source appends to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.sources.files import Folder
from shelfready.sources.tables import SCHEMAS, get_column_names
from shelfready.sources.versioned import VersionedTable, last_write_wins

# History sources, in the order a library adopts them: legacy CSV files, history included in an
# extract, records streamed from other runs, replayed days, and the daily run.
ORIGINS = ("import", "extract", "stream", "replay", "run")

_SCHEMA = f"{SCHEMAS['count_history']}, origin string, reported_seq bigint"
_EXTRACT_BATCH = 0


class HistoryLog:
    """A log of ``count_history`` records, each tagged with the ``origin`` that first delivered it.

    ``run_seq`` follows append order, except that imported records sort before all others. Streamed
    records also keep their lowest reported sequence number in ``reported_seq``.

    Records are partitioned by profile. Custom reports create many profiles, so the jobs, which
    read all of them, use the table's packed copy.
    """

    def __init__(self, folder: Folder):
        merge_fn = last_write_wins("run_seq")
        self.table = VersionedTable(folder, _SCHEMA, merge_fn, ["profile"], packed=True)

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return self.table.version()

    def has_adopted(self) -> bool:
        """Return whether an extract's history has been ingested, even if it was empty."""
        return self.table.has_batch(_EXTRACT_BATCH)

    def entries(self) -> DataFrame:
        """Return all records, including ``origin`` and ``reported_seq``."""
        return self.table.read().fillna({"origin": "extract"})

    def read(self, version: int | None = None) -> DataFrame:
        """Read records with the ``count_history`` schema as of ``version`` (default: latest)."""
        return self.table.read(version).select(get_column_names("count_history"))

    def add(self, records: DataFrame, origin: str) -> None:
        """Upsert records by ``run_seq``, which must already be assigned."""
        if "reported_seq" not in records.columns:
            records = records.withColumn("reported_seq", F.lit(None).cast("bigint"))
        batch_id = _EXTRACT_BATCH if origin == "extract" else None
        self.table.merge_in(records.withColumn("origin", F.lit(origin)), batch_id)
