"""Shared components for checkpointed streaming jobs that write to a versioned table."""

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfready.cluster import new_shared_path, parallelism, session_defaults
from shelfready.operators.skew import possibly_among
from shelfready.rules import Rules
from shelfready.sources.files import Folder
from shelfready.sources.tables import Tables
from shelfready.sources.versioned import VersionedTable

# Batches can be small and parsing is expensive, so use smaller file splits than the default.
_STREAM_SETTINGS = {"spark.sql.files.openCostInBytes": "512k"}


class CatalogLookups:
    """Static catalog lookup tables for a stream's micro-batches, derived only from ``tables``.

    They are cached under the stream's ``folder`` and reused across restarts while the files of the
    ``sources`` and the rules are unchanged. A stream started every few minutes therefore reads the
    catalog once per extract. Tables supplied as DataFrames are reread on every start.
    """

    def __init__(self, folder: Folder, extract: Tables, *sources: str):
        # Fingerprint before opening the files, so a change in between is detected on the next run.
        fingerprint = extract.fingerprint(*sources)
        spark = extract.spark
        self.tables = extract.only(*sources)
        cache_key = sha256(f"{fingerprint} {Rules.of(spark)}".encode()).hexdigest()[:32]
        cache_dir = folder / f"catalog/{cache_key}"
        self._folder = (
            cache_dir if fingerprint else Folder(spark, new_shared_path(spark))
        )

    def stored(self, name: str, df: DataFrame, *key_cols: str) -> VersionedTable:
        """Return ``df`` as a table clustered by ``key_cols``, computing it only on a cache miss."""
        schema = df.schema.toNullable().toDDL()
        table = VersionedTable(self._folder / name, schema, cluster_by=key_cols)
        if not table.version():
            table.replace(df)
        return table


def prefilter_by_keys(table: VersionedTable, keys_df: DataFrame) -> DataFrame:
    """Read a superset of a clustered table's rows matching ``keys_df``; an exact join must follow.

    The number of files scanned and the size of the bitmap filter scale with the batch.
    """
    return table.look_up(
        keys_df, only=lambda df: possibly_among(df, keys_df, table.cluster_by)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the ``foreachBatch`` handler that merges it into a table.

    Spark replays the last batch after an interruption, so ``store`` must be idempotent.
    """

    folder: Folder
    rows: DataFrame
    store: Callable[[DataFrame, int], None]
    table: VersionedTable

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start processing the available files or, with ``every="5 minutes"``, keep running."""
        spark = self.folder.spark
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.rows.writeStream.option(
                "checkpointLocation", (self.folder / "checkpoint").path
            )
            .trigger(**trigger)
            .foreachBatch(self.store)
        )
        shuffle_conf = {"spark.sql.shuffle.partitions": parallelism(spark)}
        with session_defaults(spark, {**_STREAM_SETTINGS, **shuffle_conf}):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available files and return the updated table."""
        self.start().awaitTermination()
        return self.table.read()
