"""Storage layout for job outputs and state persisted between runs."""

from pyspark.sql import DataFrame, SparkSession

from shelfready.cluster import new_shared_path
from shelfready.functions.marc import RECORD_TYPE
from shelfready.sources.backlog_files import BacklogFiles
from shelfready.sources.files import Folder
from shelfready.sources.history_log import HistoryLog
from shelfready.sources.picklist_files import PicklistFiles
from shelfready.sources.response_log import ResponseLog
from shelfready.sources.stage import CandidateStage
from shelfready.sources.tables import SCHEMAS, Tables
from shelfready.sources.versioned import (
    VersionedFolder,
    VersionedTable,
    last_write_wins,
    read_published,
)


class Workspace:
    """Job outputs under ``root``, which defaults to a new path in the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.root = Folder(spark, root or new_shared_path(spark))
        self.stage = CandidateStage(self.root / "candidates")
        self.picklists = PicklistFiles(self.root / "picklists")
        self.backlog = BacklogFiles(self.root / "backlog")
        self.cache = VersionedTable(
            self.root / "cache",
            SCHEMAS["lookup_cache"],
            last_write_wins("item_id", "member_rule"),
        )
        self.history = HistoryLog(self.root / "history")
        self.responses = ResponseLog(self.root / "responses")
        self.extracts = VersionedFolder(self.root / "extracts")
        self.load_files = VersionedFolder(self.root / "load_files")
        self.loaded_records = VersionedTable(
            self.root / "loaded_records",
            f"bib_id bigint, marc {RECORD_TYPE}, file_digest string",
        )
        self.damaged_records = VersionedTable(
            self.root / "quarantine/damaged_records",
            "file string, content binary, file_digest string",
        )

    def adopt_cache(self, tables: Tables) -> None:
        """Seed the cache from the extract, unless one is already stored."""
        if not self.cache.version():
            self.cache.replace(tables.lookup_cache)

    def read_cache(self, tables: Tables, version: int | None = None) -> DataFrame:
        """Read the stored cache, falling back to the extract's cache if there is none."""
        version = self.cache.version() if version is None else version
        return self.cache.read(version) if version else tables.lookup_cache

    def with_live_log(self, tables: Tables) -> Tables:
        """Return the tables without archived responses, for jobs that need the latest per key."""
        return tables.replace(lookup_responses=self.responses.read(tables))

    def stream_folder(self, name: str) -> Folder:
        """Return the folder for a stream's checkpoint and tables."""
        return self.root / "streams" / name

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of table ``name`` and read it back."""
        table = VersionedTable(self.root / name, df.schema.toNullable().toDDL())
        table.replace(df)
        return table.read()

    def published(self, name: str) -> DataFrame:
        """The rows last published under ``name``, such as ``worklist`` or ``quarantine/links``."""
        return read_published(self.root / name)

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` under ``quarantine/<name>`` for manual review."""
        return self.publish(f"quarantine/{name}", df)
