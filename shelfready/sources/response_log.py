"""The compacted response log: a small live table and an archive of all other responses."""

from pyspark.sql import DataFrame

from shelfready.sources.files import Folder
from shelfready.sources.tables import SCHEMAS, Tables, create_small_table
from shelfready.sources.versioned import VersionedTable

_TABLE = "lookup_responses"
_FILES_SCHEMA = "path string, length bigint, modified bigint"


class ResponseLog:
    """Stores live and archived responses, their outcomes, and a manifest of compacted files."""

    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self.live = VersionedTable(folder / "live", SCHEMAS[_TABLE])
        self.archive = VersionedTable(folder / "archive", SCHEMAS[_TABLE])
        self.outcomes = VersionedTable(
            folder / "outcomes", "response_id bigint, outcome string, oclcnum string"
        )
        self.compacted_files = VersionedTable(folder / "files", _FILES_SCHEMA)

    def new_files(self, tables: Tables) -> DataFrame:
        """Return a snapshot of the extract's log files added or modified since compaction."""
        path = tables.path(_TABLE)
        if not Folder(self._spark, path).exists():
            return create_small_table(self._spark, _FILES_SCHEMA)
        listing = self._spark.read.load(path, "binaryFile")
        files = listing.selectExpr("path", "length", "unix_millis(modificationTime)")
        # Safe to collect: one row per file, no more than Spark itself lists to plan a scan.
        uncompacted_files = files.subtract(self.compacted_files.read()).collect()
        return create_small_table(self._spark, _FILES_SCHEMA, uncompacted_files)

    def read(self, tables: Tables, with_archive: bool = False) -> DataFrame:
        """Read live and uncompacted responses, or the full log if it has never been compacted."""
        if not self.live.version() or tables.is_given(_TABLE):
            return tables.lookup_responses
        archive_paths = self.archive.paths() if with_archive else []
        return self.live_and(self.new_files(tables), *archive_paths)

    def live_and(self, files: DataFrame, *extra_paths: str) -> DataFrame:
        """Read the live responses plus those in ``files`` and ``extra_paths`` in a single scan."""
        paths = [
            *self.live.paths(),
            *(file.path for file in files.collect()),
            *extra_paths,
        ]
        if not paths:
            return self.live.read()
        return self._spark.read.schema(SCHEMAS[_TABLE]).parquet(*paths)
