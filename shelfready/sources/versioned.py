"""Versioned Parquet tables with atomic commits.

Each write goes to a new ``version=<n>`` folder and is visible once its marker is in ``_commits``.
A failed write therefore leaves the table unchanged, and a job can read the table it writes to.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import range_partition_for_write
from shelfready.sources.files import Folder
from shelfready.sources.partition_files import write_parquet_partitions
from shelfready.sources.tables import field_names, create_small_table

# Merges rows from consecutive versions, identified by the "version" and "is_oldest" columns, into
# a single version. Must be associative, so that partial compaction does not change the result.
Merge = Callable[[DataFrame], DataFrame]

_MAX_LIVE_VERSIONS = 16

# Number of hash buckets for a clustered table's keys, which bounds the size of its index.
_KEY_BUCKETS = 1 << 16
# Below this threshold, scanning the files is faster than reading an index.
_MIN_INDEXED_FILES = 9

# Location of a version's compacted copy. The underscore hides it from partition discovery.
_COMPACTED_ROWS_PATH = "_packed/rows"


def keep_all(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged; the merge function for append-only tables."""
    return rows


def last_write_wins(*key_cols: str) -> Merge:
    """Return an upsert merge function that keeps the latest row for each key.

    The oldest version is usually by far the largest, so it is anti-joined rather than aggregated.
    """

    def merge(rows: DataFrame) -> DataFrame:
        keyed_df = rows.withColumn("whole_key", F.struct(*key_cols))
        base_df = keyed_df.where("is_oldest")
        updates_df = keyed_df.where("NOT is_oldest")
        unchanged_df = base_df.join(
            updates_df.select("whole_key"), "whole_key", "left_anti"
        )
        latest_df = updates_df.groupBy(*key_cols).agg(
            F.max_by(F.struct(*rows.columns), "version").alias("row")
        )
        return unchanged_df.select(*rows.columns).union(latest_df.select("row.*"))

    return merge


def read_published(folder: Folder) -> DataFrame:
    """Read the latest snapshot of an overwrite-only table, inferring its schema."""
    commits = _commits(folder)
    if not commits:
        raise FileNotFoundError(f"no complete version under {folder.path}")
    if commits[-1].covers_from:
        raise ValueError(
            f"{folder.path} has changes to merge; read it through its own table"
        )
    return folder.spark.read.parquet((folder / f"version={commits[-1].number}").path)


class _Commit(NamedTuple):
    """A committed version, which supersedes all earlier versions from ``covers_from`` onward.

    Its marker is ``<number>.whole``, ``<number>.changes`` or ``<number>.from-<covers_from>``. The
    streaming batch ID, if any, is appended after another period.
    """

    number: int
    covers_from: int
    batch: int | None = None

    @classmethod
    def parse(cls, marker: str) -> "_Commit":
        version, kind, *batch = marker.split(".")
        covers_from = {"whole": 0, "changes": version}.get(
            kind, kind.removeprefix("from-")
        )
        return cls(*map(int, (version, covers_from, *batch)))

    def marker(self) -> str:
        standard_kinds = {0: "whole", self.number: "changes"}
        kind = standard_kinds.get(self.covers_from, f"from-{self.covers_from}")
        return f"{self.number}.{kind}" + (
            "" if self.batch is None else f".{self.batch}"
        )


def _commits(folder: Folder) -> list[_Commit]:
    return sorted(map(_Commit.parse, (folder / "_commits").names()))


def _started(folder: Folder) -> list[int]:
    return sorted(int(name.removeprefix("version=")) for name in folder.names())


class VersionedFolder:
    """A folder of arbitrary files that is replaced atomically. Supports one writer at a time."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def current(self, batch: int | None = None) -> Folder | None:
        """Return the latest committed version (for ``batch``, if given), or None."""
        commits = [
            commit for commit in _commits(self.folder) if batch in (None, commit.batch)
        ]
        return self.folder / f"version={commits[-1].number}" if commits else None

    def numbered(self, version: int) -> Folder:
        """Return the folder for ``version``, raising if it was never committed."""
        if version not in (commit.number for commit in _commits(self.folder)):
            raise FileNotFoundError(
                f"no complete version {version} under {self.folder.path}"
            )
        return self.folder / f"version={version}"

    @contextmanager
    def next_version(self, batch: int | None = None) -> Iterator[Folder]:
        """Yield a new version folder to write to, and commit it if the block succeeds."""
        version = max(_started(self.folder), default=0) + 1
        yield self.folder / f"version={version}"
        (self.folder / "_commits").mark(_Commit(version, 0, batch).marker())


class VersionedTable:
    """A versioned Parquet table. Supports one writer at a time.

    With ``cluster_by``, rows with the same key are colocated, and each large version has an index
    mapping keys to files, so a small lookup opens only a few files.

    With ``partition_by``, each version has a folder per value. For a single high-cardinality string
    column, ``packed`` also writes a compacted copy of the rows in the same commit. A full scan then
    reads a few large files instead of listing and opening every partition.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        merge: Merge = keep_all,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        packed: bool = False,
    ):
        self.folder = folder
        self.columns = list(field_names(schema))
        self.cluster_by = list(cluster_by)
        self._schema = schema
        self._merge = merge
        self._partition_by = list(partition_by)
        self._is_packed = packed

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max(self._live(), default=0)

    def has_batch(self, batch: int) -> bool:
        """Return whether a batch is committed, so non-idempotent merges can skip replays."""
        return any(commit.batch == batch for commit in _commits(self.folder))

    def read(self, version: int | None = None, only: Merge = keep_all) -> DataFrame:
        """Read the current snapshot, or the snapshot as of ``version``.

        ``only`` may filter out entire keys before the versions are merged.
        """
        return self._read(self._live(version), only)

    def look_up(self, keys: DataFrame, only: Merge = keep_all) -> DataFrame:
        """Read the rows matching ``keys`` on ``cluster_by``, using the index to skip files.

        ``only`` may filter out other keys in the scanned files before the versions are merged.
        Results for any other keys that remain may be incomplete.
        """
        live_versions = self._live()
        index_dir = self.folder / "_index"
        indexed_versions = [
            v for v in live_versions if (index_dir / f"version={v}").exists()
        ]
        paths = [self._path(v) for v in live_versions if v not in indexed_versions]
        if indexed_versions:
            reader = self.folder.spark.read.schema(
                "bucket int, file string, version int"
            )
            index_paths = [(index_dir / f"version={v}").path for v in indexed_versions]
            index_df = reader.option("basePath", index_dir.path).parquet(*index_paths)
            matched_df = index_df.join(keys.select(self._bucket()).distinct(), "bucket")
            # Safe to collect: one row per file, no more than Spark itself lists to plan a scan.
            files = matched_df.select("version", "file").distinct().collect()
            paths += [f"{self._path(version)}/{file}" for version, file in files]
        return self._read(live_versions if paths else [], only, paths)

    def paths(self) -> list[str]:
        """Return the data folders of an overwrite-only or append-only table."""
        return [self._path(version) for version in self._live()]

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, covers_from=0)

    def add(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Like :meth:`merge_in`, but return the written rows, read back from storage."""
        return self._read([self.merge_in(rows, batch)])

    def merge_in(self, rows: DataFrame, batch: int | None = None) -> int:
        """Write ``rows`` (at most one per key) as a merge-on-read delta and return its version."""
        version = self._write(rows, None if self.version() else 0, batch)
        if len(live_versions := self._live()) > _MAX_LIVE_VERSIONS:
            self._fold(live_versions, self._worth_folding(live_versions))
        return version

    def compact(self) -> None:
        """Rewrite the whole table as one version, so that readers have nothing to merge."""
        if len(live_versions := self._live()) > 1:
            self._fold(live_versions, 0)

    def superseded(self) -> list[str]:
        """Return obsolete version folders for a retention job to remove."""
        live_versions = self._live()
        latest = self.version()
        return [
            self._path(v)
            for v in _started(self.folder)
            if v < latest and v not in live_versions
        ]

    def _worth_folding(self, live_versions: list[int]) -> int:
        """Return the index of the oldest version no larger than all later versions combined.

        Compacting from there rewrites a row only when its version doubles in size, and leaves large
        versions untouched. Falls back to the second-to-last version.
        """
        sizes = [
            Folder(self.folder.spark, self._path(version)).size()
            for version in live_versions
        ]
        candidates = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        return next(candidates, len(live_versions) - 2)

    def _fold(self, live_versions: list[int], start: int) -> None:
        self._write(
            self._read(live_versions[start:]), live_versions[start] if start else 0
        )

    def _read(
        self, versions: list[int], only: Merge = keep_all, paths: Sequence[str] = ()
    ) -> DataFrame:
        if not versions:
            return create_small_table(self.folder.spark, self._schema)
        path_groups = [paths] if paths else self._paths_by_layout(versions)
        df = reduce(DataFrame.unionByName, map(self._scan, path_groups))
        # Spark stores the partition value '' as null.
        df = only(df.fillna("", self._partition_by) if self._partition_by else df)
        if len(versions) > 1:
            df = self._merge(
                df.withColumn("is_oldest", F.col("version") == versions[0])
            )
        return df.select(*self.columns)

    def _paths_by_layout(self, versions: list[int]) -> list[list[str]]:
        """Group paths by layout: compacted copies, then versions written without one."""
        packed_versions = [
            v for v in versions if self._is_packed and self._packed_copy(v).exists()
        ]
        packed_paths = [self._packed_copy(v).path for v in packed_versions]
        unpacked_paths = [self._path(v) for v in versions if v not in packed_versions]
        return [paths for paths in (packed_paths, unpacked_paths) if paths]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(f"{self._schema}, version int")
        return reader.option("basePath", self.folder.path).parquet(*paths)

    def _write(
        self, rows: DataFrame, covers_from: int | None, batch: int | None = None
    ) -> int:
        version = max(_started(self.folder), default=0) + 1
        rows = rows.select(*self.columns)
        if self.cluster_by:
            self._write_clustered(rows, version)
        elif self._is_packed:
            self._write_packed(rows, version)
        else:
            self._in_order(rows).write.partitionBy(self._partition_by).parquet(
                self._path(version)
            )
        commit = _Commit(
            version, version if covers_from is None else covers_from, batch
        )
        (self.folder / "_commits").mark(commit.marker())
        return version

    def _in_order(self, rows: DataFrame) -> DataFrame:
        if not self._partition_by:
            return rows
        return range_partition_for_write(
            rows, *dict.fromkeys([*self._partition_by, *self.columns])
        )

    def _write_packed(self, rows: DataFrame, version: int) -> None:
        (partition_col,), packed_path = (
            self._partition_by,
            self._packed_copy(version).path,
        )
        rows.write.parquet(packed_path)
        # Write the partitions from the compacted copy to keep both layouts consistent.
        sorted_df = self._in_order(self._scan([packed_path]).select(*self.columns))
        write_parquet_partitions(
            sorted_df, self.folder / f"version={version}", partition_col
        )

    def _write_clustered(self, rows: DataFrame, version: int) -> None:
        # Unlike a repartition, a rebalance sizes files by data volume and splits skewed buckets.
        bucketed_df = rows.select("*", self._bucket()).hint("rebalance", "bucket")
        version_dir = Folder(self.folder.spark, self._path(version))
        bucketed_df.sortWithinPartitions("bucket").drop("bucket").write.parquet(
            version_dir.path
        )
        if len(version_dir.names()) >= _MIN_INDEXED_FILES:
            written_df = version_dir.spark.read.schema(self._schema).parquet(
                version_dir.path
            )
            index_df = written_df.select(
                self._bucket(), F.col("_metadata.file_name").alias("file")
            )
            index_df.distinct().write.parquet(
                (self.folder / f"_index/version={version}").path
            )

    def _bucket(self) -> Column:
        return (
            F.pmod(F.xxhash64(*self.cluster_by), _KEY_BUCKETS)
            .cast("int")
            .alias("bucket")
        )

    def _live(self, version: int | None = None) -> list[int]:
        """Return the versions that have not been superseded, oldest first."""
        live_versions = []
        for commit in _commits(self.folder):
            if version is None or commit.number <= version:
                live_versions = [
                    *(v for v in live_versions if v < commit.covers_from),
                    commit.number,
                ]
        return live_versions

    def _packed_copy(self, version: int) -> Folder:
        return self.folder / f"version={version}/{_COMPACTED_ROWS_PATH}"

    def _path(self, version: int) -> str:
        return (self.folder / f"version={version}").path
