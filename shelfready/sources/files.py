"""Lightweight helpers for any Hadoop-compatible file system: local, HDFS or an object store."""

from contextlib import closing
from functools import cached_property

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def get_scan_position() -> Column:
    """Return a sort key that orders scanned rows by ``file``, then by position across its splits.

    Select it directly from the scan. It relies on tasks reading each split sequentially.
    """
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        "_metadata.file_size",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row_id"),
    )


class Folder:
    """A handle to a folder that may not exist yet. It never deletes or moves files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolved
        return fs.exists(path)

    def uri(self) -> str:
        """Return the fully qualified URI, for readers unaware of Spark's default file system."""
        fs, path = self._resolved
        return fs.makeQualified(path).toUri().toString()

    def mounted_path(self) -> str | None:
        """Return the OS path, or None if the folder is not on a local or mounted file system."""
        fs, path = self._resolved
        uri = fs.makeQualified(path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries; empty if the folder does not exist."""
        fs, path = self._resolved
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        fs, path = self._resolved
        return fs.getContentSummary(path).getLength()

    def first_line(self, name: str) -> str:
        """Read the first line of a text file in this folder."""
        fs, path = (self / name)._resolved
        java_io = self.spark._jvm.java.io
        stream = java_io.InputStreamReader(fs.open(path), "UTF-8")
        with closing(java_io.BufferedReader(stream)) as reader:
            return reader.readLine() or ""

    def mark(self, name: str) -> None:
        """Create an empty marker file. Only its name matters, so it is never partially written."""
        fs, path = (self / name)._resolved
        fs.create(path, False).close()

    @cached_property
    def _resolved(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
