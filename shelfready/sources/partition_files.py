"""Write ``<key>=<value>`` partition folders, like ``partitionBy``, for high-cardinality keys.

On a local or mounted file system, Hadoop without its native library spawns a process for every file
and folder it creates, which costs far more than writing a small file's rows. In that case, tasks
write their files directly. All other file systems use Spark's writer.

Rows must be sorted by the partition key within each task, and the target must not contain partition
folders yet. A partition that spans several tasks gets multiple files, ordered by file name.
"""

import re
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.sources.csv_dialect import WRITE_OPTIONS
from shelfready.sources.files import Folder

# Characters Spark percent-encodes in partition folder names, and its placeholder for empty values.
_ESCAPED_CHARACTERS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

_Batches = Iterator[pa.RecordBatch]
_BatchWriter = Callable[[BinaryIO, _Batches], None]


def make_partition_dir_formatter(key: str) -> Callable[[str], str]:
    """Return a serializable function that maps a value to its ``partitionBy(key)`` folder name."""

    def format_dir_name(value: str) -> str:
        escaped = _ESCAPED_CHARACTERS.sub(lambda match: f"%{ord(match[0]):02X}", value)
        return f"{key}={escaped or _DEFAULT_PARTITION_NAME}"

    return format_dir_name


def write_csv_partitions(
    df: DataFrame, root: Folder, key: str, header: bool = False
) -> None:
    """Write ``df`` as CSV partitioned by the string column ``key``, preserving row order."""
    if root.mounted_path() is None:
        writer = df.write.partitionBy(key).options(**WRITE_OPTIONS)
        writer.csv(root.path, mode="append", header=header)
        return
    columns = df.drop(key).columns
    header_line = f"{','.join(columns)}\n" if header else ""

    def write_batches(file: BinaryIO, batches: _Batches) -> None:
        file.write(header_line.encode())
        for batch in batches:
            file.write(b"\n".join(batch[0].to_pylist()) + b"\n")

    csv_line = F.to_csv(F.struct(*columns), WRITE_OPTIONS).cast("binary")
    _write_partition_files(
        df.select(key, csv_line.alias("csv_line")), root, key, "csv", write_batches
    )


def write_parquet_partitions(df: DataFrame, root: Folder, key: str) -> None:
    """Write ``df`` as Parquet partitioned by the string column ``key``."""
    if root.mounted_path() is None:
        df.write.partitionBy(key).parquet(root.path, mode="append")
        return

    def write_batches(file: BinaryIO, batches: _Batches) -> None:
        first_batch = next(batches)
        with pq.ParquetWriter(file, first_batch.schema, store_schema=False) as writer:
            writer.write_batch(first_batch)
            for batch in batches:
                writer.write_batch(batch)

    _write_partition_files(df, root, key, "parquet", write_batches)


def _write_partition_files(
    df: DataFrame, root: Folder, key: str, extension: str, write_batches: _BatchWriter
) -> None:
    """Write each file to a temporary path, then rename it. Task retries use the same final name."""
    root_path = root.mounted_path()
    format_dir_name = make_partition_dir_formatter(key)

    def split_by_key(batches: _Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            key_runs = pc.run_end_encode(batch[key].fill_null(""))
            data = batch.drop_columns(key)
            run_ends = key_runs.run_ends.to_pylist()
            for value, start, end in zip(
                key_runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield value, data[start:end]

    def write_task_files(batches: _Batches) -> _Batches:
        task_context = TaskContext.get()
        for value, slices in groupby(split_by_key(batches), itemgetter(0)):
            folder = Path(root_path, format_dir_name(value))
            folder.mkdir(exist_ok=True)
            temp_path = folder / f".attempt-{task_context.taskAttemptId()}"
            with temp_path.open("wb") as file:
                write_batches(file, map(itemgetter(1), slices))
            temp_path.replace(
                folder / f"part-{task_context.partitionId():05d}.{extension}"
            )
        yield from ()

    # Only the driver creates the root, so tasks that do not share its file system fail.
    Path(root_path).mkdir(parents=True, exist_ok=True)
    df.mapInArrow(write_task_files, "nothing int").collect()
    Path(root_path, "_SUCCESS").touch()
