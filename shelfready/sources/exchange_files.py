"""Read and write MARC exchange files, which consist of concatenated ISO 2709 records.

Spark treats them as text files with the record terminator as the line separator, so reads and
writes run in parallel, and even a single large file is split across tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfready.cluster import materialize, new_shared_path
from shelfready.functions.iso2709 import RECORD_TERMINATOR
from shelfready.sources.files import get_scan_position


def write_records(
    records: DataFrame, path: str, records_per_file: int = 100_000
) -> None:
    """Write each non-null ``record`` into the new folder ``path``."""
    lines = records.where("record IS NOT NULL").select(
        F.rtrim("record", F.lit(RECORD_TERMINATOR))
    )
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        path, lineSep=RECORD_TERMINATOR
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each record as binary ``content``, with its source ``file`` and ``file_digest``.

    Records are split on terminators only, so an incorrect record length does not affect other
    records. Any data after a file's last terminator is also returned as a row. The digest depends
    only on the file's records, not on its name or input splits.
    """
    lines = spark.read.schema("value string").text(path, lineSep=RECORD_TERMINATOR)
    content = (
        F.concat("value", F.lit(RECORD_TERMINATOR)).cast("binary").alias("content")
    )
    records = lines.select(get_scan_position().alias("place"), content)
    records = materialize(records.withColumn("file", F.col("place.file")))

    # The reader strips terminators, so use the file size to detect an unterminated last record.
    n_bytes = F.sum(F.length("content"))
    checksum = F.sum(F.xxhash64("content").cast("decimal(38, 0)"))
    file_stats = records.groupBy("file").agg(
        F.concat_ws(":", n_bytes, checksum).alias("file_digest"),
        F.when(n_bytes == F.max("place.file_size") + 1, F.max("place")).alias(
            "cut_off"
        ),
    )
    # Round-trip through Parquet so Spark has a size estimate and can choose a broadcast join.
    stats_path = new_shared_path(spark)
    file_stats.write.parquet(stats_path)
    return records.join(
        spark.read.schema(file_stats.schema).parquet(stats_path), "file"
    ).selectExpr(
        "file",
        "file_digest",
        "substr(content, 1, length(content) - int(place <=> cut_off)) AS content",
    )
