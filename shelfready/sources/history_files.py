"""CSV I/O for count history: export sparkline series and import legacy history files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfready.cluster import range_partition_for_write, batched_file_listing
from shelfready.functions.dates import parse_stamp
from shelfready.sources.csv_dialect import READ_OPTIONS
from shelfready.sources.csv_records import has_unclosed_quote, assemble_records
from shelfready.sources.files import Folder, get_scan_position
from shelfready.sources.partition_files import write_csv_partitions

_LEGACY_SCHEMA = (
    "run_stamp string, count_text string, profile string, misshapen_line string"
)
_LEGACY_READ_OPTIONS = {
    **READ_OPTIONS,
    "multiLine": False,
    "columnNameOfCorruptRecord": "misshapen_line",
}
_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


def write_series(sparklines: DataFrame, path: str, order_by: str = "run_seq") -> None:
    """Overwrite the series as CSV with headers, partitioned by profile, sorted by ``order_by``."""
    empty_writer = (
        sparklines.limit(0)
        .write.partitionBy("profile")
        .options(**_NO_SUCCESS_MARKER_OPTIONS)
    )
    empty_writer.option("partitionOverwriteMode", "static").csv(path, mode="overwrite")
    series = range_partition_for_write(sparklines, "profile", order_by)
    write_csv_partitions(
        series, Folder(series.sparkSession, path), "profile", header=True
    )


def read_legacy_history(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless CSV rows of run stamp, count and profile, returning raw and parsed values.

    ``is_readable`` flags rows with exactly three fields, a valid date and an integer count, and
    ``place`` is a sort key for the original file order. Large files are split across tasks even if
    they contain quoted line breaks. An unclosed quote invalidates only its own line.
    """
    file_path = F.col("_metadata.file_path")
    raw_lines = _read_files_recursively(spark, path, "text")
    # Safe to collect: one row per file, no more than Spark itself lists to plan a scan.
    multiline_files = (
        raw_lines.where(has_unclosed_quote(F.col("value")))
        .select(file_path)
        .distinct()
        .collect()
    )
    is_multiline = file_path.isin([name for (name,) in multiline_files])
    csv_df = _read_files_recursively(
        spark, path, "csv", schema=_LEGACY_SCHEMA, **_LEGACY_READ_OPTIONS
    )
    records = csv_df.where(~is_multiline).withColumn("place", get_scan_position())
    if multiline_files:
        scan = _read_files_recursively(spark, path, "text", lineSep="\n").where(
            is_multiline
        )
        records = records.union(_parse_fields(assemble_records(scan)))
    integer_text = F.regexp_substr("count_text", F.lit(r"\A[+-]?[0-9]+\z"))
    is_readable = (
        "run_date IS NOT NULL AND n_items IS NOT NULL AND misshapen_line IS NULL"
    )
    return (
        records.fillna({"profile": ""})
        .withColumns(
            {
                "run_date": parse_stamp("run_stamp"),
                "n_items": integer_text.try_cast("bigint"),
            }
        )
        .withColumn("is_readable", F.expr(is_readable))
    )


def _read_files_recursively(
    spark: SparkSession, path: str, file_format: str, **options: object
) -> DataFrame:
    with batched_file_listing(spark):
        return spark.read.load(path, file_format, recursiveFileLookup=True, **options)


def _parse_fields(records: DataFrame) -> DataFrame:
    text = F.col("text")
    fields = F.inline(F.array(F.from_csv(text, _LEGACY_SCHEMA, _LEGACY_READ_OPTIONS)))
    corrupt_record = F.when(has_unclosed_quote(text), text).otherwise(
        F.col("misshapen_line")
    )
    return (
        records.select(fields, "*")
        .withColumn("misshapen_line", corrupt_record)
        .drop("text")
    )
