"""Select rows of a wide table using its narrow columns, then process only those rows.

A row's *address* is its file path and its index in that file. The selected addresses are encoded as
a bitmap, one bit per row, that filters the scan. Wide columns are never shuffled and unselected rows
are not processed. If the bitmap is too large to broadcast, the table is read in multiple passes,
each over a range of its files.
"""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import materialize, new_shared_path
from shelfready.operators.skew import with_global_row_index

ROW_ADDRESS_COLUMNS = ["file", "row_no"]

# Spark bitmaps are 4 KB each, so a pass broadcasts at most 64 MB and covers up to 5 * 10**8 rows.
_ROWS_PER_BITMAP = 1 << 15
_BITMAPS_PER_PASS = 1 << 14


def with_row_addresses(df: DataFrame) -> DataFrame:
    """Add ``file`` and ``row_no``, staging the input first if it is not a filtered Parquet scan."""
    try:
        metadata = df.metadataColumn("_metadata")
        return df.withColumns(
            {"file": metadata.file_path, "row_no": metadata.row_index}
        )
    except AnalysisException:
        staging_path = new_shared_path(df.sparkSession)
        df.write.parquet(staging_path)
        return with_row_addresses(
            df.sparkSession.read.schema(df.schema).parquet(staging_path)
        )


def transform_selected_rows(
    df: DataFrame, addresses: DataFrame, transform_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply the row-wise ``transform_fn`` to the rows of ``df`` whose address is in ``addresses``."""
    bits = F.bitmap_construct_agg(F.col("row_no") % _ROWS_PER_BITMAP).alias("bits")
    bitmaps = materialize(
        _with_bitmap_bucket(addresses).groupBy("file", "stretch").agg(bits)
    )
    if bitmaps.count() <= _BITMAPS_PER_PASS:
        return transform_fn(_filter_by_bitmaps(df, bitmaps))

    indexed_bitmaps = with_global_row_index(bitmaps, ["file", "stretch"], "position")
    bitmaps = indexed_bitmaps.withColumn(
        "pass_no", F.expr(f"position div {_BITMAPS_PER_PASS}")
    )
    staging_path = new_shared_path(df.sparkSession)
    for pass_no, *file_range in (
        bitmaps.groupBy("pass_no").agg(F.min("file"), F.max("file")).collect()
    ):
        pass_bitmaps = bitmaps.where(F.col("pass_no") == pass_no)
        result = transform_fn(
            _filter_by_bitmaps(
                df.where(F.col("file").between(*file_range)), pass_bitmaps
            )
        )
        result.write.parquet(staging_path, mode="append")
    return df.sparkSession.read.parquet(staging_path)


def _with_bitmap_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("stretch", F.expr(f"row_no div {_ROWS_PER_BITMAP}"))


def _filter_by_bitmaps(df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    join_keys = ["file", "stretch"]
    byte_expr = f"substr(bits, row_no % {_ROWS_PER_BITMAP} div 8 + 1, 1)"
    return (
        _with_bitmap_bucket(df)
        .join(F.broadcast(bitmaps.select(*join_keys, "bits")), join_keys)
        .where(f"getbit(int(conv(hex({byte_expr}), 16, 10)), row_no % 8) = 1")
        .select(*df.drop(*ROW_ADDRESS_COLUMNS).columns)
    )
