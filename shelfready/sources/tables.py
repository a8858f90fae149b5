"""The input tables and their declared schemas."""

from collections.abc import Iterable, Sequence
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfready.cluster import run_concurrently
from shelfready.functions.marc import RECORD_TYPE
from shelfready.sources.files import Folder

SCHEMAS = {
    "bib_text": (
        "bib_id bigint, language_code string, isbn string, title_brief binary,"
        f" bib_format string, suppress_in_opac string, marc {RECORD_TYPE}"
    ),
    "bib_mfhd": "bib_id bigint, mfhd_id bigint",
    "mfhd_master": "mfhd_id bigint, location_id bigint, normalized_call_no string",
    "mfhd_item": "item_id bigint, mfhd_id bigint, create_date timestamp_ntz",
    "item_status": "item_id bigint, item_status int, item_status_date timestamp_ntz",
    "item_barcode": "item_id bigint, barcode string, barcode_status int",
    "order_line": "line_item_id bigint, bib_id bigint, po_id bigint, vendor_code string",
    "shelf_location": "location_id bigint, location_code string, location_name string",
    "report_profiles": (
        "profile string, languages array<string>, exclude_languages boolean,"
        " location_codes array<string>, isbn_mode string, format_prefix string,"
        " with_vendor boolean, member_rule string, keep_rule string"
    ),
    "lookup_responses": (
        "response_id bigint, id_kind string, identifier string, http_status int,"
        " error_msg string, body string, fetched_at timestamp_ntz"
    ),
    "lookup_cache": (
        "item_id bigint, member_rule string, checked_on date, lang string, cat_lang string,"
        " guess string, isbn string, elvi string, lit string, oclcnum string, callno string,"
        " pcc string, lc_copy string"
    ),
    "count_history": "run_seq bigint, profile string, run_stamp string, n_items bigint",
}

CATALOG_TABLES = (
    "bib_text",
    "bib_mfhd",
    "mfhd_master",
    "mfhd_item",
    "item_status",
    "item_barcode",
    "order_line",
    "shelf_location",
)

# State persisted by previous runs. Before the first run these tables are absent and read as empty.
STATE_TABLES = ("lookup_cache", "count_history")

_UNLIMITED_FILE_AGE = "36500d"


def get_column_names(table: str) -> list[str]:
    """Return a table's declared column names, in order."""
    return list(field_names(SCHEMAS[table]))


@cache
def field_names(schema: str) -> tuple[str, ...]:
    """Return the field names of a DDL schema, in order."""
    return tuple(StructType.fromDDL(schema).fieldNames())


def create_small_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings, via Arrow so the optimizer knows its size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def read_with_schema(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet files with an explicit schema, raising ValueError if a column is missing."""
    actual_columns = spark.read.parquet(path).columns
    if missing := [name for name in field_names(schema) if name not in actual_columns]:
        raise ValueError(f"missing columns in {path}: {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Exposes the tables of an extract, a folder of ``<table>.parquet`` datasets, as attributes.

    Tables are loaded lazily. DataFrames passed as keyword arguments override the stored tables, so
    the operators can also run on metastore tables or in-memory data.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        self.spark = spark
        self._folder = folder
        self._given = overrides

    def __getattr__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise AttributeError(f"there is no table named {table!r}")
        df = self._given[table] if table in self._given else self._read(table)
        setattr(self, table, df)
        return df

    def replace(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden."""
        return Tables(self.spark, self._folder, **{**self._given, **overrides})

    def is_given(self, table: str) -> bool:
        """Return whether a DataFrame overrides the stored table."""
        return table in self._given

    def path(self, table: str) -> str:
        """Return a table's path, which may be a single Parquet file or a folder."""
        if self._folder is None:
            raise ValueError(
                f"{table} was not given, and there is no folder to read it from"
            )
        return f"{self._folder}/{table}.parquet"

    def fingerprint(self, *tables: str) -> str | None:
        """Return a fingerprint of the paths, sizes and modification times of these tables' files.

        Files are listed, not read. Return None if any of the tables is overridden by a DataFrame.
        """
        if any(map(self.is_given, tables)):
            return None
        paths = [self.path(table) for table in tables]
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        checksum = (
            "sum(CAST(xxhash64(path, length, modificationTime) AS decimal(38, 0)))"
        )
        return files.selectExpr(f"concat_ws(':', count(*), {checksum})").first()[0]

    def only(self, *tables: str) -> "Tables":
        """Return a copy with only these tables, reloaded. Accessing other input tables raises."""
        reloaded = self.replace()
        return Tables(
            self.spark, **{table: getattr(reloaded, table) for table in tables}
        )

    def stream(self, table: str, max_bytes_per_batch: int = 64 << 30) -> DataFrame:
        """Read a table's files as a stream, including files that arrive later."""
        # Use a glob pattern, which can match a single file; a plain path would have to be a folder.
        return (
            self.spark.readStream.schema(SCHEMAS[table])
            .options(
                maxBytesPerTrigger=max_bytes_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
            )
            .parquet(self.path(f"{{{table}}}"))
        )

    def require(self, *tables: str) -> None:
        """Raise ValueError for missing columns, which an explicit schema would read as nulls."""
        checks = [partial(self._missing_columns, table) for table in tables]
        missing = [
            name for names in run_concurrently(self.spark, *checks) for name in names
        ]
        if missing:
            raise ValueError(f"missing input columns: {', '.join(missing)}")

    def _read(self, table: str) -> DataFrame:
        if self._starts_empty(table):
            return create_small_table(self.spark, SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def _starts_empty(self, table: str) -> bool:
        if table not in STATE_TABLES:
            return False
        return self._folder is None or not Folder(self.spark, self.path(table)).exists()

    def _missing_columns(self, table: str) -> list[str]:
        if table in self._given or self._starts_empty(table):
            actual_columns = getattr(self, table).columns
        else:
            actual_columns = self.spark.read.parquet(self.path(table)).columns
        return [
            f"{table}.{name}"
            for name in get_column_names(table)
            if name not in actual_columns
        ]
