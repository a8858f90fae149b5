"""Read and write the picklist CSV files that cataloguers download.

Each picklist is a folder of part files with headers, ordered by file name. A small picklist is a
single file; one that is too large for a single task is written in parallel.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.cluster import run_concurrently
from shelfready.functions.text import to_spreadsheet_text, from_spreadsheet_text
from shelfready.sources.csv_dialect import STRICT_READ_OPTIONS, WRITE_OPTIONS
from shelfready.sources.files import Folder
from shelfready.sources.profile_folders import (
    overwrite_profiles,
    get_profile_folder,
    read_profiles,
)

_BASE_SCHEMA = {
    "lang": "string",
    "cat_lang": "string",
    "item_id": "bigint",
    "bib_id": "bigint",
    "isbn": "string",
    "oclcnum": "string",
    "elvi": "string",
    "title": "string",
    "callno": "string",
    "loc": "string",
    "item_created": "timestamp_ntz",
    "lc_copy": "string",
    "pcc": "string",
}
_VENDOR_SCHEMA = {**_BASE_SCHEMA, "place": "string", "vendor": "string"}
_SCHEMA_BY_VENDOR_FLAG = {False: _BASE_SCHEMA, True: _VENDOR_SCHEMA}

# Numeric identifiers that are wrapped as text so spreadsheets do not reformat them.
_WRAPPED_COLUMNS = ("isbn", "oclcnum")

PICKLIST_COLUMNS = ("profile", *_VENDOR_SCHEMA)


class PicklistFiles:
    """Reads and writes the exported picklists of a workspace."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def write(self, picklists: DataFrame, vendor_flags: Mapping[str, bool]) -> None:
        """Overwrite the picklist of every profile in ``vendor_flags``, even if it has no rows.

        Each picklist is sorted by the catalog's ``language_code`` and then by item to match shelf
        order. ``picklists`` is read several times, so materialize it first.
        """
        writes = []
        for with_vendor, schema in _SCHEMA_BY_VENDOR_FLAG.items():
            if profiles := [
                name for name, flag in vendor_flags.items() if flag == with_vendor
            ]:
                writes.append(partial(self._write_layout, picklists, profiles, schema))
        run_concurrently(self.folder.spark, *writes)

    def has(self, profile: str) -> bool:
        """Return whether the profile's picklist has been exported, even if it was empty."""
        return get_profile_folder(self.folder, profile).exists()

    def read(self, profiles: Sequence[str] | None = None) -> DataFrame:
        """Read the picklists of the given profiles (default: all) as typed rows.

        Each picklist's schema is detected from its header. CSV has no null, so missing strings
        are read as ``''``.
        """
        if profiles is None:
            folders = [self.folder / name for name in self.folder.names()]
        else:
            folders = [get_profile_folder(self.folder, profile) for profile in profiles]
        vendor_flags = [_has_vendor_columns(folder) for folder in folders]
        dfs = [
            self._read_layout(
                [f for f, flag in zip(folders, vendor_flags) if flag == with_vendor],
                schema,
            )
            for with_vendor, schema in _SCHEMA_BY_VENDOR_FLAG.items()
        ]
        return (
            reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
            .fillna("")
            .withColumns(
                {name: from_spreadsheet_text(name) for name in _WRAPPED_COLUMNS}
            )
            .select(*PICKLIST_COLUMNS)
        )

    def _write_layout(
        self, picklists: DataFrame, profiles: list[str], schema: Mapping
    ) -> None:
        formatted_columns = {
            name: to_spreadsheet_text(name) for name in _WRAPPED_COLUMNS
        }
        formatted_columns["item_created"] = F.col("item_created").cast("string")
        # The row number breaks ties, so the sort can split many duplicate rows across files.
        sorted_df = (
            picklists.where(F.col("profile").isin(profiles))
            .withColumn("row_no", F.monotonically_increasing_id())
            .orderBy(
                "profile", "language_code", "item_id", "bib_id", "vendor", "row_no"
            )
            .withColumns(formatted_columns)
            .select("profile", *schema)
        )
        overwrite_profiles(
            self.folder, profiles, sorted_df, "csv", header=True, **WRITE_OPTIONS
        )

    def _read_layout(self, folders: list[Folder], schema: Mapping) -> DataFrame:
        schema_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in schema.items()
        )
        return read_profiles(
            self.folder, folders, schema_ddl, "csv", **STRICT_READ_OPTIONS
        )


def _has_vendor_columns(folder: Folder) -> bool | None:
    """Return whether the picklist's header has vendor columns, or None if it was never exported."""
    files = folder.names()
    return "vendor" in folder.first_line(files[0]) if files else None
