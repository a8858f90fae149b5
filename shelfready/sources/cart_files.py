"""Printable CSV cart lists by profile. Part files have headers and are ordered by file name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfready.sources.csv_dialect import WRITE_OPTIONS
from shelfready.sources.files import Folder
from shelfready.sources.profile_folders import overwrite_profiles

_SORT_COLUMNS = ("profile", "location_id", "cart_no", "slot_no")
_DETAIL_COLUMNS = ("barcode", "item_id", "bib_id", "title", "n_profiles")


def write_cart_lists(
    carts_df: DataFrame, folder: Folder, profiles: Sequence[str]
) -> None:
    """Overwrite the given profiles' cart lists, including empty ones, sorted in picking order."""
    sorted_df = carts_df.select(*_SORT_COLUMNS, *_DETAIL_COLUMNS).orderBy(
        *_SORT_COLUMNS
    )
    overwrite_profiles(folder, profiles, sorted_df, "csv", header=True, **WRITE_OPTIONS)
