"""Report profiles: picklist definitions, stored in a small configuration table."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.sources.tables import SCHEMAS, Tables, create_small_table


@dataclass(frozen=True)
class Profile:
    """One row of ``report_profiles``. An unknown mode or rule falls back to the default.

    Attributes:
        profile: The picklist's name.
        languages: Language codes to include, or to exclude if ``exclude_languages`` is set.
        location_codes: Locations to include; ``None`` includes all known locations.
        isbn_mode: ISBN requirement: ``token`` requires an ISBN that can be looked up, ``raw``
            requires any text, and ``any`` applies no filter.
        format_prefix: Required prefix of the bib's format, such as ``g`` for video.
        with_vendor: Include only ordered titles, one row per order line, with place and vendor.
        member_rule: Rule for evaluating union records: ``general``, ``dvd`` or ``recap``.
        keep_rule: Rule for filtering candidates: ``member``, ``all``, ``member_good_level`` or
            ``member_or_not_full``.
    """

    profile: str
    languages: Sequence[str]
    exclude_languages: bool = False
    location_codes: Sequence[str] | None = None
    isbn_mode: str = "token"
    format_prefix: str | None = None
    with_vendor: bool = False
    member_rule: str = "general"
    keep_rule: str = "member"


def build_profile_table(shelf_location: DataFrame, *profiles: Profile) -> DataFrame:
    """Build a DataFrame of the given profiles with the ``report_profiles`` schema."""
    all_locations = shelf_location.agg(F.collect_set("location_code")).scalar()
    profiles_df = create_small_table(
        shelf_location.sparkSession, SCHEMAS["report_profiles"], map(astuple, profiles)
    )
    return profiles_df.withColumn(
        "location_codes", F.coalesce("location_codes", all_locations)
    )


def filter_profiles(tables: Tables, names: Sequence[str] | None) -> Tables:
    """Filter the extract to the named profiles, or keep all of them if ``names`` is ``None``.

    Raises:
        ValueError: If a profile name is unknown.
    """
    if names is None:
        return tables
    tables.require("report_profiles")
    selected_profiles = tables.report_profiles.where(F.col("profile").isin(list(names)))
    if unknown_names := set(names) - {
        row.profile for row in selected_profiles.select("profile").collect()
    }:
        raise ValueError(f"unknown profiles: {', '.join(sorted(unknown_names))}")
    return tables.replace(report_profiles=selected_profiles)
