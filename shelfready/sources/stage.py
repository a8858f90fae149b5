"""Staging area for candidates, so selection and lookup can run separately."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfready.sources.files import Folder
from shelfready.sources.profile_folders import (
    overwrite_profiles,
    get_profile_folder,
    read_profiles,
)

_FIELDS = {
    "language_code": "string",
    "item_id": "bigint",
    "bib_id": "bigint",
    "isbn": "string",
    "title": "string",
    "location_name": "string",
    "create_date": "timestamp_ntz",
    "place": "string",
    "vendor": "string",
    "bib_format": "string",
}
CANDIDATE_COLUMNS = ("profile", *_FIELDS)


class CandidateStage:
    """Stores staged candidates as Parquet, partitioned by profile."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def write(self, candidates: DataFrame, profiles: Sequence[str]) -> None:
        """Overwrite the given profiles' partitions, leaving all others unchanged."""
        overwrite_profiles(
            self.folder, profiles, candidates.select(*CANDIDATE_COLUMNS), "parquet"
        )

    def has(self, profile: str) -> bool:
        """Return whether the profile has been staged, even if it had no candidates."""
        return get_profile_folder(self.folder, profile).exists()

    def require(self, profiles: Sequence[str]) -> None:
        """Raise ValueError for unstaged profiles, which would be mistaken for empty picklists."""
        if missing := [profile for profile in profiles if not self.has(profile)]:
            raise ValueError(f"no candidates are staged for: {', '.join(missing)}")

    def read(self, profiles: Sequence[str]) -> DataFrame:
        """Read the staged candidates for the given profiles."""
        self.require(profiles)
        folders = [get_profile_folder(self.folder, profile) for profile in profiles]
        schema = ", ".join(f"{name} {data_type}" for name, data_type in _FIELDS.items())
        return read_profiles(self.folder, folders, schema, "parquet").select(
            *CANDIDATE_COLUMNS
        )
