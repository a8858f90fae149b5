"""Read and write outputs partitioned by profile, in ``profile=<name>`` folders."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from shelfready.cluster import run_concurrently
from shelfready.sources.files import Folder
from shelfready.sources.partition_files import make_partition_dir_formatter
from shelfready.sources.tables import create_small_table


def get_profile_folder(root: Folder, profile: str) -> Folder:
    """Return the folder that ``partitionBy("profile")`` uses for this profile."""
    return root / make_partition_dir_formatter("profile")(profile)


def overwrite_profiles(
    root: Folder,
    profiles: Sequence[str],
    rows: DataFrame,
    file_format: str,
    **options: object,
) -> None:
    """Overwrite exactly these profiles' partitions with ``rows``, in a single pass over the data.

    Dynamic partition overwrite only replaces profiles that have rows. The others are detected by
    their unchanged file names and overwritten with a zero-row file, so no stale output remains.
    """
    folders = [get_profile_folder(root, profile) for profile in profiles]
    files_before = [folder.names() for folder in folders]
    writer = rows.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        "profile"
    )
    writer.save(root.path, file_format, "overwrite", **options)

    empty_df = rows.drop("profile").limit(0)
    stale_folders = [
        folder
        for folder, files in zip(folders, files_before)
        if folder.names() == files
    ]
    writes = [
        partial(empty_df.write.save, folder.path, file_format, "overwrite", **options)
        for folder in stale_folders
    ]
    run_concurrently(root.spark, *writes)


def read_profiles(
    root: Folder,
    folders: Sequence[Folder],
    schema: str,
    file_format: str,
    **options: object,
) -> DataFrame:
    """Read the given partition folders, with ``profile`` as the last column."""
    schema = f"{schema}, profile string"
    if not folders:
        return create_small_table(root.spark, schema)
    reader = root.spark.read.schema(schema).option("basePath", root.path)
    df = reader.load([folder.path for folder in folders], file_format, **options)
    return df.fillna({"profile": ""})
