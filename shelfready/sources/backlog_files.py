"""File I/O for the weekly backlog snapshots (CSV) and the treemap data (JSON)."""

from datetime import date

from pyspark.sql import DataFrame

from shelfready.functions.dates import format_date_stamp
from shelfready.sources.csv_dialect import STRICT_READ_OPTIONS, WRITE_OPTIONS
from shelfready.sources.files import Folder

_SNAPSHOT_SCHEMA = (
    "lang string, total bigint, max904 string, min904 string, mincre string, today string,"
    " max_age_in_days int, maxdate date"
)


class BacklogFiles:
    """Backlog outputs. Each is a single file, as it has only one row per configured language."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def write_snapshot(self, summary_df: DataFrame, run_date: date) -> None:
        """Overwrite the snapshot for ``run_date``, leaving other dates unchanged."""
        writer = (
            summary_df.repartition(1)
            .sortWithinPartitions("lang")
            .write.options(**WRITE_OPTIONS)
        )
        writer.csv(self._snapshot(run_date), mode="overwrite", header=True)

    def read_snapshot(self, run_date: date) -> DataFrame:
        """Read the snapshot for ``run_date`` with an explicit schema."""
        reader = self.folder.spark.read.schema(_SNAPSHOT_SCHEMA).options(
            **STRICT_READ_OPTIONS
        )
        return reader.csv(self._snapshot(run_date))

    def write_treemap(self, tiles_df: DataFrame) -> None:
        """Overwrite the treemap data in JSON Lines format."""
        json_df = tiles_df.coalesce(1).sortWithinPartitions("lang").select("json_text")
        json_df.write.mode("overwrite").text((self.folder / "treemap").path)

    def _snapshot(self, run_date: date) -> str:
        return (self.folder / f"snapshot-{format_date_stamp(run_date)}").path
