"""Reusable picklist pipeline steps that the jobs combine in different ways."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfready.cluster import materialize, run_concurrently
from shelfready.operators import cache, history, history_feeds
from shelfready.operators.candidates import (
    Selection,
    select_distinct_candidates,
    with_rules,
)
from shelfready.operators.picklists import select_picklist_rows
from shelfready.settings import MAX_CACHE_AGE_DAYS, RUN_DATE
from shelfready.sources.picklist_files import PICKLIST_COLUMNS
from shelfready.sources.tables import CATALOG_TABLES, Tables
from shelfready.sources.workspace import Workspace

log = logging.getLogger(__name__)


class HistoryTail(NamedTuple):
    """The run date's history rows and the last sequence number, needed to record new counts."""

    lines_of_the_day: DataFrame
    last_seq: int


@dataclass(frozen=True)
class PicklistRun:
    """A daily pipeline run for the profiles in ``tables.report_profiles``."""

    tables: Tables
    workspace: Workspace
    run_date: date = RUN_DATE
    max_age: int = MAX_CACHE_AGE_DAYS

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None,
        run_date: date = RUN_DATE,
        max_age: int = MAX_CACHE_AGE_DAYS,
    ) -> "PicklistRun":
        """Create a run for all profiles of the extract in ``data_dir``."""
        return cls(
            Tables(spark, data_dir), Workspace(spark, work_dir), run_date, max_age
        )

    @cached_property
    def with_vendor(self) -> dict[str, bool]:
        """A mapping from profile name to whether its picklist includes place and vendor."""
        return dict(
            sorted(
                self.tables.report_profiles.select("profile", "with_vendor").collect()
            )
        )

    @property
    def profiles(self) -> Sequence[str]:
        """The sorted profile names."""
        return list(self.with_vendor)

    def require_inputs(self, select: bool = True, look_up: bool = True) -> None:
        """Fail fast if required columns or a profile's required staged candidates are missing."""
        required_tables = [
            "report_profiles",
            "count_history",
            *(CATALOG_TABLES if select else ()),
        ]
        if look_up:
            required_tables.append("lookup_cache")
        if look_up and not self.workspace.responses.live.version():
            required_tables.append("lookup_responses")
        self.tables.require(*required_tables)
        if look_up and not select:
            self.workspace.stage.require(self.profiles)

    def selected_with_results(self) -> tuple[DataFrame, DataFrame]:
        """Return candidates selected from the catalog with their rules, and their :meth:`results`.

        Both are computed concurrently, and duplicate rows are never materialized.
        """
        selection = Selection.of(self.tables)
        candidates_df, results_df = run_concurrently(
            self.tables.spark,
            selection.rows,
            lambda: self.results(self._to_look_up(selection)),
        )
        return with_rules(candidates_df, self.tables.report_profiles), results_df

    def selected_once(self, *detail_columns: str) -> DataFrame:
        """Return distinct candidates with their rules, for jobs that do not need duplicate rows."""
        return with_rules(
            select_distinct_candidates(self.tables, *detail_columns),
            self.tables.report_profiles,
        )

    def stage(
        self, first_item: int | None = None, last_item: int | None = None
    ) -> None:
        """Select candidates and overwrite the staged data for this run's profiles."""
        self.stage_selection(Selection.of(self.tables, first_item, last_item))

    def stage_selection(self, selection: Selection) -> None:
        """Overwrite the staged candidates for this run's profiles with ``selection``."""
        self.workspace.stage.write(selection.rows(), self.profiles)
        log.info("staged the candidates of %d profiles", len(self.profiles))

    def staged(self) -> DataFrame:
        """Return the staged candidates with their rules, without reading the catalog."""
        return with_rules(
            self.workspace.stage.read(self.profiles), self.tables.report_profiles
        )

    def states(
        self, candidates_df: DataFrame, cache_version: int | None = None
    ) -> DataFrame:
        """Return the cache state of each (item, rule) key among the candidates."""
        cache_df = self.workspace.read_cache(self.tables, cache_version)
        return cache.get_cache_states(
            candidates_df, cache_df, self.run_date, self.max_age
        )

    def results(
        self, candidates_df: DataFrame, cache_version: int | None = None
    ) -> DataFrame:
        """Resolve the verdict for each (item, rule) key from the cache or the lookup log."""
        states_df = materialize(self.states(candidates_df, cache_version))
        return cache.resolve_results(
            states_df, self.workspace.responses.read(self.tables)
        )

    def results_for_update(
        self, candidates_df: DataFrame, cache_version: int | None = None
    ) -> DataFrame:
        """Compute :meth:`results` while importing the cache they will update into the workspace."""
        version = (
            self.workspace.cache.version() if cache_version is None else cache_version
        )
        import_cache = partial(self.workspace.adopt_cache, self.tables)
        return run_concurrently(
            self.tables.spark,
            partial(self.results, candidates_df, version),
            import_cache,
        )[0]

    def update_cache(self, results_df: DataFrame) -> None:
        """Upsert the results into the stored cache, writing only the new entries."""
        self.workspace.adopt_cache(self.tables)
        self.workspace.cache.add(cache.build_new_entries(results_df, self.run_date))
        log.info("stored the cache of %s", self.run_date)

    def export(self, candidates_df: DataFrame, results_df: DataFrame) -> DataFrame:
        """Overwrite the CSV picklists for this run's profiles and return their rows."""
        picklist_df = materialize(
            select_picklist_rows(cache.enriched(candidates_df, results_df))
        )
        self.workspace.picklists.write(picklist_df, self.with_vendor)
        log.info("exported the picklists to %s", self.workspace.picklists.folder.path)
        return picklist_df.select(*PICKLIST_COLUMNS)

    def build_picklists(self) -> DataFrame:
        """Build, export and return the picklists without changing staged data or the cache."""
        return self.export(*self.selected_with_results())

    def look_up_staged(
        self, cache_version: int | None = None, selection: Selection | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Evaluate the staged candidates, update the cache and export the picklists.

        If given, ``selection`` overwrites the staged candidates while its verdicts are resolved.
        Returns the enriched candidates and the picklist rows.
        """

        def resolve_verdicts() -> DataFrame:
            lookup_df = self._to_look_up(selection) if selection else self.staged()
            return materialize(self.results_for_update(lookup_df, cache_version))

        staging_tasks = [partial(self.stage_selection, selection)] if selection else []
        results_df = run_concurrently(
            self.tables.spark, resolve_verdicts, *staging_tasks
        )[0]
        candidates_df = self.staged()
        _, picklist_df = run_concurrently(
            self.tables.spark,
            partial(self.update_cache, results_df),
            partial(self.export, candidates_df, results_df),
        )
        return cache.enriched(candidates_df, results_df), picklist_df

    def adopt_history(self) -> None:
        """Import the extract's count history, unless a history has already been imported."""
        history_feeds.import_history(self.workspace.history, self.tables.count_history)

    def exported_counts(self) -> dict[str, int]:
        """Return the record count of each picklist exported so far, or 0 for an empty one."""
        files = self.workspace.picklists
        exported_profiles = [profile for profile in self.profiles if files.has(profile)]
        counts_df = files.read(exported_profiles).groupBy("profile").count()
        return dict.fromkeys(exported_profiles, 0) | dict(counts_df.collect())

    def history_end(self) -> HistoryTail:
        """Prefetch the history tail for :meth:`record`. It is valid until a row is appended."""
        spark = self.tables.spark
        history_store = self.workspace.history
        (last_seq,) = (
            spark.range(1)
            .select(history_feeds.last_seq(history_store, "run"))
            .collect()[0]
        )
        return HistoryTail(
            materialize(
                history.filter_by_run_date(history_store.read(), self.run_date)
            ),
            last_seq,
        )

    def record(
        self, counts: dict[str, int], end: HistoryTail | None = None
    ) -> DataFrame:
        """Append and return the run date's missing history rows, skipping the write if empty."""
        end = end or self.history_end()
        unrecorded_counts = history.get_unrecorded_counts(
            end.lines_of_the_day, counts, self.run_date
        )
        new_rows_df = history.build_history_rows(
            self.tables.spark, unrecorded_counts, self.run_date, F.lit(end.last_seq)
        )
        log.info("sizes to record: %s", unrecorded_counts or "none")
        if unrecorded_counts:
            self.workspace.history.add(new_rows_df, "run")
        return new_rows_df

    def _to_look_up(self, selection: Selection) -> DataFrame:
        return with_rules(selection.lowest_bibs(), self.tables.report_profiles)
