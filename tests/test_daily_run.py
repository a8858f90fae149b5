"""End-to-end tests for the daily run: outputs, options and recovery after interruption."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from shelfready.plans.daily import daily_run
from shelfready.plans.picklists import recheck_one_profile
from shelfready.plans.run import PicklistRun
from shelfready.plans.sql import build_statements
from shelfready.sources.journal import RunJournal
from shelfready.sources.tables import Tables
from shelfready.sources.workspace import Workspace
from tests.support import assert_matches_sql, bag, read_files_under


def read_outputs(spark, work_dir):
    workspace = Workspace(spark, str(work_dir))
    return [
        bag(table.read())
        for table in (workspace.cache, workspace.picklists, workspace.history)
    ]


@pytest.fixture(scope="module")
def unbroken(spark, awkward_dir, tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("unbroken")
    return work_dir, bag(daily_run(spark, awkward_dir, str(work_dir)))


@pytest.fixture
def after_a_run(unbroken, tmp_path):
    return shutil.copytree(unbroken[0], tmp_path / "work")


def test_stored_cache_and_history_match_reference_sql(spark, awkward_dir, unbroken):
    workspace = Workspace(spark, str(unbroken[0]))
    sql = build_statements()
    assert_matches_sql(workspace.cache.read(), awkward_dir, sql["cache_upsert"])
    history_query = f"SELECT * EXCLUDE (is_new) FROM ({sql['history_append']})"
    assert_matches_sql(workspace.history.read(), awkward_dir, history_query)


@pytest.mark.parametrize(
    "owner, step",
    [
        (PicklistRun, "stage_selection"),
        (PicklistRun, "update_cache"),
        (PicklistRun, "export"),
        (PicklistRun, "record"),
        (RunJournal, "finish"),
    ],
)
def test_restarted_run_matches_uninterrupted_run(
    spark, awkward_dir, unbroken, tmp_path, monkeypatch, owner, step
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, raise_interrupted)
        daily_run(spark, awkward_dir, str(tmp_path))
    assert bag(daily_run(spark, awkward_dir, str(tmp_path))) == unbroken[1]
    assert read_outputs(spark, tmp_path) == read_outputs(spark, unbroken[0])


def test_same_day_rerun_skips_lookups_and_is_idempotent(
    spark, awkward_dir, unbroken, after_a_run
):
    summary_df = daily_run(spark, awkward_dir, str(after_a_run))
    assert set(bag(summary_df, "n_lookup", "history_added")) == {(0, False)}
    assert read_files_under(after_a_run / "history") == read_files_under(
        unbroken[0] / "history"
    )
    assert read_outputs(spark, after_a_run) == read_outputs(spark, unbroken[0])


def test_run_after_cache_expiry_has_no_cache_hits_and_appends_history(
    spark, awkward_dir, after_a_run
):
    history = Workspace(spark, str(after_a_run)).history
    existing_rows = bag(history.read())
    summary_df = daily_run(
        spark, awkward_dir, str(after_a_run), run_date=date(2024, 6, 4)
    )
    assert set(bag(summary_df, "n_cache", "history_added")) == {(0, True)}
    appended_rows = bag(history.read()) - existing_rows
    assert {row[1:] for row in appended_rows} == {
        (row.profile, "20240604", row.n_picklist) for row in summary_df.collect()
    }
    assert min(row[0] for row in appended_rows) > max(row[0] for row in existing_rows)


def test_selection_and_lookup_can_run_separately(
    spark, awkward_dir, unbroken, tmp_path
):
    with pytest.raises(ValueError, match="no candidates are staged"):
        daily_run(spark, awkward_dir, str(tmp_path), select=False)
    summary_df = daily_run(spark, awkward_dir, str(tmp_path), look_up=False)
    assert set(bag(summary_df, "n_picklist", "history_added")) == {(0, False)}
    history_df = Workspace(spark, str(tmp_path)).history.read()
    assert bag(history_df) == bag(Tables(spark, awkward_dir).count_history)
    assert not (tmp_path / "cache").exists()
    daily_run(spark, awkward_dir, str(tmp_path), select=False)
    assert read_outputs(spark, tmp_path)[:2] == read_outputs(spark, unbroken[0])[:2]


def test_missing_column_raises_before_any_write(spark, awkward_dir, tmp_path):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "extract")
    items_path = data_dir / "mfhd_item.parquet"
    pq.write_table(pq.read_table(items_path).drop(["create_date"]), items_path)
    with pytest.raises(ValueError, match="mfhd_item.create_date"):
        daily_run(spark, str(data_dir), str(tmp_path / "work"))
    assert not (tmp_path / "work").exists()


def test_recheck_updates_only_its_own_picklist_and_member_rule(
    spark, awkward_dir, after_a_run
):
    def read_non_recap_outputs():
        files = read_files_under(after_a_run / "picklists")
        cache_df = (
            Workspace(spark, str(after_a_run))
            .cache.read()
            .where("member_rule != 'recap'")
        )
        return {name: files[name] for name in files if "recap" not in name}, bag(
            cache_df
        )

    outputs_before = read_non_recap_outputs()
    recheck_one_profile(spark, awkward_dir, str(after_a_run), select=False)
    assert read_non_recap_outputs() == outputs_before
