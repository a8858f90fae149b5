"""Tests for catalog refresh, response log compaction and legacy cache migration."""

import random
import shutil
from collections import Counter
from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfready.cli import get_all_jobs
from shelfready.cluster import run_concurrently
from shelfready.operators import catalog_changes
from shelfready.operators.cache_migration import LEGACY_CACHE_SCHEMA
from shelfready.plans.daily import daily_run
from shelfready.plans.picklists import enrich_candidates
from shelfready.plans.sql import build_statements
from shelfready.plans.upkeep import (
    migrate_cache,
    refresh_catalog,
    response_log_compaction,
)
from shelfready.sources.tables import (
    CATALOG_TABLES,
    SCHEMAS,
    Tables,
    create_small_table,
)
from shelfready.sources.workspace import Workspace
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_rows,
    bag,
    read_files_under,
    get_final_plan,
    plain,
    run_sql,
    make_catalog_tables,
    write_extract,
)

LOG = "lookup_responses.parquet"


def write_feed(feed_dir, table, **changes):
    feed_dir.mkdir(exist_ok=True)
    parts = [
        rows.append_column("change", [[kind] * len(rows)])
        for kind, rows in changes.items()
    ]
    pq.write_table(pa.concat_tables(parts), feed_dir / f"{table}.parquet")


def stored(data_dir, table):
    return Counter(map(plain, pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()))


def test_refresh_applies_feeds_to_all_tables_and_updates_candidates(
    spark, awkward_dir, tmp_path, stopped_before
):
    other_dir = write_extract(tmp_path / "other", **awkward.tables(seed=8))
    base_dir = shutil.copytree(awkward_dir, tmp_path / "earlier")
    rng = random.Random(0)
    for index, table in enumerate(CATALOG_TABLES):
        target, other = (
            pq.read_table(f"{path}/{table}.parquet")
            for path in (awkward_dir, other_dir)
        )
        if table == "shelf_location":
            other = other.set_column(1, "location_code", [["annex", "attic", "main"]])
        indices = rng.sample(range(len(target)), len(target))
        replaced = indices[: 1 + len(target) // 20]
        unchanged = indices[1 + len(target) // 20 :]
        before = pa.concat_tables([target.take(unchanged), other.take(replaced)])
        pq.write_table(before, base_dir / f"{table}.parquet")
        changes = {"insert": target.take(replaced), "delete": other.take(replaced)}
        write_feed(tmp_path / f"feed{index % 2}", table, **changes)

    def refresh(feed):
        return refresh_catalog(
            spark, str(base_dir), work_dir, feed_dir=f"{tmp_path}/{feed}"
        )

    def count_candidates(data_dir):
        query = f"SELECT profile, item_id, bib_id FROM ({build_statements()['select_candidates']})"
        return Counter(run_sql(data_dir, query)[1])

    workspace = Workspace(spark, work_dir := f"{tmp_path}/work")
    refresh("feed0")
    old_counts = count_candidates(workspace.extracts.current().path)
    new_counts = count_candidates(awkward_dir)
    with stopped_before("extracts"):
        refresh("feed1")
    movements_df = refresh("feed1")
    expected = [
        (*key, old_counts[key], new_counts[key]) for key in old_counts | new_counts
    ]
    assert_rows(movements_df.drop("movement"), *expected)
    movement_types_df = movements_df.selectExpr(
        "n_before > 0", "n_after > 0", "movement"
    ).distinct()
    assert_rows(
        movement_types_df,
        (False, True, "entered"),
        (True, False, "left"),
        (True, True, "stayed"),
    )
    for table in CATALOG_TABLES:
        assert stored(workspace.extracts.current().path, table) == stored(
            awkward_dir, table
        )
    enriched_df = enrich_candidates(spark, awkward_dir, work_dir, select=False)
    assert_matches_sql(
        enriched_df, awkward_dir, build_statements()["enrich_candidates"]
    )

    files_before = read_files_under(work_dir)
    refresh("feed0")
    assert (
        bag(refresh("feed1")) == bag(movements_df)
        and read_files_under(work_dir) == files_before
    )


@pytest.mark.parametrize("kind", ["delete", "update"])
def test_refresh_rejects_invalid_feed_before_writing(
    spark, awkward_dir, tmp_path, kind
):
    duplicate_rows = pq.read_table(f"{awkward_dir}/mfhd_item.parquet").take([0, 0])
    write_feed(tmp_path / "feed", "mfhd_item", **{kind: duplicate_rows})
    with pytest.raises(ValueError, match="changes to mfhd_item do not fit"):
        refresh_catalog(
            spark, awkward_dir, f"{tmp_path}/work", feed_dir=f"{tmp_path}/feed"
        )
    assert not (tmp_path / "work").exists()


def make_link_change_inputs(spark, links, **changes):
    schema = SCHEMAS["bib_mfhd"]
    rows = [
        (*link, kind)
        for kind, changed_links in changes.items()
        for link in changed_links
    ]
    feed = {"bib_mfhd": create_small_table(spark, f"{schema}, change string", rows)}
    return Tables(spark, bib_mfhd=create_small_table(spark, schema, links)), feed


def test_applying_counted_changes_scans_table_once(spark, tmp_path):
    links = [{"bib_id": n, "mfhd_id": n} for n in range(3)]
    tables = Tables(spark, write_extract(tmp_path, bib_mfhd=links))
    _, feed = make_link_change_inputs(spark, [], insert=[(1, 7)], delete=[(1, 1)])
    row_counts = catalog_changes.count_affected_rows(tables, feed)
    updated_df = catalog_changes.changed(
        tables.bib_mfhd, feed["bib_mfhd"], row_counts["bib_mfhd"]
    )
    assert_rows(updated_df, (0, 0), (1, 7), (2, 2))
    plan = get_final_plan(updated_df)
    assert plan.count("FileScan") == 1 and "hashpartitioning(bib_id" not in plan
    assert row_counts["bib_mfhd"].inputFiles() == []


@pytest.mark.parametrize("n_links", [0, 1, 2, 3, 4, 7])
def test_changes_handle_duplicates_and_nulls(spark, monkeypatch, n_links):
    monkeypatch.setattr(catalog_changes, "_REPEATS_AT_ONCE", 3)
    links = [(1, 1), (1, None), (None, 2), (None, None), (5, 5)] * n_links
    inserts = [(1, 1), (None, None), (None, None), (8, 8), (9, 9), (9, 9)]
    deletes = [(1, 1), (None, None), (8, 8)]
    tables, feed = make_link_change_inputs(spark, links, insert=inserts, delete=deletes)
    row_counts = catalog_changes.count_affected_rows(tables, feed)
    catalog_changes.validate_changes(row_counts)
    updated_df = catalog_changes.changed(
        tables.bib_mfhd, feed["bib_mfhd"], row_counts["bib_mfhd"]
    )
    assert bag(updated_df) == Counter(links + inserts) - Counter(deletes)


def test_validation_counts_all_invalid_changes(spark):
    catalog_changes.validate_changes(
        catalog_changes.count_affected_rows(Tables(spark), {})
    )
    catalog_changes.validate_changes(
        catalog_changes.count_affected_rows(*make_link_change_inputs(spark, []))
    )
    changes = {"delete": [(1, 1)] * 3 + [(None, 2)], "update": [(1, 1)]}
    tables, feed = make_link_change_inputs(spark, [(1, 1)], **changes)
    null_change_df = create_small_table(
        spark, feed["bib_mfhd"].schema.toDDL(), [(3, 3, None)]
    )
    row_counts = catalog_changes.count_affected_rows(
        tables, {"bib_mfhd": feed["bib_mfhd"].union(null_change_df)}
    )
    with pytest.raises(ValueError, match="^5 changes to bib_mfhd do not fit"):
        catalog_changes.validate_changes(row_counts)


def test_incremental_compaction_handles_interruptions_and_redelivery(
    spark, awkward_dir, tmp_path, stopped_before
):
    data_dir = shutil.copytree(
        awkward_dir, tmp_path / "extract", ignore=lambda *_: [LOG]
    )
    (data_dir / LOG).mkdir()
    responses = pq.read_table(f"{awkward_dir}/{LOG}")
    shuffled_indices = random.Random(1).sample(range(len(responses)), len(responses))
    stores = Workspace(spark, work_dir := f"{tmp_path}/work").responses

    def write_batch(name, indices):
        pq.write_table(responses.take(indices), data_dir / LOG / f"{name}.parquet")

    def compact():
        return response_log_compaction(spark, str(data_dir), work_dir)

    def assert_stores_match_sql():
        for name, table in {"live": stores.live, "archive": stores.archive}.items():
            store_sql = f"FROM ({build_statements()['response_log_compaction']}) WHERE store = '{name}'"
            join_sql = f"lookup_responses SEMI JOIN ({store_sql}) USING (response_id)"
            assert_matches_sql(
                table.read(), awkward_dir, f"SELECT DISTINCT * FROM {join_sql}"
            )

    write_batch("first", shuffled_indices[::2])
    compact()
    write_batch("second", shuffled_indices[1::2])
    input_files = stores.read(Tables(spark, str(data_dir))).inputFiles()
    assert [path.rpartition("/")[2] for path in input_files if LOG in path] == [
        "second.parquet"
    ]
    enriched_df = enrich_candidates(spark, str(data_dir), work_dir)
    assert_matches_sql(
        enriched_df, awkward_dir, build_statements()["enrich_candidates"]
    )

    with stopped_before("responses/live"):
        compact()
    assert_matches_sql(
        compact(), awkward_dir, build_statements()["response_log_compaction"]
    )
    assert_stores_match_sql()
    write_batch("again", shuffled_indices)
    compact()
    assert_stores_match_sql()


def test_workspace_jobs_run_without_raw_log_after_compaction(
    spark, awkward_dir, tmp_path
):
    response_log_compaction(spark, awkward_dir, work_dir := f"{tmp_path}/work")
    data_dir = shutil.copytree(
        awkward_dir, f"{tmp_path}/extract", ignore=lambda *_: [LOG]
    )
    jobs, sql = get_all_jobs(), build_statements()

    def assert_job_matches_sql(name):
        assert_matches_sql(
            jobs[name](spark, data_dir, work_dir), awkward_dir, sql[name]
        )

    job_names = [
        *("response_triage", "record_features", "merged_number_resolution"),
        *(
            "copy_confirmation",
            "copy_overlay",
            "catalog_load_file",
            "shelflist_assignment",
        ),
        *("picklist_changes", "cache_age_tradeoff", "cache_provenance"),
    ]
    run_concurrently(
        spark, *(partial(assert_job_matches_sql, name) for name in job_names)
    )


def write_legacy_cache(spark, path, *entries):
    rows = [
        (*entry[:2], "", entry[2], None, " ", "", "007", None, "no", "no")
        for entry in entries
    ]
    create_small_table(spark, LEGACY_CACHE_SCHEMA, rows).write.parquet(str(path))
    return str(path)


def test_migration_rechecks_only_verdicts_that_depend_on_unknown_member_rule(
    spark, tmp_path
):
    tables = make_catalog_tables(*({"bib_id": n, "isbn": "1"} for n in range(4)))
    tables["bib_text"][3]["bib_format"] = "gm"
    tables["report_profiles"].append(
        {"profile": "b", "format_prefix": "a", "member_rule": "recap"}
    )
    data_dir = write_extract(tmp_path / "extract", **tables)
    work_dir = f"{tmp_path}/work"
    checked_on = date(2024, 1, 30)
    guesses = ["member", "not found in oclc", None, "member", "member"]
    legacy_path = write_legacy_cache(
        spark,
        tmp_path / "old",
        *((n, checked_on, guess) for n, guess in enumerate(guesses)),
    )
    migrated_df = migrate_cache(spark, data_dir, work_dir, old_cache=legacy_path)
    assert_rows(
        migrated_df.select("item_id", "member_rule", "action", "checked_on"),
        *((0, rule, "recheck", None) for rule in ("general", "recap")),
        *(
            (n, rule, "kept", checked_on)
            for n in (1, 2)
            for rule in ("general", "recap")
        ),
        *((n, "general", "kept", checked_on) for n in (3, 4)),
    )
    value_counts = bag(migrated_df, "lang", "cat_lang", "isbn", "elvi", "oclcnum")
    assert value_counts == {("", None, None, " ", "007"): 8}
    assert bag(Workspace(spark, work_dir).cache.read()) == bag(
        migrated_df.drop("action")
    )
    daily_counts_df = daily_run(spark, data_dir, work_dir).select(
        "profile", "n_cache", "n_unanswered"
    )
    assert_rows(daily_counts_df, ("english", 3, 1), ("b", 2, 1))

    files_before = read_files_under(work_dir)
    assert bag(migrate_cache(spark, data_dir, work_dir, old_cache=legacy_path)) == bag(
        migrated_df
    )
    assert read_files_under(work_dir) == files_before


@pytest.mark.parametrize("ids", [(1, None), (1, 2, 1)])
def test_migration_rejects_null_or_duplicate_item_ids(
    spark, awkward_dir, tmp_path, ids
):
    legacy_path = write_legacy_cache(
        spark, tmp_path / "old", *((n, None, "") for n in ids)
    )
    with pytest.raises(ValueError, match=f"entries for item {ids[-1]}"):
        migrate_cache(spark, awkward_dir, f"{tmp_path}/work", old_cache=legacy_path)
    assert not (tmp_path / "work").exists()
