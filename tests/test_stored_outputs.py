"""Tests for versioned tables, snapshots, published series and quarantine outputs."""

import csv
import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfready.plans.backlog import backlog_summary, treemap_export
from shelfready.plans.catalog import catalog_integrity_check
from shelfready.plans.history import picklist_trends
from shelfready.plans.lookups import response_triage
from shelfready.sources.files import Folder
from shelfready.sources.tables import create_small_table
from shelfready.sources.versioned import VersionedTable, last_write_wins
from shelfready.sources.workspace import Workspace
from tests.support import bag, make_catalog_tables, write_extract

SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(Folder(spark, tmp_path), SCHEMA, last_write_wins("key"))


def test_upserts_merge_and_earlier_versions_stay_readable(spark, table):
    assert table.read().isEmpty()
    table.replace(create_small_table(spark, SCHEMA, [(1, "a"), (2, "b")]))
    table.add(create_small_table(spark, SCHEMA, [(2, None), (3, "c")]))
    assert dict(table.read().collect()) == {1: "a", 2: None, 3: "c"}
    assert table.superseded() == []
    table.compact()
    assert dict(table.read().collect()) == {1: "a", 2: None, 3: "c"}
    assert dict(table.read(version=1).collect()) == {1: "a", 2: "b"}
    assert len(table.superseded()) == 2


def test_small_deltas_are_compacted_automatically(spark, table):
    for n in range(20):
        table.add(create_small_table(spark, SCHEMA, [(n % 3, str(n))]))
    assert dict(table.read().collect()) == {0: "18", 1: "19", 2: "17"}
    assert len(table.superseded()) == 17


def test_small_deltas_do_not_rewrite_large_base_version(spark, table, tmp_path):
    table.replace(
        spark.range(20_000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    for n in range(18):
        table.add(create_small_table(spark, SCHEMA, [(n % 3, str(n))]), batch=n)
    assert dict(table.read().where("key < 3").collect()) == {0: "15", 1: "16", 2: "17"}
    assert (
        table.read().count() == 20_000
        and table.has_batch(0)
        and not table.has_batch(18)
    )
    assert spark.read.parquet(str(tmp_path)).count() == 20_000 + 18 + 3
    assert (
        len(table.superseded()) == 16
        and f"{tmp_path}/version=1" not in table.superseded()
    )


def test_failed_write_raises_and_leaves_table_unchanged(spark, table):
    table.replace(create_small_table(spark, SCHEMA, [(1, "a")]))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn("value", F.raise_error("disk full").cast("string"))
        )
    assert dict(table.read().collect()) == {1: "a"}
    table.add(create_small_table(spark, SCHEMA, [(1, "b")]))
    assert dict(table.read().collect()) == {1: "b"}


def test_writes_one_snapshot_per_day_and_treemap_reflects_last_run(
    spark, awkward_dir, tmp_path
):
    backlog_summary(spark, awkward_dir, str(tmp_path))
    treemap_export(spark, awkward_dir, str(tmp_path), run_date=date(2030, 1, 1))
    tiles_df = treemap_export(spark, awkward_dir, str(tmp_path))
    snapshot_dirs = sorted(
        path.parent.name for path in tmp_path.glob("backlog/*/*.csv")
    )
    assert snapshot_dirs == ["snapshot-20240201", "snapshot-20300101"]
    (part_file,) = tmp_path.glob("backlog/treemap/part-*")
    ages = {
        tile["lang"]: tile["age"]
        for tile in map(json.loads, part_file.read_text().splitlines())
    }
    assert ages == dict(tiles_df.select("lang", "age").collect())


def test_series_are_published_in_append_order(spark, awkward_dir, tmp_path):
    trends_df = picklist_trends(spark, awkward_dir, str(tmp_path)).where(
        "profile = 'plain'"
    )
    files = sorted(tmp_path.glob("trends/profile=plain/*.csv"))
    rows = [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert [int(row["run_seq"]) for row in rows] == sorted(
        r.run_seq for r in trends_df.collect()
    )


def test_invalid_rows_are_quarantined(spark, tmp_path):
    tables = make_catalog_tables({"bib_id": 1})
    tables["bib_mfhd"] += [{"bib_id": 1, "mfhd_id": 1}, {"bib_id": 9, "mfhd_id": 1}]
    tables["lookup_responses"] = [
        {"response_id": 1, "identifier": "1", "body": "<cut"}
    ] * 2
    data_dir = write_extract(tmp_path / "extract", **tables)
    response_triage(spark, data_dir, str(tmp_path))
    catalog_integrity_check(spark, data_dir, str(tmp_path))
    workspace = Workspace(spark, str(tmp_path))
    assert bag(workspace.published("quarantine/responses"), "body") == {("<cut",): 1}
    assert bag(workspace.published("quarantine/links")) == {
        ("repeated_link", '{"bib_id":1,"mfhd_id":1}', 1): 1,
        ("link_without_bib", '{"bib_id":9,"mfhd_id":1}', 1): 1,
    }
