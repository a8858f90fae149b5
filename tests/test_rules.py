"""Tests that library-specific rule overrides are applied by the jobs."""

import json

import pytest

from shelfready.cli import main
from shelfready.cluster import create_session_builder
from shelfready.plans.backlog import treemap_export
from shelfready.plans.cache import lookup_worklist
from shelfready.plans.daily import daily_run
from shelfready.plans.picklists import enrich_candidates
from shelfready.plans.site import run_with_rules
from shelfready.rules import RULES_SETTING, Rules
from shelfready.settings import RUN_DATE
from shelfready.sources.workspace import Workspace
from tests.support import (
    answers,
    assert_rows,
    bag,
    field,
    record,
    make_catalog_tables,
    write_extract,
)

WEAK = "in oclc but not member"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    isbns = "1x", "cloth:", "2", "3"
    tables = make_catalog_tables(
        *({"bib_id": n, "isbn": isbn} for n, isbn in enumerate(isbns))
    )
    tables["item_status"][3]["item_status"] = 23
    tables["lookup_cache"] = [
        {"item_id": 2, "checked_on": RUN_DATE, "callno": "QL1 ‡ .B2"}
    ]
    matched_record = record(field("050", a="PR1 ‡ .A1"), field("752", a="Peru"))
    tables["lookup_responses"] = answers({"1x": matched_record, "cloth:": None})
    return write_extract(tmp_path_factory.mktemp("rules"), **tables)


@pytest.fixture
def verdicts(spark, data_dir, settings):
    def enrich_with_rules(**rules):
        settings({RULES_SETTING: json.dumps(rules)})
        return enrich_candidates(spark, data_dir).orderBy("item_id").collect()

    return enrich_with_rules


def test_enrichment_with_default_rules(verdicts):
    assert [(row.source, row.guess, row.callno) for row in verdicts()] == [
        ("lookup", WEAK, "PR1 ‡ .A1"),
        ("lookup", "not found in oclc", ""),
        ("cache", "", "QL1 ‡ .B2"),
    ]


def test_custom_subject_tags_change_classification(verdicts):
    assert verdicts(subject_tags=["650", "752"])[0].guess == "member"


def test_strict_mode_skips_lookups_for_invalid_identifiers(spark, data_dir, verdicts):
    sources = [row.source for row in verdicts(strict_identifiers=True)]
    assert sources == ["lookup", "no_isbn", "cache"]
    assert_rows(lookup_worklist(spark, data_dir).select("identifier"), ("1x",))


def test_call_numbers_are_cleaned_on_cache_hits_and_misses(verdicts):
    assert [row.callno for row in verdicts(clean_call_numbers=True)] == [
        "PR1.A1",
        "",
        "QL1.B2",
    ]


def test_treemap_uses_custom_language_groups(spark, data_dir, settings):
    settings(
        {RULES_SETTING: json.dumps({"language_groups": {"King's English": ["eng"]}})}
    )
    tiles_df = treemap_export(spark, data_dir).select("lang", "lang_group", "total")
    assert_rows(tiles_df, ("eng", "King's English", 3))


def test_cli_overrides_in_process_status(spark, data_dir, settings, tmp_path):
    settings({RULES_SETTING: "{}"})
    rules = '{"in_process_status": 23}'
    output = f"{tmp_path}/out"
    main(["waiting_items", data_dir, "--rules", rules, "--output", output])
    assert_rows(spark.read.parquet(output).select("item_id"), (3,))


def test_overrides_apply_to_one_run_and_cache_keeps_raw_call_numbers(
    spark, data_dir, tmp_path
):
    result_df = run_with_rules(
        spark,
        data_dir,
        str(tmp_path),
        in_process_status=[22, 23],
        subject_tags=["752"],
        strict_identifiers=True,
        clean_call_numbers=True,
        language_groups={"English": ["eng"]},
    )
    assert_rows(
        result_df.drop("profile", "bib_id", "n_rows"),
        (0, "1x", "lookup", "member", "PR1.A1", True, "English", 4),
        (1, "none", "no_isbn", "", "", False, "English", 4),
        (2, "2", "cache", "", "QL1.B2", False, "English", 4),
        (3, "3", "unanswered", "", "", False, "English", 4),
    )
    workspace = Workspace(spark, str(tmp_path))
    cache_df = workspace.cache.read().select("isbn", "callno")
    assert_rows(cache_df, ("1x", "PR1 ‡ .A1"), ("none", ""), (None, "QL1 ‡ .B2"))
    assert_rows(workspace.picklists.read().select("callno"), ("PR1.A1",))
    assert_rows(workspace.history.read(), (1, "english", "20240201", 1))
    assert Rules.of(spark) == Rules()


def test_run_without_overrides_matches_individual_jobs(spark, awkward_dir, tmp_path):
    def read_outputs(name):
        workspace = Workspace(spark, f"{tmp_path}/{name}")
        dfs = [
            table.read()
            for table in (workspace.cache, workspace.picklists, workspace.history)
        ]
        dfs += [
            workspace.backlog.read_snapshot(RUN_DATE),
            workspace.stage.read(["plain"]),
        ]
        return list(
            map(bag, [*dfs, spark.read.text(f"{tmp_path}/{name}/backlog/treemap")])
        )

    run_with_rules(spark, awkward_dir, f"{tmp_path}/together")
    for job in (daily_run, treemap_export):
        job(spark, awkward_dir, f"{tmp_path}/apart")
    assert read_outputs("together") == read_outputs("apart")


def test_rules_session_is_isolated_and_inherits_config(spark, settings):
    settings({"spark.sql.shuffle.partitions": "5"})
    create_session_builder().config("spark.executor.memory", "3g").getOrCreate()
    rules_session = Rules(in_process_status=23).session(spark)
    assert rules_session.conf.get("spark.sql.shuffle.partitions") == "5"
    assert (Rules.of(rules_session).statuses, Rules.of(spark).statuses) == ([23], [22])


def test_rejects_unknown_and_empty_rules():
    with pytest.raises(TypeError, match="status"):
        Rules.parse('{"status": 23}')
    with pytest.raises(ValueError, match="must not be empty"):
        Rules(subject_tags=[])
