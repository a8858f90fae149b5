"""Tests for lookup cache reads and updates."""

from datetime import timedelta
from pathlib import Path

import pytest

from shelfready.operators.profiles import Profile
from shelfready.plans.cache import cache_callno_clean, cache_freshness, cache_upsert
from shelfready.plans.picklists import build_picklists, custom_report, enrich_candidates
from shelfready.plans.selection import select_candidates
from shelfready.settings import RUN_DATE
from shelfready.sources.tables import Tables
from shelfready.sources.workspace import Workspace
from tests.support import (
    to_marcxml,
    bag,
    read_files_under,
    member_record,
    make_catalog_tables,
    write_extract,
)


def entry(item_id, days_ago, **values):
    return {"item_id": item_id, "checked_on": RUN_DATE - timedelta(days_ago), **values}


@pytest.fixture
def data_dir(spark, tmp_path):
    isbns = {1: "found", 2: "found", 3: "error", 4: "silent", 5: None}
    tables = make_catalog_tables(
        *({"bib_id": n, "isbn": isbn} for n, isbn in isbns.items())
    )
    tables["report_profiles"] = [{"profile": "english", "isbn_mode": "any"}]
    tables["lookup_cache"] = [
        entry(*id_and_age, guess="old") for id_and_age in [(1, 29), (2, 30), (4, 30)]
    ]
    tables["lookup_responses"] = [
        {"response_id": 1, "identifier": "found", "body": to_marcxml(member_record())},
        {"response_id": 2, "identifier": "error", "http_status": 503},
        {"response_id": 3, "identifier": "silent", "body": to_marcxml(member_record())},
        {"response_id": 4, "identifier": "silent", "http_status": None},
    ]
    return write_extract(tmp_path / "extract", **tables)


def test_freshness_uses_absolute_age_and_requires_matching_member_rule(spark, tmp_path):
    tables = make_catalog_tables(*({"bib_id": n, "isbn": "1"} for n in range(6)))
    entries = [entry(n, days) for n, days in enumerate([29, 30, -5, -40])]
    entries += [{"item_id": 4}, entry(5, 0, member_rule="dvd")]
    freshness_df = cache_freshness(
        spark, write_extract(tmp_path, **tables, lookup_cache=entries)
    )
    states = [row.cache_state for row in freshness_df.orderBy("item_id").collect()]
    assert states == ["fresh", "stale", "fresh", "stale", "stale", "new"]


def test_upsert_caches_errors_skips_unanswered_lookups_and_is_idempotent(
    spark, data_dir, tmp_path
):
    first_run_df = cache_upsert(spark, data_dir, str(tmp_path / "work"))
    assert set(bag(first_run_df, "item_id", "checked_on", "guess", "isbn")) == {
        (1, RUN_DATE - timedelta(29), "old", None),
        (2, RUN_DATE, "member", "found"),
        (3, RUN_DATE, "", "error"),
        (4, RUN_DATE - timedelta(30), "old", None),
        (5, RUN_DATE, "", "none"),
    }
    assert bag(cache_upsert(spark, data_dir, str(tmp_path / "work"))) == bag(
        first_run_df
    )


def test_enriching_staged_candidates_requires_no_catalog_or_cache(
    spark, data_dir, tmp_path
):
    select_candidates(spark, data_dir, str(tmp_path / "work"))
    for name in ("report_profiles.parquet", "lookup_responses.parquet"):
        (tmp_path / name).write_bytes(Path(data_dir, name).read_bytes())
    enriched_df = enrich_candidates(
        spark, str(tmp_path), str(tmp_path / "work"), select=False
    )
    assert bag(enriched_df, "source") == {
        ("lookup",): 3,
        ("unanswered",): 1,
        ("no_isbn",): 1,
    }


def test_custom_report_does_not_overwrite_picklist_with_same_name(
    spark, data_dir, tmp_path
):
    build_picklists(spark, data_dir, str(tmp_path))
    files_before = read_files_under(tmp_path / "picklists")
    keep_all_profile = Profile("english", ["eng"], keep_rule="all")
    assert (
        custom_report(
            spark, data_dir, str(tmp_path), definition=keep_all_profile
        ).count()
        == 4
    )
    assert read_files_under(tmp_path / "picklists") == files_before


def test_call_number_cleanup_updates_only_callno_column(spark, awkward_dir, tmp_path):
    report_df = cache_callno_clean(spark, awkward_dir, str(tmp_path))
    cache_df = Workspace(spark, str(tmp_path)).cache.read()
    assert bag(cache_df, "item_id", "member_rule", "callno") == bag(
        report_df.drop("changed")
    )
    assert bag(cache_df.drop("callno")) == bag(
        Tables(spark, awkward_dir).lookup_cache.drop("callno")
    )
