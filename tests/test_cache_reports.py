"""Tests for picklists and cache reports against hand-computed expected rows."""

from datetime import date, datetime, timedelta

import pytest

from shelfready.plans import cache, picklists
from shelfready.settings import RUN_DATE
from tests.support import (
    answers,
    assert_rows,
    field,
    member_record,
    record,
    make_catalog_tables,
    write_extract,
)

MEMBER = "member"
WEAK = "in oclc but not member"
NOT_FOUND = "not found in oclc"
CREATED = datetime(2023, 1, 1)


def write_graded_extract(output_dir, *profiles):
    records_by_isbn = {
        "lc": record(field("050", "00", a="PR1"), field("650", " 0", a="Bees")),
        "pcc": member_record(field("042", a="pcc"), level="I"),
        "minimal": member_record(level="7"),
        "unclassed": record(field("650", " 0", a="Bees")),
        "brief": record(level="3"),
        "missing": None,
    }
    tables = make_catalog_tables(
        *(
            {"bib_id": n, "isbn": isbn}
            for n, isbn in enumerate(records_by_isbn, start=1)
        )
    )
    tables["item_barcode"].append({"item_id": 6})
    tables["report_profiles"] += profiles
    return write_extract(
        output_dir, **tables, lookup_responses=answers(records_by_isbn)
    )


@pytest.fixture(scope="module")
def cached_dir(spark, tmp_path_factory):
    def make_cache_entry(item_id, days_ago, isbn, **values):
        return {
            "item_id": item_id,
            "checked_on": RUN_DATE - timedelta(days_ago),
            "isbn": isbn,
            **values,
        }

    isbns = "good", "weak", None, "cloth:", "12X", "12X"
    tables = make_catalog_tables(
        *({"bib_id": n, "isbn": isbn} for n, isbn in enumerate(isbns, start=1))
    )
    tables["report_profiles"] = [{"profile": "english", "isbn_mode": "any"}]
    tables["lookup_cache"] = [
        make_cache_entry(1, 29, "good", guess=NOT_FOUND),
        make_cache_entry(1, 0, "good", member_rule="dvd"),
        make_cache_entry(2, 27, "old", guess=MEMBER, elvi=" "),
        make_cache_entry(3, 26, "none", guess=""),
        make_cache_entry(4, 30, "cloth:"),
        {"item_id": 99},
    ]
    responses = answers(
        {"good": None}, {"good": member_record(), "weak": record(), "cloth:": None}
    )
    responses[0]["fetched_at"] = datetime(2024, 1, 3, 23, 59, 59)
    responses[1]["fetched_at"] = datetime(2024, 1, 4)
    responses[3] |= {"fetched_at": datetime(2023, 12, 30), "http_status": 503}
    return write_extract(
        tmp_path_factory.mktemp("cached"), **tables, lookup_responses=responses
    )


def test_greek_and_arabic_picklists_apply_their_keep_rules(spark, tmp_path):
    greek = {"profile": "greek", "keep_rule": "member_or_not_full"}
    arabic = {"profile": "arabic", "keep_rule": "member_good_level"}
    picklists_df = picklists.build_picklists(
        spark, write_graded_extract(tmp_path, greek, arabic)
    )
    expected = {"english": (1, 2, 3), "arabic": (1, 2), "greek": (1, 2, 3, 5, 6, 6)}
    assert_rows(
        picklists_df.select("profile", "item_id"),
        *((p, n) for p in expected for n in expected[p]),
    )


def test_quality_mix_and_verdict_conflicts_with_two_member_rules(spark, tmp_path):
    data_dir = write_graded_extract(
        tmp_path, {"profile": "recap", "member_rule": "recap"}
    )
    expected = {
        "english": {
            "lc": (1, 1),
            "pcc": (1, 1),
            "member": (1, 1),
            "weak": (2, 2),
            "none": (2, 1),
        },
        "recap": {"member": (1, 1), "weak": (4, 4), "none": (2, 1)},
        None: {
            "lc": (1, 1),
            "pcc": (1, 1),
            "member": (2, 2),
            "weak": (6, 5),
            "none": (4, 1),
        },
    }
    assert_rows(
        picklists.copy_quality_mix(spark, data_dir),
        *(
            (profile, grade, *counts)
            for profile in expected
            for grade, counts in expected[profile].items()
        ),
        ("english", None, 7, 6),
        ("recap", None, 7, 6),
        (None, None, 14, 6),
    )
    assert_rows(
        picklists.verdict_conflicts(spark, data_dir),
        *((n, MEMBER, None, WEAK, ("english", "recap")) for n in (1, 2, 3)),
        (4, WEAK, None, MEMBER, ("english", "recap")),
    )


def test_worklist_includes_entries_that_are_thirty_days_old(spark, cached_dir):
    assert_rows(
        cache.lookup_worklist(spark, cached_dir),
        ("isbn", "cloth:", 1, CREATED, False),
        ("isbn", "12X", 2, CREATED, True),
    )


def test_audit_reports_first_matching_finding_per_entry(spark, cached_dir):
    assert_rows(
        cache.cache_entry_audit(spark, cached_dir),
        (1, "general", "ok", "good", True),
        (1, "dvd", "not_candidate", None, True),
        (2, "general", "isbn_changed", "weak", True),
        (3, "general", "ok", "none", True),
        (4, "general", "ok", "cloth:", False),
        (99, "general", "item_gone", None, False),
    )


def test_entries_expiring_on_sunday_or_monday_are_due_on_tuesday(spark, cached_dir):
    expiry_df = cache.cache_expiry_calendar(spark, cached_dir)
    assert_rows(expiry_df, (date(2024, 2, 2), 1, 1, 1), (date(2024, 2, 6), 2, 1, 3))


def test_longer_ttl_reduces_lookups_but_misses_new_member_copy(spark, cached_dir):
    assert_rows(
        cache.cache_age_tradeoff(spark, cached_dir),
        *((max_age, 6, 0, 4, 0) for max_age in (0, 7, 14)),
        (30, 6, 3, 2, 1),
        *((max_age, 6, 4, 1, 1) for max_age in (60, 90, 180)),
    )


def test_provenance_matches_responses_through_end_of_check_date(spark, cached_dir):
    unmatched_keys = [(1, "dvd"), (2, "general"), (3, "general"), (99, "general")]
    assert_rows(
        cache.cache_provenance(spark, cached_dir),
        (1, "general", 1, 0, NOT_FOUND, True),
        (4, "general", 4, 3, "", True),
        *((*cache_key, None, None, None, None) for cache_key in unmatched_keys),
    )


def test_picklist_changes_reports_added_and_removed_items(spark, cached_dir):
    assert_rows(
        picklists.picklist_changes(spark, cached_dir),
        ("english", 1, "added", NOT_FOUND, MEMBER, "", " ", "lookup"),
        ("english", 2, "removed", MEMBER, WEAK, " ", " ", "lookup"),
    )
