"""Tests for the lookup log reports and streams against hand-computed results."""

from datetime import date, datetime

import pytest

from shelfready.plans import lookups, streams, union_records
from tests.support import (
    answers,
    to_marcxml,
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
# The truncated response body is synthetic.
BODIES = {
    MEMBER: to_marcxml(member_record()),
    WEAK: to_marcxml(record()),
    NOT_FOUND: "<diagnostics/>",
}
LOG = {
    1: ("up", "01-09 10:00", 200, NOT_FOUND),
    2: ("up", "01-09 10:29:59", 200, NOT_FOUND),
    3: ("up", "01-09 10:59:59", 200, WEAK),
    4: ("up", "01-11 09:00", 200, MEMBER),
    5: ("late", "01-02 12:00", 200, NOT_FOUND),
    6: ("late", "02-01 12:00", 200, MEMBER),
    7: ("down", "01-03 08:00", 200, WEAK),
    8: ("down", "02-01 08:10", 503, MEMBER),
    9: ("down", "02-01 09:00", None, None),
    10: ("down", "02-01 09:00", 200, "<cut"),
    11: ("never", "02-01 09:30", 500, None),
    12: ("never", "02-01 12:30", 500, None),
}


def at(time):
    return datetime.fromisoformat(f"2024-{time}")


FETCHED = {n: at(time) for n, (_, time, *_) in LOG.items()}


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory):
    log = [
        {
            "response_id": n,
            "identifier": key,
            "fetched_at": FETCHED[n],
            "http_status": status,
        }
        | {"body": BODIES.get(body, body)}
        for n, (key, _, status, body) in LOG.items()
    ]
    tables = make_catalog_tables(
        {"bib_id": 1, "isbn": "up"}, {"bib_id": 2, "isbn": "down"}
    )
    tables["lookup_responses"] = [*reversed(log), log[1], log[3], log[7]]
    return write_extract(tmp_path_factory.mktemp("log"), **tables)


@pytest.fixture(scope="module")
def records_dir(spark, tmp_path_factory):
    subject_fields = [
        field("650", " 0", a=topic) for topic in ("Bees .", "Bees", "apples", " . ")
    ]
    call_number = field("050", a="PR1")
    records_by_isbn = {
        "1": member_record(*subject_fields, field("650", " 7", a="Other")),
        "2": member_record(lang="fre", erec="o"),
        "3": record(field("050", a="LAW"), field("650", a="Law"), level="7"),
        "4": record(call_number, field("657", a="Acts")),
        "5": record(call_number, field("677", a="Local")),
        "6": record(call_number, lit="1"),
        "7": None,
    }
    bibs = [
        {"bib_id": n, "isbn": isbn}
        for n, isbn in enumerate(["1", "2", "7", None, "4", "4"])
    ]
    bibs[4]["language_code"], bibs[5]["language_code"] = None, ""
    bibs[0]["marc"] = record(field("245", "  ", ("a", "書 & "), ("a", "x"), ("b", "")))
    bibs[1]["marc"] = record()
    orders = [
        ("A", 0),
        ("A", 0),
        ("A", 1),
        ("A", 2),
        ("A", 3),
        ("a", 0),
        (None, 0),
        ("B", 99),
    ]
    return write_extract(
        tmp_path_factory.mktemp("records"),
        **make_catalog_tables(*bibs),
        order_line=[
            {"vendor_code": vendor, "bib_id": bib_id} for vendor, bib_id in orders
        ],
        lookup_responses=answers({"7": member_record()}, records_by_isbn),
    )


def test_days_to_member_copy(spark, log_dir):
    assert_rows(
        lookups.days_to_member_copy(spark, log_dir),
        (NOT_FOUND, date(2024, 1, 1), 2, 2, 2, 16, 16),
        (WEAK, date(2024, 1, 1), 1, 0, 0, None, None),
    )


def test_retry_worklist_counts_failures_since_last_successful_response(spark, log_dir):
    assert_rows(
        lookups.retry_worklist(spark, log_dir),
        ("isbn", "down", "invalid", 3, FETCHED[8], FETCHED[7]),
        ("isbn", "never", "failed", 2, FETCHED[11], None),
    )


def test_hourly_failure_rate_of_exactly_50_percent_is_not_an_outage(spark, log_dir):
    outage = at("02-01 08:00"), at("02-01 10:00"), 4, 3, 2
    assert_rows(lookups.lookup_outages(spark, log_dir), outage)


def test_repeat_lookup_is_redundant_on_day_29_but_not_on_day_30(spark, log_dir):
    assert_rows(
        lookups.redundant_lookups(spark, log_dir),
        ("isbn", date(2024, 1, 1), 6, 3, 2, 0.001875),
        ("isbn", date(2024, 2, 1), 6, 3, 0, 0.001875),
    )


def test_record_version_history(spark, log_dir):
    assert_rows(
        lookups.record_version_history(spark, log_dir).drop("id_kind"),
        ("up", 1, "", "", NOT_FOUND, FETCHED[1], FETCHED[3], 2),
        ("up", 2, "001", " ", WEAK, FETCHED[3], FETCHED[4], 1),
        ("up", 3, "001", " ", MEMBER, FETCHED[4], None, 1),
        ("late", 1, "", "", NOT_FOUND, FETCHED[5], FETCHED[6], 1),
        ("late", 2, "001", " ", MEMBER, FETCHED[6], None, 1),
        ("down", 1, "001", " ", WEAK, FETCHED[7], None, 1),
    )


def test_gap_of_exactly_30_minutes_ends_burst(spark, log_dir):
    assert_rows(
        streams.stream_lookup_bursts(spark, log_dir),
        ("isbn", "up", FETCHED[1], FETCHED[2], 2),
        ("isbn", "down", FETCHED[9], FETCHED[10], 2),
    )


def test_hourly_window_start_is_inclusive(spark, log_dir):
    assert_rows(
        streams.stream_lookup_health(spark, log_dir).where("day(hour_start) IN (1, 9)"),
        ("isbn", at("01-09 10:00"), 3, 1, 2, 0, 0, 0),
        ("isbn", at("02-01 08:00"), 1, 0, 0, 0, 1, 0),
        ("isbn", at("02-01 09:00"), 3, 0, 0, 1, 1, 1),
        ("isbn", at("02-01 12:00"), 2, 1, 0, 0, 1, 0),
    )


def test_streams_keep_latest_or_earliest_response(spark, log_dir):
    expected_record = "001", 6, FETCHED[6], FETCHED[7], " ", "PR6045", None
    assert_rows(streams.stream_record_store(spark, log_dir), expected_record)
    assert_rows(
        streams.stream_member_alerts(spark, log_dir), (1, "up", 4, FETCHED[4], "001", 1)
    )
    cache_df = streams.stream_cache_refresh(spark, log_dir).select(
        "isbn", "guess", "callno"
    )
    assert_rows(cache_df, ("up", MEMBER, "PR6045"), ("down", "", ""))


def test_vendor_copy_yield_counts_distinct_titles(spark, records_dir):
    yield_df = union_records.vendor_copy_yield(spark, records_dir)
    assert_rows(yield_df, ("A", 4, 3, 2, 1, 0.25), ("a", 1, 1, 1, 1, 1))


def test_null_and_empty_languages_are_grouped_separately(spark, records_dir):
    assert_rows(
        union_records.language_mismatch(spark, records_dir),
        ("eng", "eng", 1, 0.5, True),
        ("eng", "fre", 1, 0.5, False),
        (None, "eng", 1, 1, False),
        ("", "eng", 1, 1, False),
    )


def test_top_subject_headings_break_ties_by_code_point(spark, records_dir):
    assert_rows(
        union_records.top_subject_headings(spark, records_dir),
        ("eng", 1, "Orchards", 2),
        ("eng", 2, "Bees", 1),
        ("eng", 3, "apples", 1),
    )


def test_non_member_reasons_and_rule_variant_impact(spark, records_dir):
    assert_rows(
        union_records.non_member_reasons(spark, records_dir),
        (" ", "usable", False, True, 1),
        ("7", "unusable", False, False, 1),
        (" ", "usable", True, False, 1),
    )
    assert_rows(
        union_records.rule_variant_impact(spark, records_dir),
        ("documented_subjects", 6, 3, 3, 1, 1),
        ("allow_electronic", 6, 3, 4, 1, 0),
        ("any_call_number", 6, 3, 4, 1, 0),
        ("subject_required", 6, 3, 2, 0, 1),
    )


def test_field_usage_counts_values_and_records(spark, records_dir):
    assert_rows(
        union_records.marc_field_usage(spark, records_dir),
        ("local", "245", "a", 2, 1, 1 / 2, 4),
        ("union", "050", "a", 6, 6, 1, 6),
        ("union", "650", "a", 8, 3, 1 / 2, 9),
        ("union", "657", "a", 1, 1, 1 / 6, 4),
        ("union", "677", "a", 1, 1, 1 / 6, 5),
    )
