"""Tests that a multi-day backfill matches running each day sequentially."""

import shutil
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from shelfready.functions.dates import get_run_days
from shelfready.operators.cache import RESULT_DEFAULTS
from shelfready.plans.backfill import picklist_stays, run_backfill
from shelfready.plans.daily import daily_run
from shelfready.plans.sql import build_statements
from shelfready.sources.tables import Tables, get_column_names
from shelfready.sources.workspace import Workspace
from tests.support import (
    to_marcxml,
    assert_rows,
    bag,
    read_files_under,
    member_record,
    run_sql,
    make_catalog_tables,
    write_extract,
)

FIRST, LAST = date(2023, 3, 5), date(2024, 2, 4)


def fetch_rows_as_dicts(data_dir, query):
    columns, rows = run_sql(data_dir, query)
    return [dict(zip(columns, row)) for row in rows]


def is_kept(rule, guess, elvi):
    rule_results = {
        "all": True,
        "member_good_level": guess == "member" and elvi in ("I", "L", "4", " "),
        "member_or_not_full": guess == "member" or elvi != " ",
    }
    return rule_results.get(rule, guess == "member")


def reference_backfill(data_dir, max_age):
    """Compute the expected metrics and final cache day by day, starting from the extract's cache."""
    sql = build_statements()
    base_query = (
        f"FROM ({sql['select_candidates']}) JOIN report_profiles USING (profile)"
    )
    candidates = fetch_rows_as_dicts(data_dir, f"{base_query} ORDER BY bib_id")
    responses = fetch_rows_as_dicts(
        data_dir, f"FROM ({sql['judged_responses']}) ORDER BY fetched_at, response_id"
    )
    cache = {
        (e["item_id"], e["member_rule"]): e
        for e in fetch_rows_as_dicts(data_dir, "FROM lookup_cache")
    }

    def resolve_lookup(cache_key, isbn, day, latest_responses):
        checked_on = cache.get(cache_key, {}).get("checked_on")
        if checked_on and abs((day - checked_on).days) < max_age:
            return "cache"
        values = RESULT_DEFAULTS
        if isbn is not None:
            values = latest_responses.get(
                ("sn" if cache_key[1] == "dvd" else "isbn", isbn), {}
            )
            if values.get("outcome") not in ("record", "not_found", "failed"):
                return "unanswered"
            values = values | {
                "guess": values.get(f"guess_{cache_key[1]}", values["guess_general"])
            }
        key_fields = {"item_id": cache_key[0], "member_rule": cache_key[1]}
        cache[cache_key] = (
            values | key_fields | {"checked_on": day, "isbn": isbn or "none"}
        )
        return "lookup" if isbn else "no_isbn"

    metrics = Counter()
    for day in (FIRST + timedelta(n) for n in range((LAST - FIRST).days + 1)):
        latest_responses = {
            (r["id_kind"], r["identifier"]): r
            for r in responses
            if r["fetched_at"].date() <= day
        }
        sources = {}
        for row in candidates if 1 <= day.weekday() <= 5 else ():
            if row["create_date"] is None or row["create_date"].date() <= day:
                cache_key = row["item_id"], row["member_rule"]
                sources[cache_key] = sources.get(cache_key) or resolve_lookup(
                    cache_key, row["isbn"], day, latest_responses
                )
                entry = (
                    RESULT_DEFAULTS
                    if sources[cache_key] == "unanswered"
                    else cache[cache_key]
                )
                guess = entry["guess"] or ""
                elvi = entry["elvi"] or ""
                metric_names = [
                    "candidates",
                    sources[cache_key],
                    *["member"] * (guess == "member"),
                ]
                metric_names += ["picklist"] * is_kept(row["keep_rule"], guess, elvi)
                metrics.update(
                    (row["profile"], day, f"n_{name}") for name in metric_names
                )
    columns = get_column_names("lookup_cache")
    return metrics, Counter(tuple(map(entry.get, columns)) for entry in cache.values())


def read_outputs(spark, work_dir):
    workspace = Workspace(spark, str(work_dir))
    return bag(workspace.cache.read()), bag(workspace.history.entries())


@pytest.fixture(scope="module")
def unbroken(spark, awkward_dir, tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("replayed")
    return work_dir, bag(
        run_backfill(spark, awkward_dir, str(work_dir), first_day=FIRST)
    )


@pytest.mark.parametrize("max_age", [0, 4, 30])
def test_backfill_from_existing_cache_matches_reference(
    spark, awkward_dir, tmp_path, max_age
):
    workspace = Workspace(spark, str(tmp_path))
    workspace.adopt_cache(Tables(spark, awkward_dir))
    options = {"first_day": FIRST, "last_day": LAST, "max_age": max_age}
    rows = run_backfill(spark, awkward_dir, str(tmp_path), **options).collect()
    metrics = {
        (*row[:2], name): row[name] for row in rows for name in list(row.asDict())[2:]
    }
    assert len(rows) == 8 * len(get_run_days(FIRST, LAST))
    assert (+Counter(metrics), bag(workspace.cache.read())) == reference_backfill(
        awkward_dir, max_age
    )


def test_caches_errors_until_expiry_and_retries_unanswered_lookups(spark, tmp_path):
    fetches = [(3, None, None), (5, 503, None), (6, 200, to_marcxml(member_record()))]
    responses = [
        dict(
            response_id=day,
            identifier="1",
            fetched_at=datetime(2024, 1, day, 23),
            http_status=status,
        )
        | {"body": body}
        for day, status, body in fetches
    ]
    tables = make_catalog_tables({"bib_id": 1, "isbn": "1"})
    tables["mfhd_item"][0]["create_date"] = datetime(2024, 1, 3, 18)
    data_dir = write_extract(tmp_path, **tables, lookup_responses=responses)
    options = {
        "first_day": date(2024, 1, 1),
        "last_day": date(2024, 1, 10),
        "max_age": 2,
    }
    assert_rows(
        run_backfill(spark, data_dir, **options).selectExpr(
            "day(run_date)", "n_unanswered", "n_lookup", "n_cache", "n_picklist"
        ),
        (2, 0, 0, 0, 0),
        (3, 1, 0, 0, 0),
        (4, 1, 0, 0, 0),
        (5, 0, 1, 0, 0),
        (6, 0, 0, 1, 0),
        (9, 0, 1, 0, 1),
        (10, 0, 0, 1, 1),
    )


@pytest.mark.parametrize("max_age", [0, 4])
def test_picklist_stays_reconcile_with_daily_picklist_counts(
    spark, awkward_dir, max_age
):
    options = dict(first_day=FIRST, last_day=LAST, max_age=max_age)
    run_days = get_run_days(FIRST, LAST)
    intervals = picklist_stays(spark, awkward_dir, **options).collect()
    daily_counts = Counter()
    for interval in intervals:
        listed_days = [
            day
            for day in run_days
            if interval.listed_on <= day < (interval.dropped_on or date.max)
        ]
        assert len(listed_days) == interval.n_run_days > 0
        daily_counts.update(
            {(interval.profile, day): interval.n_rows for day in listed_days}
        )
    metrics = run_backfill(spark, awkward_dir, **options).collect()
    assert daily_counts == Counter({row[:2]: row.n_picklist for row in metrics})
    assert not {row[:3] for row in intervals} & {
        (*row[:2], row.dropped_on) for row in intervals
    }


def test_picklist_stays_span_rechecks_and_weekends_but_end_on_failed_lookup(
    spark, tmp_path
):
    member_xml = to_marcxml(member_record())
    fetches = [(3, 200, member_xml), (10, 503, None), (13, 200, member_xml)]
    responses = [
        dict(
            response_id=day,
            identifier="1",
            fetched_at=datetime(2024, 1, day),
            http_status=status,
        )
        | {"body": body}
        for day, status, body in fetches
    ]
    tables = make_catalog_tables({"bib_id": 1, "isbn": "1"})
    tables["report_profiles"].append({"profile": "everything", "keep_rule": "all"})
    data_dir = write_extract(tmp_path, **tables, lookup_responses=responses)
    options = {
        "first_day": date(2024, 1, 1),
        "last_day": date(2024, 1, 17),
        "max_age": 2,
    }
    assert_rows(
        picklist_stays(spark, data_dir, **options).selectExpr(
            "profile", "day(listed_on)", "day(dropped_on)", "n_run_days"
        ),
        ("english", 3, 11, 6),
        ("english", 13, None, 3),
        ("everything", 2, None, 12),
    )


def test_history_records_every_run_day_in_order(spark, unbroken):
    history_rows = (
        Workspace(spark, str(unbroken[0])).history.read().orderBy("run_seq").collect()
    )
    expected = sorted((f"{row[1]:%Y%m%d}", row[0], row[-1]) for row in unbroken[1])
    assert [
        (row.run_stamp, row.profile, row.n_items) for row in history_rows
    ] == expected


def test_resumed_backfill_matches_uninterrupted_backfill(
    spark, awkward_dir, unbroken, tmp_path, stopped_before
):
    def backfill(**options):
        return run_backfill(
            spark, awkward_dir, str(tmp_path), first_day=FIRST, **options
        )

    backfill(last_day=date(2023, 4, 23))
    with stopped_before("backfill/figures"):
        backfill()
    assert bag(backfill()) == unbroken[1]
    assert read_outputs(spark, tmp_path) == read_outputs(spark, unbroken[0])

    files_before = read_files_under(tmp_path)
    assert bag(backfill()) == unbroken[1]
    with pytest.raises(ValueError, match="the cache is past 2023-03-07"):
        backfill(max_age=7)
    assert read_files_under(tmp_path) == files_before


def test_daily_run_continues_from_backfill_state(
    spark, awkward_dir, unbroken, tmp_path
):
    day = date(2024, 2, 8)
    backfill_dir, daily_dir = (
        str(shutil.copytree(unbroken[0], tmp_path / name)) for name in "ab"
    )
    backfill_df = run_backfill(
        spark, awkward_dir, backfill_dir, first_day=day, last_day=day
    )
    daily_df = daily_run(spark, awkward_dir, daily_dir, run_date=day)
    assert bag(backfill_df.drop("run_date")) == bag(daily_df.drop("history_added"))
    assert read_outputs(spark, backfill_dir)[0] == read_outputs(spark, daily_dir)[0]


def test_job_count_is_independent_of_date_range_and_responses_are_parsed_once(
    spark, awkward_dir, parsed_ids
):
    sc, job_counts = spark.sparkContext, []
    for first_day in (date(2024, 1, 30), date(2022, 1, 1)):
        parsed_ids.clear()
        sc.setLocalProperty("spark.jobGroup.id", str(first_day))
        run_backfill(spark, awkward_dir, first_day=first_day)
        sc.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(str(first_day))))
        assert set(parsed_ids.values()) == {1}
    # Allow some tolerance: AQE may add or omit a broadcast depending on which join side finishes first.
    assert 0 < job_counts[1] < 1.2 * job_counts[0]
