"""Tests for the text, ISBN and date functions. Malformed bytes and numbers are synthetic."""

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from shelfready.functions import dates, isbn, text
from shelfready.operators.catalog_quality import with_isbn_validation
from shelfready.sources.tables import create_small_table


def apply(spark, function, values, data_type="string"):
    df = create_small_table(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", function(F.col("value"))).collect())


def test_first_token(spark):
    cases = {
        "012X (pbk.)": "012X",
        "1-2\tv": "1-2",
        "1\u00a02": "1\u00a02",
        " 1": None,
        "": None,
    }
    assert apply(spark, text.first_token, cases) == cases


def test_repair_utf8_keeps_only_valid_characters(spark):
    rng = random.Random(3)
    fragments = [
        *(c.encode() for c in "aé書😀\ufffd"),
        b"\xc3",
        b"\xed\xa0\x80",
        b"\xf0\x9f",
        b"\x80",
    ]
    values = [
        b"".join(rng.choices(fragments, k=6))[: rng.randint(0, 12)] for _ in range(500)
    ]
    expected = {
        value: value.decode(errors="ignore").replace("\ufffd", "") for value in values
    }
    assert apply(spark, text.repair_utf8, values, "binary") == expected


def test_strips_delimiters_in_single_pass(spark):
    cases = {"A ‡ B": "AB", "A ‡ ‡ B": "A‡ B", "A‡B": "A‡B", None: None}
    assert apply(spark, text.strip_delimiters, cases) == cases


def test_looks_numeric(spark):
    cases = {
        "080442957X": True,
        "0-3": True,
        "12xx": False,
        "cloth:": False,
        "1:": False,
    }
    assert apply(spark, isbn.looks_numeric, cases) == cases


def test_isbn_validation_states(spark):
    cases = {
        "0306406152 (pbk.)": ("valid", "9780306406157", False),
        "0-8044-2957-x": ("valid", "9780804429573", True),
        " 9780306406157": ("valid", "9780306406157", True),
        "9780306406158": ("bad_check", None, False),
        "1234567890123": ("malformed", None, False),
        "0000000000": ("dummy", None, False),
        None: ("missing", None, False),
    }
    validated_df = with_isbn_validation(
        create_small_table(spark, "isbn string", [(raw_isbn,) for raw_isbn in cases])
    )
    assert {row.isbn: row[1:] for row in validated_df.collect()} == cases


def test_parse_stamp_accepts_only_valid_yyyymmdd_dates(spark):
    invalid_stamps = [
        "20230229",
        "2024-02-01",
        "2024021",
        "20240201\n",
        "00000101",
        "Date",
        None,
    ]
    cases = {"20240229": date(2024, 2, 29), **dict.fromkeys(invalid_stamps)}
    assert apply(spark, dates.parse_stamp, cases) == cases


def test_years_are_floored(spark):
    cases = {364: 0, 365: 1, 730: 2, -1: -1}
    assert apply(spark, dates.whole_years, cases, "int") == cases


def test_run_days_are_tuesday_to_saturday(spark):
    days = [date(1969, 12, 20) + timedelta(n) for n in range(40)]
    run_day_counts = apply(spark, dates.run_days_through, days, "date")
    next_run = apply(spark, dates.next_run_day, days, "date")
    for day in days[1:]:
        days_until_run = {"Sunday": 2, "Monday": 1}.get(f"{day:%A}", 0)
        assert next_run[day] == day + timedelta(days_until_run)
        assert run_day_counts[day] - run_day_counts[day - timedelta(1)] == (
            days_until_run == 0
        )
