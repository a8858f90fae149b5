"""Tests for the count history reports against hand-computed results."""

from datetime import date

import pytest

from shelfready.plans import history
from shelfready.plans.daily import daily_run
from shelfready.plans.streams import stream_history_append
from tests.support import assert_rows, write_extract

SATURDAY = date(2023, 9, 30)
TUESDAY = date(2023, 10, 3)
THURSDAY = date(2023, 10, 5)
JAN_30 = date(2024, 1, 30)
JAN_31 = date(2024, 1, 31)
FEB_1 = date(2024, 2, 1)
LONG_AGO = date(2023, 1, 3)


def lines(**series):
    points = [
        (profile, *point) for profile, points in series.items() for point in points
    ]
    columns = "run_seq", "profile", "run_stamp", "n_items"
    return [dict(zip(columns, (n, *point))) for n, point in enumerate(points, start=1)]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    valid_points = [
        ("20230930", 10),
        ("20231003", 20),
        ("20231003", 30),
        ("20240130", 50),
    ]
    late_or_invalid_points = [
        ("20231005", 40),
        ("Date", 1),
        ("20240230", 1),
        ("20240131", None),
    ]
    history_rows = lines(
        a=valid_points + late_or_invalid_points,
        flat=[("20240131", 0), ("20240201", 0)],
        zero=[("20230103", 0)] * 2,
    )
    return write_extract(tmp_path_factory.mktemp("history"), count_history=history_rows)


def test_trend_extent_ends_with_last_appended_row(spark, data_dir):
    assert_rows(
        history.trend_extent(spark, data_dir),
        ("a", 5, SATURDAY, JAN_30, 10, 50, THURSDAY, 40),
        ("flat", 2, JAN_31, FEB_1, 0, 0, FEB_1, 0),
        ("zero", 2, LONG_AGO, LONG_AGO, 0, 0, LONG_AGO, 0),
    )


def test_sparklines_are_normalized_per_series(spark, data_dir):
    assert_rows(
        history.picklist_trends(spark, data_dir).select(
            "run_seq", "x", "y", "is_latest"
        ),
        (1, 0, 0, False),
        (2, 3 / 122, 0.25, False),
        (3, 3 / 122, 0.5, False),
        (4, 1, 1, False),
        (5, 5 / 122, 0.75, True),
        (9, 0, 0, False),
        (10, 1, 0, True),
        (11, 0, 0, False),
        (12, 0, 0, True),
    )


def test_quarterly_report_uses_last_run_per_day(spark, data_dir):
    assert_rows(
        history.history_quarterly(spark, data_dir),
        ("a", date(2023, 7, 1), 1, 10, 10, None, 1),
        ("a", date(2023, 10, 1), 2, 35, 40, 30, 1),
        ("a", date(2024, 1, 1), 1, 50, 50, 10, 1),
        ("flat", date(2024, 1, 1), 2, 0, 0, None, 0),
        ("zero", date(2023, 1, 1), 1, 0, 0, None, None),
    )


def test_missed_runs_exclude_sunday_and_monday(spark, data_dir):
    assert_rows(
        history.history_missed_runs(spark, data_dir),
        ("a", TUESDAY, THURSDAY, 1),
        ("a", THURSDAY, JAN_30, 2 + 16 * 5),
        ("a", JAN_30, None, 2),
        ("zero", LONG_AGO, None, 56 * 5 + 2),
    )


def test_picklist_index_shows_latest_run_date(spark, data_dir):
    assert_rows(
        history.picklist_index(spark, data_dir),
        ("a", "01/30/2024", 50, 10, 2),
        ("flat", "02/01/2024", 0, 0, 0),
        ("zero", "01/03/2023", 0, None, 282),
    )


def test_stream_deduplicates_rows_keeping_lowest_run_seq(spark, data_dir):
    stored_df = stream_history_append(spark, data_dir)
    assert_rows(
        stored_df.select("run_seq"), *((n,) for n in (1, 2, 3, 4, 5, 9, 10, 11))
    )


def test_jump_requires_change_of_at_least_5_and_over_25_percent(spark, tmp_path):
    def make_daily_series(*counts):
        return [(f"202401{day:02}", count) for day, count in enumerate(counts, start=1)]

    history_rows = lines(
        big=make_daily_series(*[20] * 5, 25, 26),
        small=make_daily_series(*[4] * 5, 8, 9),
        new=make_daily_series(0, 100),
    )
    assert_rows(
        history.history_jumps(
            spark, write_extract(tmp_path, count_history=history_rows)
        ),
        ("big", date(2024, 1, 7), 26, 20, 6),
        ("small", date(2024, 1, 7), 9, 4, 5),
    )


def test_forecast_is_clamped_at_zero(spark, tmp_path):
    counts = {"up": (10, 12), "down": (10, 5), "flat": (7, 7), "single": (3,)}
    history_rows = lines(
        **{
            profile: zip(("20240131", "20240201"), values)
            for profile, values in counts.items()
        }
    )
    assert_rows(
        history.picklist_count_forecast(
            spark, write_extract(tmp_path, count_history=history_rows)
        ),
        ("up", 2, 2, 72),
        ("down", 2, -5, 0),
        ("flat", 2, 0, 7),
    )
