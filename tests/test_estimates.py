"""Tests for approximate aggregations and sampling against exact results."""

from collections import Counter

import pytest

from shelfready.operators.picklists import sample_picklists
from shelfready.plans.backlog import approx_backlog_age_quantiles
from shelfready.plans.lookups import approx_distinct_lookups, frequent_identifiers
from shelfready.plans.picklists import picklist_review_sample
from shelfready.plans.sql import build_statements
from shelfready.sources.tables import create_small_table
from tests.support import bag, run_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        """SELECT id_kind, date_trunc('month', fetched_at)::DATE AS month_start, count(*),
                  count(DISTINCT identifier), count(DISTINCT identifier) FILTER (http_status = 200)
           FROM lookup_responses GROUP BY id_kind, ROLLUP (month_start)""",
    )
    estimates = {
        row[:3]: row[3:] for row in approx_distinct_lookups(spark, data_dir).collect()
    }
    assert estimates == {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2) for row in exact_rows
    }


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        f"""SELECT language_code, list(DATE '2024-02-01' - create_date::DATE)
            FROM (SELECT DISTINCT language_code, item_id, create_date
                  FROM ({build_statements()["waiting_items"]}) WHERE create_date IS NOT NULL)
            GROUP BY language_code""",
    )
    rows_by_language = {
        row[0]: row for row in approx_backlog_age_quantiles(spark, data_dir).collect()
    }
    assert len(rows_by_language) == len(exact_rows)
    for language, ages in exact_rows:
        assert rows_by_language[language].n_items == len(ages)
        for quantile, estimate in zip(
            (0.5, 0.9, 0.99), rows_by_language[language][2:], strict=True
        ):
            assert estimate in ages
            assert sum(age < estimate for age in ages) <= (quantile + 0.005) * len(ages)
            assert sum(age <= estimate for age in ages) >= (quantile - 0.005) * len(
                ages
            )


def test_finds_all_frequent_identifiers_with_exact_counts(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        """SELECT id_kind, identifier, count(*) AS n, sum(n) OVER () AS total
           FROM lookup_responses GROUP BY id_kind, identifier QUALIFY 1000 * n > total""",
    )
    assert bag(frequent_identifiers(spark, data_dir)) == Counter(exact_rows)


def test_samples_are_drawn_from_their_picklists(spark, data_dir):
    picklists_query = build_statements()["build_picklists"]
    items_query = f"SELECT profile, list(DISTINCT item_id) FROM ({picklists_query}) GROUP BY profile"
    _, exact_rows = run_sql(data_dir, items_query)
    sample = picklist_review_sample(spark, data_dir).collect()
    for profile, items in exact_rows:
        profile_sample, size = [row for row in sample if row.profile == profile], min(
            20, len(items)
        )
        assert sorted(row.draw_no for row in profile_sample) == list(range(1, size + 1))
        assert len({row.item_id for row in profile_sample} & set(items)) == size
        assert {(row.n_items, row.weight) for row in profile_sample} == {
            (len(items), len(items) / size)
        }


def test_sampling_is_uniform_and_ignores_row_order_and_duplicates(spark):
    rows = [(str(profile), item) for profile in range(500) for item in range(10)]
    duplicated_rows = [*reversed(rows), *(row for row in rows * 5 if row[1] == 0)]
    first_df, second_df = (
        sample_picklists(
            create_small_table(spark, "profile string, item_id int", data),
            size=2,
            seed=42,
        )
        for data in (rows, duplicated_rows)
    )
    assert bag(first_df) == bag(second_df)
    assert all(70 < bag(first_df, "item_id")[item,] < 130 for item in range(10))
