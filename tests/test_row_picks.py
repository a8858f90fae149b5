"""Tests that only the selected responses are parsed, regardless of log size."""

from collections import Counter

import pytest

from shelfready.operators.responses import current
from shelfready.operators.row_picks import transform_selected_rows, with_row_addresses
from shelfready.plans.sql import build_statements
from shelfready.sources.tables import Tables
from tests.support import bag, run_sql


@pytest.mark.parametrize("shape", ["scan", "passes", "union", "distinct"])
def test_parses_only_selected_response_bodies(
    spark, awkward_dir, tmp_path, monkeypatch, parsed_ids, shape
):
    monkeypatch.setattr("shelfready.operators.skew._BITMAP_WORDS", 1)
    log_df = Tables(spark, awkward_dir).lookup_responses
    if shape == "passes":
        monkeypatch.setattr("shelfready.operators.row_picks._BITMAPS_PER_PASS", 2)
        log_df.repartition(5).write.parquet(f"{tmp_path}/a log")
        log_df = spark.read.parquet(f"{tmp_path}/a log")
    log_df = {
        "union": log_df.union(log_df),
        "distinct": log_df.repartition(5).distinct(),
    }.get(shape, log_df)
    expected_sql = (
        f"SELECT response_id, outcome FROM ({build_statements()['record_features']})"
    )
    expected = Counter(run_sql(awkward_dir, expected_sql)[1])
    assert bag(current(log_df, "outcome"), "response_id", "outcome") == expected
    assert parsed_ids == Counter(response_id for response_id, _ in expected)


def test_selects_rows_when_pass_boundary_splits_a_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shelfready.operators.row_picks._BITMAPS_PER_PASS", 3)
    spark.range(200_000, numPartitions=2).write.parquet(f"{tmp_path}/rows")
    source_df = with_row_addresses(
        spark.read.parquet(f"{tmp_path}/rows").where("id % 2 = 0")
    )
    selected_df = transform_selected_rows(
        source_df, source_df.where("id % 7 = 0"), lambda df: df
    )
    assert bag(selected_df) == Counter((n,) for n in range(0, 200_000, 14))
