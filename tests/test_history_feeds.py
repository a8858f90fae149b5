"""Tests for merging legacy files, reported counts and the daily run into one history."""

import csv
import random
from datetime import date

import pytest

from shelfready.plans.history import publish_history, update_history
from shelfready.plans.streams import stream_history_append
from shelfready.sources.tables import SCHEMAS, create_small_table
from shelfready.sources.workspace import Workspace
from tests.support import (
    assert_rows,
    bag,
    read_files_under,
    make_catalog_tables,
    write_extract,
)

POINTS = [
    ("english", date(2024, 1, 12), 4, "import", 1, 1 / 3, 1.0, False),
    ("english", date(2024, 1, 2), 2, "import", 2, 0.0, 0.5, False),
    ("english", date(2024, 1, 22), 3, "stream", 3, 2 / 3, 0.75, False),
    ("english", date(2024, 1, 12), 1, "stream", 4, 1 / 3, 0.25, False),
    ("english", date(2024, 2, 1), 0, "run", 5, 1.0, 0.0, True),
    ("un\nlisted", date(2024, 1, 2), 9, "import", 1, 0.0, 0.0, True),
]


def append_count_history(spark, data_dir, *rows):
    df = create_small_table(spark, SCHEMAS["count_history"], rows)
    df.write.parquet(f"{data_dir}/count_history.parquet", mode="append")


@pytest.fixture
def feed_all(spark, tmp_path):
    (tmp_path / "old").mkdir()
    legacy_lines = (
        "Date,Count,Hold",
        "20240112,4,english",
        "20240102,2,english",
        "20240112,4,english",
    )
    (tmp_path / "old/english.csv").write_text("\n".join(legacy_lines))
    (tmp_path / "old/other.csv").write_text('20240102,9,"un\nlisted"\n')
    counts = [
        (9, "20240112", 1),
        (1, "20240102", 2),
        (5, "20240122", 3),
        (7, "20240230", 3),
    ]
    append_count_history(
        spark, tmp_path, *((seq, "english", stamp, n) for seq, stamp, n in counts)
    )
    data_dir = write_extract(
        tmp_path / "extract", **make_catalog_tables({"bib_id": 1, "isbn": "1"})
    )
    feeds = {"old_files": f"{tmp_path}/old", "reported_dir": str(tmp_path)}
    return lambda: update_history(spark, data_dir, f"{tmp_path}/work", **feeds)


def test_feeds_are_resumable_and_idempotent(spark, tmp_path, feed_all, stopped_before):
    for n_writes in (0, 1, 1):
        with stopped_before("work/history", after=n_writes):
            feed_all()
    assert_rows(feed_all(), *POINTS)
    workspace = Workspace(spark, f"{tmp_path}/work")
    assert workspace.history.entries().count() == len(POINTS)
    assert bag(workspace.published("quarantine/history_lines"), "run_stamp") == {
        ("Date",): 1
    }
    files = sorted(tmp_path.glob("work/trends/profile=english/*.csv"))
    series = [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert [(row["point_no"], row["n_items"]) for row in series] == list(
        zip("12345", "42310")
    )

    files_before = read_files_under(tmp_path / "work/history")
    append_count_history(
        spark, tmp_path, (20, "english", "20240122", 3), (21, "english", "20240201", 0)
    )
    assert_rows(feed_all(), *POINTS)
    assert read_files_under(tmp_path / "work/history") == files_before


def test_history_points_are_independent_of_micro_batch_boundaries(spark, tmp_path):
    for batch in ([(5, 50), (6, 60)], [(2, 60), (4, 40), (7, 50)]):
        append_count_history(
            spark,
            tmp_path,
            *((seq, "p", "20240102", n_items) for seq, n_items in batch),
        )
        stream_history_append(spark, str(tmp_path), f"{tmp_path}/work")
    points_df = publish_history(spark, f"{tmp_path}/work")
    assert_rows(points_df.select("point_no", "n_items"), (1, 60), (2, 40), (3, 50))
    assert Workspace(spark, f"{tmp_path}/work").history.read().count() == 3
