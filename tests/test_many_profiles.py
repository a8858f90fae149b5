"""Tests for history and trend output partitioned by a high-cardinality profile column."""

from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from shelfready.cluster import range_partition_for_write
from shelfready.sources.csv_dialect import WRITE_OPTIONS
from shelfready.sources.files import Folder
from shelfready.sources.history_files import write_series
from shelfready.sources.history_log import HistoryLog
from shelfready.sources.tables import SCHEMAS, create_small_table
from shelfready.sources.versioned import VersionedTable
from tests.support import assert_rows, bag

# Synthetic strings that need escaping in a partition directory name or quoting in a CSV field.
TEXTS = [
    "plain",
    "",
    " ",
    "a/b",
    "..",
    "50% = #1?",
    'say "so", \\',
    "un\r\nlisted ",
    "Ünï",
]


@pytest.fixture(params=["mounted disk", "other store"])
def any_store(request, monkeypatch, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    if request.param == "other store":
        monkeypatch.setattr(Folder, "mounted_path", lambda _: None)


def lines(spark, *rows):
    return create_small_table(spark, SCHEMAS["count_history"], rows)


def read_series_files(output_dir, header):
    series = defaultdict(bytes)
    for path in sorted(Path(output_dir).glob("*/*.csv")):
        assert path.read_bytes().startswith(header)
        series[path.parent.name] += path.read_bytes().removeprefix(header)
    return series


def test_write_series_overwrites_and_matches_spark_csv_output(
    spark, tmp_path, any_store
):
    schema = "run_seq bigint, profile string, run_date date, x double, note string"
    pairs = enumerate(
        (profile, note) for profile in [None, *TEXTS] for note in [None, *TEXTS]
    )
    rows = [
        (n, profile, date(2024, 1, 2), n / 7000, note) for n, (profile, note) in pairs
    ]
    points_df = create_small_table(spark, schema, reversed(rows))
    write_series(
        create_small_table(spark, schema, [(1, "gone", None, None, None)]),
        f"{tmp_path}/own",
    )
    write_series(points_df, f"{tmp_path}/own")
    writer = range_partition_for_write(
        points_df, "profile", "run_seq"
    ).write.partitionBy("profile")
    writer.options(**WRITE_OPTIONS).csv(f"{tmp_path}/spark", header=True)

    header = b"run_seq,run_date,x,note\n"
    actual = read_series_files(tmp_path / "own", header)
    assert len(actual) == len(TEXTS) and actual == read_series_files(
        tmp_path / "spark", header
    )
    assert (tmp_path / "own/_SUCCESS").exists()


def test_version_partitions_contain_all_rows(spark, tmp_path, any_store):
    rows = [(n, TEXTS[n % len(TEXTS)], "20240102", n or None) for n in range(100)]
    log = HistoryLog(Folder(spark, tmp_path))
    log.add(lines(spark, *rows), "run")
    assert_rows(log.read(), *rows)
    partitioned_df = spark.read.parquet(f"{tmp_path}/version=1").fillna({"profile": ""})
    assert bag(partitioned_df, *log.entries().columns) == bag(log.entries())


def test_history_without_packed_files_supports_upsert_and_compaction(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    legacy_table = VersionedTable(
        folder, SCHEMAS["count_history"], partition_by=["profile"]
    )
    legacy_table.replace(lines(spark, (1, "a", "20240102", 1), (2, "", "20240102", 2)))
    log = HistoryLog(folder)
    log.add(lines(spark, (1, "a", "20240102", 5), (3, "b", "20240103", 3)), "run")
    expected = (1, "a", "20240102", 5), (2, "", "20240102", 2), (3, "b", "20240103", 3)
    assert_rows(log.read(), *expected)
    log.table.compact()
    assert_rows(log.read(), *expected)
