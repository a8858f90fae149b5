"""Tests that streaming output is independent of arrival order, batching and restarts."""

import random
import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfready.plans import streams
from shelfready.plans.sql import build_statements
from shelfready.rules import RULES_SETTING
from shelfready.sources.tables import SCHEMAS, Tables, create_small_table
from shelfready.sources.versioned import VersionedTable
from shelfready.sources.workspace import Workspace
from shelfready.streaming import counts, records
from shelfready.streaming.job import StreamJob
from tests.support import (
    answers,
    assert_matches_sql,
    assert_rows,
    bag,
    read_files_under,
    member_record,
    run_sql,
    make_catalog_tables,
    write_extract,
)

SOURCES = {
    "stream_cache_refresh": "lookup_responses",
    "stream_record_store": "lookup_responses",
    "stream_member_alerts": "lookup_responses",
    "stream_lookup_health": "lookup_responses",
    "stream_lookup_bursts": "lookup_responses",
    "stream_backlog_counts": "item_status",
    "stream_history_append": "count_history",
}


def deliver_in_batches(source_dir, data_dir, table):
    """Copy an extract, writing `table` in random order as three files and yielding after each."""
    filename = f"{table}.parquet"
    shutil.copytree(source_dir, data_dir, ignore=lambda *_: [filename])
    (data_dir / filename).mkdir()
    rows = pq.read_table(f"{source_dir}/{filename}")
    permutation = random.Random(2).sample(range(len(rows)), len(rows))
    for part in range(3):
        pq.write_table(
            rows.take(permutation[part::3]), data_dir / filename / f"{part}.parquet"
        )
        yield


@pytest.mark.parametrize("name", SOURCES)
def test_output_matches_sql_after_late_data_crash_and_replay(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    def run_stream():
        return getattr(streams, name)(
            spark, str(tmp_path / "extract"), str(tmp_path / "work")
        )

    def crash_after_write(job):
        def write_then_fail(batch_df, batch_id):
            job.store(batch_df, batch_id)
            raise InterruptedError

        StreamJob(
            job.folder, job.rows, write_then_fail, job.table
        ).start().awaitTermination()

    batches = deliver_in_batches(awkward_dir, tmp_path / "extract", SOURCES[name])
    next(batches)
    run_stream()
    next(batches)
    with monkeypatch.context() as patch:
        patch.setattr(StreamJob, "catch_up", crash_after_write)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            run_stream()
    next(batches)
    assert_matches_sql(run_stream(), awkward_dir, build_statements()[name])


@pytest.mark.parametrize(
    "name", [name for name in SOURCES if SOURCES[name] == "lookup_responses"]
)
def test_small_micro_batch_writes_few_rows(spark, data_root, tmp_path, name):
    data_dir = tmp_path / "extract"
    work_dir = tmp_path / "work"
    filename = "lookup_responses.parquet"
    (data_dir / filename).mkdir(parents=True)
    for table in SCHEMAS.keys() - {"lookup_responses"}:
        shutil.copy(data_root / f"sf0.01/{table}.parquet", data_dir)
    responses = pq.read_table(data_root / "sf0.01" / filename)
    row_totals = []
    for part, batch in enumerate([responses[:-5], responses[-5:]]):
        pq.write_table(batch, data_dir / filename / f"{part}.parquet")
        getattr(streams, name)(spark, str(data_dir), str(work_dir))
        row_totals.append(
            sum(pq.read_metadata(file).num_rows for file in work_dir.rglob("*.parquet"))
        )
    assert row_totals[1] - row_totals[0] < row_totals[0] / 10


@pytest.mark.parametrize(
    ("name", "n_tables"),
    [
        ("stream_cache_refresh", 2),
        ("stream_member_alerts", 1),
        ("stream_backlog_counts", 2),
    ],
)
def test_small_micro_batch_reads_few_files(
    spark, data_root, tmp_path, settings, monkeypatch, name, n_tables
):
    settings({"spark.sql.files.maxRecordsPerFile": "8"})
    sample_dir = data_root / "sf0.01"
    filename = f"{SOURCES[name]}.parquet"
    data_dir = tmp_path / "extract"
    scan_ratios = []
    original_look_up = VersionedTable.look_up
    (data_dir / filename).mkdir(parents=True)
    for table in SCHEMAS.keys() - {SOURCES[name]}:
        shutil.copy(sample_dir / f"{table}.parquet", data_dir)

    def spy_on_look_up(table, *args, **kwargs):
        df = original_look_up(table, *args, **kwargs)
        table_files = set(table.read().inputFiles())
        scan_ratios.append(
            len(table_files.intersection(df.inputFiles())) / len(table_files)
        )
        return df

    monkeypatch.setattr(VersionedTable, "look_up", spy_on_look_up)
    rows = pq.read_table(sample_dir / filename)
    permutation = random.Random(3).sample(range(len(rows)), len(rows))
    for part, indices in enumerate([permutation[5:], permutation[:5]]):
        pq.write_table(rows.take(indices), data_dir / filename / f"{part}.parquet")
        scan_ratios.clear()
        result_df = getattr(streams, name)(spark, str(data_dir), f"{tmp_path}/work")
    assert len(scan_ratios) == n_tables and all(
        0 < ratio < 0.2 for ratio in scan_ratios
    )
    assert_matches_sql(result_df, sample_dir, build_statements()[name])


@pytest.mark.parametrize("name", ["stream_member_alerts", "stream_backlog_counts"])
def test_restart_does_not_reread_unchanged_catalog(spark, awkward_dir, tmp_path, name):
    args = spark, f"{tmp_path}/extract", f"{tmp_path}/work"
    catalog_cache_dir = (
        tmp_path / "work/streams" / name.removeprefix("stream_") / "catalog"
    )
    batches = deliver_in_batches(awkward_dir, tmp_path / "extract", SOURCES[name])
    next(batches)
    getattr(streams, name)(*args)
    before = read_files_under(catalog_cache_dir)

    # Zero the files but preserve size and mtime, so they look unchanged and any read fails.
    for table in ("bib_text", "mfhd_item"):
        path = tmp_path / f"extract/{table}.parquet"
        original = f"{awkward_dir}/{table}.parquet"
        path.write_bytes(bytes(path.stat().st_size))
        shutil.copystat(original, path)
    list(batches)
    assert_matches_sql(
        getattr(streams, name)(*args), awkward_dir, build_statements()[name]
    )
    assert before and read_files_under(catalog_cache_dir) == before


def test_restart_picks_up_changed_extract_rules_and_table_overrides(
    spark, tmp_path, settings
):
    def write_catalog(*bib_ids):
        catalog = make_catalog_tables(*({"bib_id": n, "isbn": str(n)} for n in bib_ids))
        catalog["item_status"] = [
            {"item_id": n, "item_status": 22 + (n > 2)} for n in bib_ids
        ]
        write_extract(tmp_path / "next", **catalog)
        shutil.copytree(
            tmp_path / "next",
            data_dir,
            ignore=lambda *_: [filename],
            dirs_exist_ok=True,
        )

    def append_response_and_get_alerts(isbn, **overrides):
        (response,) = answers({isbn: member_record()})
        row = int(isbn), "isbn", isbn, 200, None, response["body"], datetime(2024, 1, 9)
        response_df = create_small_table(spark, SCHEMAS["lookup_responses"], [row])
        response_df.write.parquet(f"{data_dir}/{filename}", mode="append")
        tables = Tables(spark, data_dir, **overrides)
        workspace = Workspace(spark, f"{tmp_path}/work")
        return records.member_alerts(tables, workspace).catch_up().select("bib_id")

    data_dir = f"{tmp_path}/extract"
    filename = "lookup_responses.parquet"
    write_catalog(1)
    assert_rows(append_response_and_get_alerts("1"), (1,))
    write_catalog(1, 2, 3, 4)
    assert_rows(append_response_and_get_alerts("2"), (1,), (2,))
    settings({RULES_SETTING: '{"in_process_status": 23}'})
    assert_rows(append_response_and_get_alerts("3"), (1,), (2,), (3,))
    corrected_df = Tables(spark, data_dir).bib_text.replace("4", "5", "isbn")
    assert_rows(
        append_response_and_get_alerts("5", bib_text=corrected_df),
        (1,),
        (2,),
        (3,),
        (4,),
    )


def test_running_stream_picks_up_new_files(spark, awkward_dir, tmp_path):
    batches = deliver_in_batches(awkward_dir, tmp_path / "extract", "count_history")
    next(batches)
    job = counts.history_lines(
        Tables(spark, str(tmp_path / "extract")), Workspace(spark)
    )
    query = job.start(every="100 milliseconds")
    try:
        for _ in batches:
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        job.table.read(), awkward_dir, build_statements()["stream_history_append"]
    )


def test_record_store_quarantines_invalid_responses(spark, awkward_dir, tmp_path):
    streams.stream_record_store(spark, awkward_dir, str(tmp_path))
    triage_sql = build_statements()["response_triage"]
    invalid_sql = f"SELECT response_id FROM ({triage_sql}) WHERE outcome = 'invalid'"
    stored_df = spark.read.parquet(f"{tmp_path}/streams/record_store/quarantine")
    assert bag(stored_df, "response_id") == dict.fromkeys(
        run_sql(awkward_dir, invalid_sql)[1], 1
    )
