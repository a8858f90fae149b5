"""Tests for behavior shared by all corpus jobs."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from shelfready.cli import discover_jobs, main
from shelfready.llm import jobs
from shelfready.llm.superminhash import shingle_sets
from tests.support import bag


def test_cli_exposes_all_jobs(spark, sample_dir, tmp_path):
    assert len(discover_jobs(jobs)) == 17
    options = [
        "--weights",
        '{"src3": 1}',
        "--epochs",
        "0.1",
        "--output",
        f"{tmp_path}/out",
    ]
    main(["source_mixture", sample_dir, *options], discover_jobs(jobs))
    assert set(bag(spark.read.parquet(f"{tmp_path}/out"), "source")) == {("src3",)}


def test_pickled_task_runs_without_package_installed(tmp_path):
    payload = cloudpickle.dumps(shingle_sets)
    script = (
        "import pickle, sys, pyarrow; sys.modules['shelfready'] = None;"
        "print(pickle.load(sys.stdin.buffer)(pyarrow.array(['a b c']), 2).sizes)"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path
    )
    assert stdout.strip() == b"[2]"


@pytest.mark.parametrize(
    "job",
    [
        jobs.repeated_line_report,
        jobs.source_mixture,
        jobs.nearest_neighbours,
        jobs.stored_token_report,
        jobs.packing_report,
    ],
)
def test_recomputes_same_result_after_shuffle_output_loss(spark, sample_dir, job):
    result = job(spark, sample_dir)
    expected = sorted(result.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result.collect()) == expected
