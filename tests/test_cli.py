"""Tests for the command-line interface."""

import json

import pytest

from shelfready.cli import get_all_jobs, main
from tests.support import bag


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_job(spark, awkward_dir, tmp_path):
    job_args = [
        "--profiles",
        "plain",
        "recap",
        "--run-date",
        "2024-03-05",
        "--no-look-up",
    ]
    path_args = ["--work-dir", f"{tmp_path}/work", "--output", f"{tmp_path}/out"]
    main(["daily_run", awkward_dir, *job_args, *path_args])
    summary_df = spark.read.parquet(f"{tmp_path}/out")
    assert set(bag(summary_df, "profile", "n_lookup")) == {("plain", 0), ("recap", 0)}
    assert len(list(tmp_path.glob("work/runs/20240305-*"))) == 1


def test_accepts_profile_definition_as_json(spark, awkward_dir, capsys):
    definition = {"profile": "spanish", "languages": ["spa"], "keep_rule": "all"}
    main(["custom_report", awkward_dir, "--definition", json.dumps(definition)])
    assert "|spanish|" in capsys.readouterr().out
