import os
from collections import Counter
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfready.cluster import create_session_builder
from shelfready.operators import responses
from shelfready.sources.files import Folder
from tests import awkward
from tests.support import write_extract


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose jobs whose results depend on the session time zone.
    session = (
        create_session_builder("shelfready tests")
        .master("local[*]")
        .config("spark.driver.memory", "2g")
        # Use small pages, just under 2 MB, so that a page plus its header fills whole G1 regions.
        .config("spark.buffer.pageSize", "2047k")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder with the sample extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with the sample extracts", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing so that small inputs span many tasks, as large ones would."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )


@pytest.fixture
def stopped_before(monkeypatch):
    """Return a context manager that lets ``after`` commits to a table succeed, then fails one."""

    @contextmanager
    def inject_commit_failure(table, after=0):
        original_mark = Folder.mark
        commit_counter = count()

        def mark_or_fail(folder, name):
            if (
                folder.path.endswith(f"/{table}/_commits")
                and next(commit_counter) >= after
            ):
                raise InterruptedError("stopped on purpose")
            original_mark(folder, name)

        expected_errors = InterruptedError, StreamingQueryException
        with monkeypatch.context() as patch, pytest.raises(
            expected_errors, match="stopped on purpose"
        ):
            patch.setattr(Folder, "mark", mark_or_fail)
            yield

    return inject_commit_failure


@pytest.fixture
def parsed_ids(monkeypatch):
    """Count how many times each response ID is passed to the parser during the test."""
    parse_counts = Counter()
    original_parse = responses.parsed

    def count_and_parse(df, *args):
        parse_counts.update(
            row.response_id for row in df.select("response_id").collect()
        )
        return original_parse(df, *args)

    monkeypatch.setattr(responses, "parsed", count_and_parse)
    return parse_counts
