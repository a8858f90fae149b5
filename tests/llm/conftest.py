import pytest

from tests.llm.support import EDGE_CASE_ROWS, write_corpus


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd"), documents=EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"))
