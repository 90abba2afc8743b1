import os
from pathlib import Path

import pytest

from emberfit.runtime import build_session
from tests.support.built import write_tables
from tests.support.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def small_arrow_batches(spark):
    """Split each partition into many Arrow batches, as happens at scale."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, 7)
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def built(spark, tmp_path_factory):
    """Small synthetic tables that cover edge cases."""
    folder = tmp_path_factory.mktemp("built")
    write_tables(folder)
    return Tables(folder)


@pytest.fixture(scope="session", params=["built", "sf0.01", "odd"])
def tables(request):
    """The synthetic tables, the sample tables, and a sample variant with more nulls and duplicates."""
    return _load_tables(request)


@pytest.fixture(scope="session", params=["built", "sf0.01"])
def sample(request):
    """Only the synthetic and sample tables, for slow tests."""
    return _load_tables(request)


def _load_tables(request):
    if request.param == "built":
        return request.getfixturevalue("built")
    folder = request.getfixturevalue("data_root") / request.param
    if request.param == "odd" and not folder.is_dir():
        pytest.skip("the data folder has no odd copy of the tables")
    return Tables(folder)
