import pytest

from emberfit.llm.tables import ARROW_BATCH_SETTING
from tests.llm.support import write_corpus
from tests.support.tables import Tables


@pytest.fixture(scope="package", autouse=True)
def default_batches_afterwards(spark):
    """Reset the Arrow batch limit set by the corpus queries so it does not leak into other tests."""
    yield
    spark.conf.unset(ARROW_BATCH_SETTING)


@pytest.fixture(scope="session")
def built_corpus(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    write_corpus(folder)
    return Tables(folder)


@pytest.fixture(scope="session", params=["built", "sf0.01"])
def corpus(request):
    """The synthetic edge-case corpus and the sample corpus."""
    if request.param == "built":
        return request.getfixturevalue("built_corpus")
    return Tables(request.getfixturevalue("data_root") / request.param)


@pytest.fixture
def without_broadcasts_or_coalescing(spark):
    """Disable auto-broadcast and partition coalescing so small joins execute like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
