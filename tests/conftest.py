import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rowcast.sources.model_store import save_model
from tests import odd_data
from tests.builders import make_stump


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session with task retries and an unusual time zone, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return a sample large enough to train models and for approximate and exact results to differ."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_data.write_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_data.write_empty_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def path(tmp_path):
    """Return a function that builds paths in the test's temporary directory."""
    return lambda name: str(tmp_path / name)


@pytest.fixture(scope="session")
def stump_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a model directory containing the saved `make_stump()` model."""
    model_dir = str(tmp_path_factory.mktemp("stump"))
    save_model(spark, make_stump(), model_dir)
    return model_dir


@pytest.fixture
def configure(spark: SparkSession):
    """Yield a function that overrides Spark config values, and restore them on teardown."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
