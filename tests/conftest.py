import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.events import event_log_settings
from wattline.runtime import build_session
from wattline.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a DST time zone far from the market's, to expose any dependence on the session time zone.

    Failed tasks are retried, as they would be on a cluster.
    """
    settings = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(
        "wattline tests",
        settings | event_log_settings(tmp_path_factory.mktemp("events")),
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset at scale factor 0.01."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the path to the sample dataset at scale factor 0.001."""
    return _sample_data_dir("sf0.001")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that overrides session settings, and restore the original values after the test."""
    original_settings = {}

    def set_conf(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
