import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from cartorio import Registry, build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _generated_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of generated tables")
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def tables() -> str:
    """A folder of generated tables, with about two thousand establishments."""
    return _generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _generated_data_dir("sf0.1")


@pytest.fixture
def registry(spark, tmp_path) -> Registry:
    return Registry(spark, str(tmp_path / "registry"))


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(setting) -> None:
    """Disable automatic broadcast joins so small tables use the same join strategies as large ones."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
