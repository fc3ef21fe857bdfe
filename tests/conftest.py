import os
from pathlib import Path

import pytest

from glyphmill.session import SINGLE_MACHINE_SETTINGS, build_session
from tests import builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            **SINGLE_MACHINE_SETTINGS,
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # This zone has a DST transition in the data's month; results must not depend on it.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def delivered() -> str:
    """Return the directory of the realistic sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def handmade(tmp_path_factory) -> str:
    """Write a small dataset covering every type of data quality issue and return its directory."""
    return builders.write_tables(
        tmp_path_factory.mktemp("handmade"), builders.handmade_tables()
    )


@pytest.fixture(params=["handmade", "delivered"])
def data_dir(request) -> str:
    """Parametrize a test over both dataset directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Simulate a cluster with small Arrow batches and no partition coalescing or auto-broadcast."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
