import uuid

import pytest
from pyspark.sql import SparkSession

from airledger import schemas
from airledger.operators.combining import BROADCAST_LIMIT_SETTING
from airledger.queries.workspace import PREFIX_SETTING
from airledger.sources.lake import Lake
from tests import awkward
from tests.support import get_sample_data_dir, table, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset to expose code that depends on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), prefix=f"test_{uuid.uuid4().hex[:8]}")


@pytest.fixture
def settings(spark):
    """Yield a function that sets a Spark session config for the duration of the test."""
    changed_keys = []

    def set_conf(key, value):
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def saved_model(spark, settings):
    """Return a function that reads a saved model table from the catalog. Assumes the test runs a single query."""
    prefix = f"test_{uuid.uuid4().hex[:8]}"
    settings(PREFIX_SETTING, prefix)
    return lambda name: spark.table(
        f"{spark.catalog.listDatabases(f'{prefix}*_models')[0].name}.{name}"
    )


@pytest.fixture
def nothing_is_small(settings):
    """Disable broadcast joins to exercise the code paths for large join inputs."""
    settings(BROADCAST_LIMIT_SETTING, "-1")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return (
        get_sample_data_dir("sf0.001")
        if request.param == "sample"
        else request.getfixturevalue("awkward_data")
    )


@pytest.fixture
def airlines(spark):
    return table(spark, schemas.AIRLINES, awkward.AIRLINES)


@pytest.fixture
def airports(spark):
    return table(spark, schemas.AIRPORTS, awkward.AIRPORTS)
