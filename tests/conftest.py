import os

import pytest
from pyspark.sql import SparkSession

from soundloom import limits
from tests import awkward_tables

# Low enough that a few hundred rows exercise every code path intended for very large inputs.
TIGHT_LIMITS = {
    limits.BROADCAST_BYTES: 0,
    limits.BROADCAST_VECTORS: 2,
    limits.TASK_ROWS: 100,
    limits.MAX_COLLECTED_VALUES: 0,
    limits.TILE_ROWS: 24,
    limits.MAX_REGION_VALUES: 576,
    limits.ROWS_PER_CELL: 10,
    limits.MAX_BRUTE_FORCE_COMPARISONS: 100,
    limits.MAX_SEARCHED_DUPLICATES: 30,
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a non-UTC time zone to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tight(spark):
    session = spark.newSession()
    for limit, value in TIGHT_LIMITS.items():
        session.conf.set(limit.key, value)
    return session


@pytest.fixture(params=["spark", "tight"])
def session(request):
    """Provide a Spark session, parametrized over the default and tight limits."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )
