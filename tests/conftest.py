import os
from pathlib import Path

import pytest

from roadwatch.scaling.slicing import MIN_SLICE_ROWS_SETTING, SLICE_COUNT_SETTING
from roadwatch.session import get_local_session, setting
from tests.support.rough_tables import write_dirty_tables


@pytest.fixture(scope="session")
def spark():
    # The tests run thousands of tiny queries, which are too short to benefit from the JVM's optimising compiler.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": jvm_options,
    }
    session = get_local_session("roadwatch tests", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def recordings() -> Path:
    """Return the directory containing the recorded tables at three scale factors: sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_tables(tmp_path_factory) -> str:
    return write_dirty_tables(tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def lopsided_tables(tmp_path_factory) -> str:
    """Write skewed dirty tables in which over a third of the reports are duplicates of a single report."""
    return write_dirty_tables(tmp_path_factory.mktemp("lopsided"), seed=1, copies=1200)


@pytest.fixture
def tiny_slices(spark):
    """Lower the slicing thresholds so that a key with a few dozen rows counts as a hot key."""
    with setting(spark, MIN_SLICE_ROWS_SETTING, "8"), setting(
        spark, SLICE_COUNT_SETTING, "1000"
    ):
        yield
