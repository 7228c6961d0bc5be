"""Fixtures shared by all tests."""

import os
import uuid

import pytest

from talkmill import build_session
from talkmill.sources.catalog import create_namespace
from tests.awkward_tables import write_edge_case_tables, write_empty_tables

# Tests run thousands of tiny jobs, which are fastest with only the JVM's C1 JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def namespace(spark, tmp_path):
    """Create an empty namespace that stores its tables under ``tmp_path / "tables"``."""
    name = f"test_{uuid.uuid4().hex}"
    create_namespace(spark, name, str(tmp_path / "tables"))
    return name


def sample_folder(name: str) -> str:
    """Return the path to a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def large_data():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
