import os

import pytest

from tests.odd_tables import write_edge_case_tables, write_tables
from waymesh.session import BLOCK_EDGES, HOT_KEY_ROWS, session_builder
from waymesh.sources.change_table import BUCKET_ROWS
from waymesh.sources.single_file import DIRECT_COPY_BYTES


@pytest.fixture(scope="session")
def spark():
    builder = (
        session_builder().master("local[*]").config("spark.sql.shuffle.partitions", "8")
    )
    session = builder.config("spark.driver.memory", "6g").getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def crowded(spark):
    """Return a session with low thresholds so small tables exercise the code paths for large, skewed data."""
    session = spark.newSession()
    for key, value in {
        HOT_KEY_ROWS: 3,
        BLOCK_EDGES: 120,
        BUCKET_ROWS: 300,
        DIRECT_COPY_BYTES: 0,
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
