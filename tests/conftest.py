import os
from pathlib import Path

import pytest

from hazeline import Tables, build_session
from tests.awkward_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The tables are tiny, and every task would otherwise zero multi-megabyte memory pages.
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn500m -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a small, realistic dataset. Without TEST_DATA_DIR, only synthetic-data tests run."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of synthetic tables in which nearly every row is an edge case."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def sample(spark, sample_dir) -> Tables:
    return Tables(spark, sample_dir)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> Tables:
    return Tables(spark, awkward_dir)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
