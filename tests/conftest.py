"""Shared fixtures. `TEST_DATA_DIR` points to the directory with the `sf0.001`, `sf0.01` and `sf0.1` sample tables."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_rows import EDGE_CASE_FILES, EDGE_CASE_ROWS
from tests.support import append_source_file, land_packed
from wharfline import Workspace
from wharfline.session import build_session, create_small_dataframe
from wharfline.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("session")
    # The tests run many short queries, for which the JVM's optimising JIT compiler costs more than it saves.
    java_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={tmp_dir}"
    session = build_session(
        "tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_tables():
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_tables():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(sample_tables, tmp_path_factory):
    """Return a directory containing the sample tables plus the edge-case rows and files."""
    source_dir = tmp_path_factory.mktemp("awkward")
    for table in SCHEMAS:
        append_source_file(
            source_dir, table, pq.read_table(f"{sample_tables}/{table}.parquet")
        )
    for table, rows in EDGE_CASE_ROWS.items():
        append_source_file(source_dir, table, rows)
    land_packed(source_dir, EDGE_CASE_FILES)
    return str(source_dir)


@pytest.fixture
def workspace(spark):
    return Workspace.scratch(spark)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
