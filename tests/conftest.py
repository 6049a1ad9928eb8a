"""Shared fixtures: a Spark session and the datasets that queries are tested against."""

import os

import duckdb
import pytest

from tallyweir.operators.slices import ROWS_PER_SLICE_CONF
from tallyweir.session import build_session
from tallyweir.sources.tables import SCHEMAS, table_path
from tests.support.awkward_tables import write_awkward_tables, write_empty_tables

_DATASET_WRITERS = {"awkward": write_awkward_tables, "empty": write_empty_tables}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,awkward",
        help="comma-separated sets of tables: folders in TEST_DATA_DIR, 'awkward' or 'empty'",
    )
    parser.addoption(
        "--deliveries",
        type=int,
        help="the least number of deliveries of a stream; default: 3 for 'awkward', else 1",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    """A session whose unusual time zone and tiny slices and Arrow batches must not affect results."""
    session = build_session(
        "tallyweir-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The optimising JIT compiler costs more time than it saves on tables this small.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            ROWS_PER_SLICE_CONF: "25",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root():
    """The root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    if request.param in _DATASET_WRITERS:
        dataset_dir = tmp_path_factory.mktemp(request.param)
        _DATASET_WRITERS[request.param](dataset_dir)
        return str(dataset_dir)
    return os.path.join(request.getfixturevalue("sample_root"), request.param)


@pytest.fixture(scope="session")
def duck(data_dir):
    """A DuckDB connection with a view for each table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        yield connection
