"""Fixtures shared by all tests."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import shop
from tillwatch.operators.cleaning import clean_orders
from tillwatch.sources import raw
from tillwatch.sources.files import Folder
from tillwatch.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession in a time zone with a half-hour offset, to expose UTC assumptions."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Capturing each column's call site takes longer than most queries on data this small.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_supplied_data_dir(name):
    """Return the path to a supplied dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of the smallest supplied dataset."""
    return get_supplied_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Directory of a supplied dataset large enough to evaluate estimates and models."""
    return get_supplied_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables with nulls, duplicates, late-arriving rows and boundary values."""
    return shop.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which all four raw tables are empty."""
    return shop.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request):
    """Data directory, parametrized over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark):
    """A new, empty warehouse."""
    return Warehouse.scratch(spark, "test")


@pytest.fixture
def inbox(spark, tmp_path):
    """An empty landing directory for feed files."""
    folder = Folder(spark, str(tmp_path / "inbox"))
    folder.create()
    return folder


@pytest.fixture
def bronze_of(spark, tmp_path_factory):
    """Factory that builds a bronze DataFrame from order lines given in arrival order."""

    def build_bronze_df(lines):
        return raw.order_events(
            spark, shop.write_tables(tmp_path_factory.mktemp("shop"), lines)
        )

    return build_bronze_df


@pytest.fixture
def silver_of(bronze_of):
    """Factory that builds a silver DataFrame from order lines given in arrival order."""
    return lambda lines: clean_orders(bronze_of(lines))
