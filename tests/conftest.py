import os
from pathlib import Path

import pytest

from spokeflow.session import build_session
from spokeflow.sources.warehouse import ScratchWarehouse
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic sample tables, with about 50,000 OD rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables with nulls, ties, duplicates and malformed values."""
    return awkward_data.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory containing an empty version of every input table."""
    return awkward_data.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def warehouse(spark):
    return ScratchWarehouse(spark)
