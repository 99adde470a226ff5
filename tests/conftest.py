import os

import pytest

from tests.support.odd_tables import generate_edge_case_tables
from tests.support.sessions import start_session
from tests.support.tables import write_tables
from tillworks import Warehouse


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory):
    """Map each dataset name to its input table directory."""
    scale_factor_dirs = {
        name: f"{os.environ['TEST_DATA_DIR']}/{name}"
        for name in ("sf0.001", "sf0.01", "sf0.1")
    }
    return scale_factor_dirs | {
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def warehouse_of(spark, tmp_path):
    """Return a factory that builds a Warehouse from the given input table rows."""

    def build_warehouse(**tables):
        return Warehouse(
            spark, str(tmp_path / "out"), write_tables(tmp_path / "in", **tables)
        )

    return build_warehouse
