"""Shared fixtures: the Spark session, the small sample datasets and an edge-case retail dataset."""

import pytest

from aislecast.sources.tables import RetailTables
from tests.awkward_chain import write_edge_case_dataset
from tests.support import get_data_folder, start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def small() -> str:
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["small", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tables(spark, small) -> RetailTables:
    return RetailTables(spark, small)
