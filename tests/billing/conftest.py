"""Fixtures for the billing job tests."""

import pytest

from tests.billing.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def awkward_dir(test_data, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, test_data / "sf0.001", seed=1)
    return folder
