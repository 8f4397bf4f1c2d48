"""Shared data directory fixture for the corpus tests."""

import pytest

from tests.support import get_data_dir


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")
