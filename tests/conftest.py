"""Shared fixtures: one local Spark session and the folders of the test tables."""

from __future__ import annotations

import os

import pytest

from wellspark.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", 8)
    yield session


@pytest.fixture(scope="session")
def tiny() -> str:
    """The smallest scale of the landed test tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
