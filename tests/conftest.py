"""Shared fixtures: a local Spark session and the sample data folders."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from sectorflow.session import build_session

    session = build_session("local[*]", shuffle_partitions=8, app_name="sectorflow-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 samples (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]
