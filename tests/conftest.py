"""Shared fixtures: one local Spark session and the bundled table folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from terrapulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session(master="local[*]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return str(data_root / "odd")
