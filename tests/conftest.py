"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from tyrebook.session import build_session
    return build_session("local[4]", app_name="tyrebook-tests", shuffle_partitions=4)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = Path(data_dir()).parent / "odd" if not (Path(data_dir()) / "odd").exists() \
        else Path(data_dir()) / "odd"
    if not path.exists():
        pytest.skip("no odd-rows ledger next to the test data")
    return str(path)
