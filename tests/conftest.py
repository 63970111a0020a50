"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from eventide.operators import ordered
from eventide.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="eventide-test-ckpt-")
    session = build_session("local[4]", "eventide-tests", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": ckpt,
                                  "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def hot_keys():
    """Keys with more than a few rows count as hot, so that small tables have both kinds."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "HOT_ROWS", 90)
        patch.setattr(ordered, "SAMPLED", 1)
        patch.setattr(ordered, "ROW_BYTES", 0)
        yield
