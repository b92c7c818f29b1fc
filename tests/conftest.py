"""Shared Spark session for the tests.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from revlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark__sql__shuffle__partitions": "8",
        "spark__driver__memory": "8g",
        "spark__default__parallelism": "8",
    }
    session = build_session("local[8]", "revlens-tests", **conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="revlens-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
