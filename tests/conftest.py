"""Shared fixtures: one local Spark session pinned to UTC and the test-data folder.

``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from skywave.session import build_session
    session = build_session("local[8]", app_name="skywave-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        # Tests run on one machine, so a private temporary folder is the shared folder.
        path = tempfile.mkdtemp(prefix="skywave-tests-")
        session.sparkContext.setCheckpointDir(path)
    yield session
    session.stop()


@pytest.fixture
def workdir(spark):
    from skywave.session import fresh_subdir, shared_dir
    return fresh_subdir(shared_dir(spark), "test")
