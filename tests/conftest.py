"""Shared fixtures: one local Spark session for the whole run."""

from __future__ import annotations

import os
import tempfile

import pytest

from sunledger.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(checkpoint_dir=tempfile.mkdtemp(prefix="sunledger-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
