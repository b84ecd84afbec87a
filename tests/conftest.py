"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable.
"""

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from lotwise.session import build_session

    ckpt = tmp_path_factory.mktemp("checkpoints")
    return build_session(master="local[4]", shuffle_partitions=8, checkpoint_dir=str(ckpt))


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    """Tables with nulls, repeated rows and repeated keys, next to the scales."""
    return os.path.join(data_root, "odd")
