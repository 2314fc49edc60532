import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

import support


@pytest.fixture(scope="session")
def spark():
    return support.make_session()


@pytest.fixture(scope="session")
def sf001():
    return support.data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return support.data_dir("odd")
