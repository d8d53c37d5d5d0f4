"""Python workers import the package as the tests do."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session", autouse=True)
def import_path():
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    os.environ["PYTHONPATH"] = root + os.pathsep + os.environ.get("PYTHONPATH", "")
