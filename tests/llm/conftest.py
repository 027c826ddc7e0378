"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def small_corpus(sample_root: str) -> str:
    """Return the directory with the smallest sample tables."""
    return os.path.join(sample_root, "sf0.001")
