"""Fixtures specific to the corpus tests."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def larger_dir(data_dir) -> str:
    """Return the path to the 1,000-document sample dataset, which has enough labels to evaluate a classifier."""
    return str(Path(data_dir).with_name("sf0.01"))


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Shrink the block size so that running totals cross a block boundary every few rows."""
    monkeypatch.setattr("sunweave.llm.scans.BLOCK_BITS", 2)
