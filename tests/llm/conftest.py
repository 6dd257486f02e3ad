"""Fixtures for the corpus operators."""

import pytest

from flowwarden.operators import skew


@pytest.fixture
def nothing_is_small(monkeypatch) -> None:
    """Force every join to use the strategy for tables too large to broadcast."""
    monkeypatch.setattr(skew, "_BROADCAST_BYTES", -1)
