"""Shared fixtures of the training text tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table with columns that no operator reads, under names that could clash."""

    def build(rows):
        full = [(i, t, "x", 1, "y") for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, body string, start long, kind string")

    return build
