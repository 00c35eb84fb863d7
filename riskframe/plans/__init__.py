"""Composed credit-risk jobs: feature rollups, preparation, training and reports."""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """Plain SQL that states what the job ``name`` returns, for checking it on another engine.

    The text reads the input tables by their names, so any SQL engine that has
    them registered as views can run it.
    """
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
