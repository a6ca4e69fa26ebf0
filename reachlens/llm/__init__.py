"""Preparing text corpora for training language models.

``exact_copies.sql`` states in DuckDB's SQL what the job of that name returns.
"""

from __future__ import annotations

import os


def reference_sql(name: str) -> str:
    with open(os.path.join(os.path.dirname(__file__), f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
