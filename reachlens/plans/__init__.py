"""End-user jobs. Each takes a Spark session and the folder holding the tables.

Some jobs have a DuckDB statement of what they return in a ``.sql`` file beside
their module; ``reference_sql(name)`` reads it, and the tests compare the job
with it.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
