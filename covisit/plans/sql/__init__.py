"""DuckDB statements that state what each query returns.

Each ``<name>.sql`` file is an independent formulation of one query over the
raw tables (registered as views under their table names).  The tests run it
with DuckDB and compare its rows with the Spark job's.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def load(name: str) -> str:
    """The text of the statement ``<name>.sql``."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    """Names of all statements in this folder."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
