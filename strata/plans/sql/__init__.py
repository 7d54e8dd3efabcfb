"""Plain-SQL statements of the warehouse and its reports.

``warehouse.sql`` defines the silver and gold layers as common table
expressions over the six source tables; each ``<query>.sql`` selects one
result from them.  They state in SQL what the DataFrame jobs compute, and
serve as an independent check of those jobs on any SQL engine that exposes
the source tables under their names.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    lines = (_HERE / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()


def available() -> list[str]:
    """Names of the queries that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "warehouse")


def statement(name: str) -> str:
    """The complete statement for ``name``: the layer views followed by its body.

    ``@other`` in a body stands for the body of another statement in this folder.
    """
    body = re.sub(r"@(\w+)", lambda m: f"({_read(m[1])})", _read(name))
    return f"WITH {_read('warehouse')}\nSELECT * FROM (\n{body}\n) AS result"
