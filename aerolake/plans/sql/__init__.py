"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file reads the input tables as views under their table names. ``WITH {flights}``
stands for the typed flights of ``shared/flights.sql``, which most of them start from.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL named ``name`` (``<name>.sql`` in this folder)."""
    flights = (_HERE / "shared" / "flights.sql").read_text()
    return (_HERE / f"{name}.sql").read_text().replace("WITH {flights}\n", flights)


def available() -> list[str]:
    """Names of every reference SQL file."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
