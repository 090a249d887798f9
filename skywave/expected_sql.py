"""Expected-result SQL (DuckDB dialect) that states what some queries return.

Each ``.sql`` file beside the query code is named for what it computes and
runs over views named after the landed tables.  The tests compare the Spark
jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def expected_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
