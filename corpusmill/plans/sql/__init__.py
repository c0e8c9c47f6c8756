"""Reference SQL, one file per query, stating in plain SQL what the query returns.

The files run on DuckDB over views named after the input tables; the tests
compare each query's result with its file.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
