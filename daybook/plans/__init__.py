"""Jobs: each takes ``(spark, root)`` and returns a DataFrame.

Some jobs have reference SQL beside them (``<job>.sql``), written for DuckDB over the
input tables registered as views under their names; the tests compare the job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str | None:
    """The reference SQL of a job, or None when it has none."""
    p = _HERE / f"{name}.sql"
    return p.read_text() if p.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
