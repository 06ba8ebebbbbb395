"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<name>.sql`` file computes, in DuckDB's dialect over the input tables
registered as views by table name, exactly what the job of the same name returns. The
tests run both and compare; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("pyroframe.plans") / "sql"
    return {entry.name[:-4]: entry.read_text() for entry in folder.iterdir() if entry.name.endswith(".sql")}
