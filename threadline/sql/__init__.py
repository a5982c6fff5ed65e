"""Reference SQL of the jobs whose result SQL can state exactly.

Each ``<job>.sql`` file is one ANSI-style query over the input tables
registered as views under their table names.  The test suite runs them in
DuckDB and compares their rows with the Spark jobs' rows; they are a
specification, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
