"""End-to-end jobs. Each job is a function of DataFrames; ``*_job`` functions
load the landed tables from a folder and run the job on them.

Beside the job modules, a ``<job>.sql`` file states in DuckDB SQL what that
job returns, over the landed tables registered as views named ``movies``,
``ratings``, ``post_feed`` and ``control_lines``. The tests compare each job
with its statement.
"""

from __future__ import annotations

from importlib import resources


def result_sql() -> dict[str, str]:
    """Map job name to the SQL statement of what it returns."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
