"""Independent reference implementations of the jobs, in plain DuckDB SQL over the input tables.

Each package keeps its definitions in a ``sql`` directory, one file per job or shared view. They are written
for clarity rather than speed, and the tests compare the Spark results against them. A ``-- uses: a, b``
directive declares the views that a file depends on.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the job's full result has a SQL definition. Estimates, samples and models have none."""
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Build a self-contained query for a job or view, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(view: str) -> None:
        sql = _find_sql_files()[view].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(view, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{view} AS (\n{sql})" for view, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
