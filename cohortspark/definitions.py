"""Reference SQL definitions for queries with exact results.

The definitions run on DuckDB over the twelve extracts and favour readability over scalability. Tests compare each
Spark query against its definition. Each file lives in the `sql` folder next to the query's module and declares
its dependencies in a `-- uses:` line.
"""

from __future__ import annotations

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_DEPENDENCY_PREFIX = "-- uses:"


def _resolve_dependencies(name: str) -> list[str]:
    lines = _SQL_FILES[name].read_text().splitlines()
    dependencies = [
        dep
        for line in lines
        if line.startswith(_DEPENDENCY_PREFIX)
        for dep in line.removeprefix(_DEPENDENCY_PREFIX).split()
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in dependencies
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for `name`, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_SQL_FILES[cte_name].read_text()})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
