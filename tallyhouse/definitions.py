"""Reference queries in DuckDB SQL that define each job's expected output. Tests compare the jobs against them.

Each query is a ``.sql`` file next to its job, written for clarity rather than for scale. A ``-- uses: a, b`` line
declares dependencies on other SQL files, which the query can then reference as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def names() -> list[str]:
    """Return the sorted names of all SQL definitions, both job-specific and shared."""
    return sorted(_load_sql_statements())


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_statements()[name])
        for dep in line.split(", ")
    ]
    return [
        *dict.fromkeys(
            resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)
        ),
        name,
    ]


def build_definition_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with the definition's dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_statements()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
