"""Reference SQL for each query, used to validate results against DuckDB.

Each ``sql`` directory in the package holds one SELECT per file, over views named after the input
tables. A ``-- uses: a, b`` line declares dependencies on other files, which are exposed as CTEs.
"""

import re
from functools import cache
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file stem."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def get_query_sql(name: str) -> str:
    """Return the self-contained SQL for a query."""
    return prepend_dependency_ctes(statements()[name])


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions."""
    ctes = [
        f"{name} AS (\n{statements()[name]})"
        for name in _resolve_dependencies(statement)
    ]
    return (
        "WITH "
        + ",\n".join([*ctes, f"result AS (\n{statement})"])
        + "\nSELECT * FROM result"
    )


def _resolve_dependencies(statement: str) -> list[str]:
    direct_deps = [
        name for line in USES_PATTERN.findall(statement) for name in line.split(", ")
    ]
    ordered_deps = [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(statements()[name]), name)
    ]
    return list(dict.fromkeys(ordered_deps))
