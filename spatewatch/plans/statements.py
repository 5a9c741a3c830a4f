"""Reference SQL for the plans, in the DuckDB dialect.

The statements favour readability over performance, and the tests compare each plan with its
reference statement. They run against views named after the input tables. ``sql/shared`` holds
reusable subqueries; each becomes a common table expression (CTE) named after its file.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def load_statements() -> dict[str, str]:
    """Load self-contained SQL statements, keyed by plan name."""
    sql_dir = files(__package__) / "sql"
    shared = _read_sql_files(sql_dir / "shared")
    return {
        name: _with_ctes(sql, shared) for name, sql in _read_sql_files(sql_dir).items()
    }


def _read_sql_files(sql_dir: Traversable) -> dict[str, str]:
    sql_files = {
        entry.name: entry for entry in sql_dir.iterdir() if entry.name.endswith(".sql")
    }
    return {
        name.removesuffix(".sql"): sql_files[name].read_text("utf-8")
        for name in sorted(sql_files)
    }


def _with_ctes(sql: str, shared: dict[str, str]) -> str:
    ctes = [
        f"{name} AS (\n{shared[name]})"
        for name in _resolve_cte_dependencies(sql, shared)
    ]
    return (
        "WITH " + ",\n".join([*ctes, f"result AS (\n{sql})"]) + "\nSELECT * FROM result"
    )


def _resolve_cte_dependencies(sql: str, shared: dict[str, str]) -> list[str]:
    """Return the names of the shared CTEs that a statement depends on, in topological order."""
    direct_deps = [name for name in shared if re.search(rf"\b{name}\b", sql)]
    all_deps = [
        dep
        for name in direct_deps
        for dep in (*_resolve_cte_dependencies(shared[name], shared), name)
    ]
    return list(dict.fromkeys(all_deps))
