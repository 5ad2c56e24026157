"""Reference implementations of the jobs in DuckDB SQL. The tests compare each job's output with its statement.

The statements live in the ``sql`` directories next to the jobs and reference the input tables by name. A directive
such as ``-- uses: clean_flights, raw_values AS profiled`` includes other statements as CTEs.

Stored doubles are cast through text before NaN checks. Parquet statistics exclude NaN, so DuckDB would
otherwise infer from them that the predicate is always false.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIRS = (files("groundstop.plans") / "sql", files("groundstop.streaming") / "sql")


def has_statement(name: str) -> bool:
    """Return whether a SQL statement exists for the named job or step."""
    return any((sql_dir / f"{name}.sql").is_file() for sql_dir in _SQL_DIRS)


def build_statement(name: str) -> str:
    """Build a self-contained query that includes all of the statement's dependencies as CTEs."""
    ctes: dict[str, str] = {}
    body = _resolve_dependencies(name, ctes)
    if not ctes:
        return body
    cte_definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body})"


def _resolve_dependencies(name: str, ctes: dict[str, str]) -> str:
    """Add a statement's dependencies to ``ctes`` in topological order and return its SQL."""
    paths = [
        sql_dir / f"{name}.sql"
        for sql_dir in _SQL_DIRS
        if (sql_dir / f"{name}.sql").is_file()
    ]
    if not paths:
        raise KeyError(f"There is no SQL statement named {name}")
    sql = paths[0].read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for entry in line.split(", "):
            dependency, _, alias = entry.partition(" AS ")
            if (alias or dependency) not in ctes:
                ctes[alias or dependency] = _resolve_dependencies(dependency, ctes)
    return sql
