"""Reference implementations of the queries in plain SQL.

Each package has one ``sql/NAME.sql`` file per result, written in DuckDB's dialect against the
tables of a landing folder. The statements favor obvious correctness over speed, and the tests
compare the Spark jobs against them. A statement may reference any other by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def names() -> set[str]:
    """Return the names of all statements."""
    return set(_read_sql_files())


def statement(name: str) -> str:
    """Return the named statement as a self-contained query, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_read_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order, followed by ``name``."""
    references = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _read_sql_files()[name])
    dependencies = [
        dep
        for ref in references
        if ref in _read_sql_files()
        for dep in _resolve_dependencies(ref)
    ]
    return list(dict.fromkeys([*dependencies, name]))


@cache
def _read_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
