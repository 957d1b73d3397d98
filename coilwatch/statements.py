"""Reference SQL for validating job output with DuckDB.

The statements are in the ``sql`` directories next to the jobs and assume the default settings. They
are written for clarity on small data and never run on Spark. A statement declares its dependencies
in a ``-- uses: first, second as other_name`` line; if a name repeats, its first definition is used.
"""

import re
from functools import cache
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> set[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return set(_load_sql_files())


def statement(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    ctes = (
        f"{alias} AS MATERIALIZED (\n{sql})"
        for alias, sql in _resolve_dependencies(name).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(reference: str) -> dict[str, str]:
    name, _, alias = reference.partition(" as ")
    ctes = {}
    for line in _USES_PATTERN.findall(_load_sql_files()[name]):
        for dep in line.split(", "):
            ctes |= {
                key: sql
                for key, sql in _resolve_dependencies(dep).items()
                if key not in ctes
            }
    return ctes | {alias or name: _load_sql_files()[name]}


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = (
        resources.files("coilwatch") / pkg / "sql" for pkg in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }
