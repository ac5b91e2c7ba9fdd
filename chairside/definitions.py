"""Reference SQL for each query with an exact definition, used as documentation and in tests.

Each package stores these in its ``sql`` directory, written in DuckDB's dialect against views named after
the input tables. Files declare their dependencies in a ``-- uses:`` line. Spark never runs them.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as common table expressions."""
    sql_by_name: dict[str, str] = {}
    _collect_dependencies(name, sql_by_name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    if name in sql_by_name:
        return
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL definition is named {name}")
    sql = path.read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_dependencies(dependency, sql_by_name)
    sql_by_name[name] = sql
