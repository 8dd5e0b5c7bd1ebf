"""Reference SQL for the built-in queries, written in DuckDB's dialect against the raw tables.

The statements prioritize clarity over scalability, and tests compare each query with its statement.
A ``-- uses: a, b`` directive declares dependencies on other statements. A ``-- with: movies = a``
directive makes those dependencies read ``a`` instead of the named raw table.
"""

import re
from importlib.resources import files

SQL_DIR = files(__package__) / "sql"
USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
OVERRIDE_PATTERN = re.compile(r"^-- with: (\w+) = (\w+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return (SQL_DIR / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the named SQL statement with its dependencies included as CTEs."""
    return _build_cte_query(_resolve_dependencies(name), f"SELECT * FROM {name}")


def _build_cte_query(ctes: dict[str, str], body: str) -> str:
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\n{body}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            ctes |= _resolve_dependencies(dependency)
    if overrides := dict(OVERRIDE_PATTERN.findall(sql)):
        override_ctes = {
            table: f"SELECT * FROM {replacement}"
            for table, replacement in overrides.items()
        }
        sql = _build_cte_query(override_ctes | ctes, sql)
        ctes = {}
        for replacement in overrides.values():
            ctes |= _resolve_dependencies(replacement)
    return ctes | {name: sql}
