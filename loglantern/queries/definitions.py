"""Reference SQL implementations of the queries, written for DuckDB.

They favour clarity over scalability, and the tests compare the Spark results against them. They
reference the five input tables by name. In a SQL file, `{{name}}` expands to the subquery or
expression in `sql/shared/<name>.sql`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_INCLUDE_RE = re.compile(r"\{\{(\w+)\}\}")


def load_sql_definitions() -> dict[str, str]:
    """Load all reference SQL statements, keyed by query name, with includes expanded."""
    file_names = sorted(
        file.name for file in _SQL_DIR.iterdir() if file.name.endswith(".sql")
    )
    return {name.removesuffix(".sql"): _load_sql_file(name) for name in file_names}


def expand_sql_includes(sql: str) -> str:
    """Replace each `{{name}}` placeholder with the corresponding shared SQL fragment."""
    return _INCLUDE_RE.sub(
        lambda match: "(\n" + _load_sql_file(f"shared/{match[1]}.sql") + "\n)", sql
    )


def _load_sql_file(file_name: str) -> str:
    return expand_sql_includes(
        (_SQL_DIR / file_name).read_text(encoding="utf-8").strip()
    )
