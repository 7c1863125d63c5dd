"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each ``sql/<name>.sql`` file next to a query's code defines its result as simply as possible,
ignoring scalability, and the tests compare the Spark job against it. A file declares the other
definitions it depends on in a ``-- uses:`` comment.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _find_dependencies(sql: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    dependencies = []
    for name in uses_match[1].split(", ") if uses_match else []:
        dependencies += [*_find_dependencies(_read_sql(name)), name]
    return list(dict.fromkeys(dependencies))


def inline_dependencies(sql: str) -> str:
    """Return the SQL statement with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})" for name in _find_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def sql_definition(name: str) -> str:
    """Return the named definition as a single statement over views of the source tables."""
    return inline_dependencies(_read_sql(name))
