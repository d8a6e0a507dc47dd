"""Reference SQL implementations of the queries, in DuckDB's dialect.

They favour readability over performance and share no logic with the Spark code, so tests can
compare the two. Each expects the input tables to be registered as views of the same name. In a
statement, `${name}` expands to the subquery in `sql/<name>.sql` or `sql/shared/<name>.sql`.
"""

import re
from importlib.resources import files

SQL_FOLDER = files(__package__) / "sql"


def has_sql_definition(name: str) -> bool:
    """Return whether a query has reference SQL. Estimates, samples and fitted models have none."""
    return (SQL_FOLDER / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Load a query's SQL statement with all subqueries expanded."""
    folder = SQL_FOLDER if has_sql_definition(name) else SQL_FOLDER / "shared"
    return expand_subqueries((folder / f"{name}.sql").read_text(encoding="utf-8"))


def expand_subqueries(statement: str) -> str:
    """Recursively replace each `${name}` placeholder with its subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", statement
    )
