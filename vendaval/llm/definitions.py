"""Reference implementations of selected corpus queries in DuckDB SQL.

They favour clarity over speed and share no logic with the operators, so tests can use them as an
independent oracle. Each expects its input tables to be registered as views of the same name.
"""

from importlib.resources import files


def load_sql_definition(name: str) -> str:
    """Read the SQL statement from `sql/<name>.sql`."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
