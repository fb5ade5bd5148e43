"""DuckDB reference SQL for the query results, written independently of the Spark code.

Each statement runs against views named after the input tables. An ``-- include: <name>`` line
expands to the common table expressions in ``shared/<name>.sql``.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


def names() -> list[str]:
    """List all statement names. A statement that reproduces a query's full result shares its name."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a SQL statement and recursively expand its includes."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: load_statement(f"shared/{match[1]}").rstrip(), sql
    )
