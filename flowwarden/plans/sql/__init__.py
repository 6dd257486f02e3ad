"""Reference implementations of the jobs in plain DuckDB SQL. Tests compare each job's output with its statement's.

Statements reference input tables by name. A ``{{name}}`` placeholder inlines another statement as a subquery.
"""

import re
from importlib.resources import files


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return (files(__name__) / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the named SQL statement with all subquery placeholders expanded."""
    return expand_subqueries(
        (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_subqueries(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
