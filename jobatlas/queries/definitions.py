"""Reference definitions of the queries, written in DuckDB SQL over the input tables.

The statements favor readability, using self-joins and unpartitioned windows where those are
clearest. The tests compare each Spark job with its reference SQL on small datasets.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_defined_queries() -> list[str]:
    """List the queries that have a SQL definition. Approximate queries and models have none."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def definition(name: str) -> str:
    """Return the statement in `sql/<name>.sql` with its query references expanded."""
    return expand_query_references(
        (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_query_references(statement: str) -> str:
    """Replace each `{{name}}` with that query's definition as a parenthesized subquery."""
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda match: f"(\n{definition(match[1])})", statement
    )
