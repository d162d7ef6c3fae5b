"""DuckDB SQL reference implementations of the queries, run against views named after the input tables.

The SQL favours readability over performance and shares no code with the Spark jobs, so each validates the other.
``{{name}}`` inlines another file as a subquery, and a CTE named after an input table overrides that input for the
inlined file. Files that start with an underscore are reusable fragments, or compute the exact values used to
validate an estimate or a model.
"""

from __future__ import annotations

import re
from importlib import resources


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    names = (file.name for file in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in names
        if name.endswith(".sql") and not name.startswith("_")
    )


def statement(name: str) -> str:
    """Return the query's SQL with all ``{{name}}`` placeholders recursively expanded."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", template
    )
