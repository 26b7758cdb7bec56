"""Reference SQL implementations of the queries, used to validate the Spark results.

Each subpackage stores its statements in its ``sql`` directory, one file per relation. They run on DuckDB over
the archive tables and favor readability over scalability. Statements can reference each other by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements, keyed by relation name."""
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def get_expected_sql(name: str) -> str:
    """Return the named statement as a standalone query."""
    return build_standalone_query(statements()[name])


def build_standalone_query(query: str, **overrides: str) -> str:
    """Prepend the query's direct and transitive dependencies as CTEs. ``overrides`` replaces statements by name."""
    sql_by_name = statements() | overrides
    dependencies = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in sql_by_name and name not in dependencies:
                collect_dependencies(sql_by_name[name])
                dependencies[name] = sql_by_name[name]

    collect_dependencies(query)
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"
