"""Registry of the built-in queries and their reference SQL.

Each package has a ``queries`` module whose functions take a session and the input data folder.
If a query can be expressed in SQL, ``sql/NAME.sql`` in the same package holds a DuckDB reference
implementation, written for clarity rather than speed. The tests compare the two results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "feed",
    "sources",
    "operators",
    "changes",
    "quality",
    "analytics",
    "models",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    queries = {}
    for package in _PACKAGES:
        module = import_module(f"starmart.{package}.queries")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                queries[name] = member
    return queries


def get_reference_sql(query: Query) -> str | None:
    """Return the query's equivalent SQL statement over the input tables, or None if it has none."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not sql_path.is_file():
        return None
    shared_sql = (resources.files("starmart") / "shared_definitions.sql").read_text()
    return f"{shared_sql}SELECT * FROM (\n{sql_path.read_text()})"
