"""The named queries of all packages, and the SQL that cross-checks them."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = (
    "ingestion",
    "plans",
    "notifications",
    "refining",
    "maintenance",
    "quality",
    "analytics",
    "models",
    "streaming",
)

type Query = Callable[[SparkSession, str], DataFrame]

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?: of (\w+))?\}\}")


def discover_queries() -> dict[str, Query]:
    """Every public function of the ``queries`` modules, by name."""
    modules = [
        import_module(f"barwright.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_optional_parameters(query: Query) -> list[str]:
    """The names of what a query takes besides the session and the folder."""
    return list(inspect.signature(query).parameters)[2:]


def load_reference_sql(name: str) -> str | None:
    """A DuckDB statement over the input tables that gives a query's rows, if there is one."""
    for package in QUERY_PACKAGES:
        file = resources.files(f"barwright.{package}") / f"{name}.sql"
        if file.is_file():
            return expand_sql(file.read_text(encoding="utf-8"))
    return None


def expand_sql(text: str) -> str:
    """Replace each ``{{name}}`` by the statement in ``name.sql``, as a subquery.

    With ``{{name of rows}}`` the statement reads ``rows`` where it says ``input_rows``.
    """

    def subquery(include: re.Match[str]) -> str:
        name, source = include.groups()
        return f"(\n{load_reference_sql(name)})".replace(
            "input_rows", source or "input_rows"
        )

    return _INCLUDE_PATTERN.sub(subquery, text)
