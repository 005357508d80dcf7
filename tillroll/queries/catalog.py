"""Look up queries and their SQL equivalents by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "loading",
    "preparation",
    "revenue",
    "products",
    "customers",
    "segments",
    "dashboard",
    "quality",
    "publishing",
    "estimates",
    "predictions",
    "streams",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = (import_module(f"{__package__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def list_sql_queries() -> list[str]:
    """List the queries with an equivalent in the `sql` directory. The other files there are shared subqueries."""
    return [
        name
        for name in discover_queries()
        if (files(__package__) / "sql" / f"{name}.sql").is_file()
    ]


def render_equivalent_sql(name: str) -> str:
    """Render the named DuckDB SQL template, recursively expanding each `{other}` placeholder into a subquery."""
    template = (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z][a-z0-9_]*)\}",
        lambda match: f"({render_equivalent_sql(match[1])})",
        template,
    )
