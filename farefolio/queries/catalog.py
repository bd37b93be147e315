"""Registry of the built-in queries, keyed by name."""

import importlib
import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "cleaning",
    "overview",
    "quality",
    "demand",
    "flows",
    "revenue",
    "texts",
    "zones",
    "loads",
    "estimates",
    "models",
    "streams",
)


class Query(NamedTuple):
    """A query function and its equivalent DuckDB SQL, if any."""

    topic: str
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the query function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


def discover_queries() -> dict[str, Query]:
    """Collect the public functions defined in the topic modules as queries, keyed by name."""
    queries = {}
    for topic in TOPICS:
        module = importlib.import_module(f"{__package__}.{topic}")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                queries[name] = Query(
                    topic, member, getattr(module, f"{name.upper()}_SQL", None)
                )
    return queries
