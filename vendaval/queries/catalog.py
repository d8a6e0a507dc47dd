"""Registry of built-in queries, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vendaval.queries import (
    analysis,
    checks,
    fact,
    investigations,
    learning,
    loading,
    profiles,
    reporting,
    streams,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    loading,
    profiles,
    fact,
    reporting,
    checks,
    investigations,
    analysis,
    updates,
    streams,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
