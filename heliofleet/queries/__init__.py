"""Predefined queries. Each is a function that takes a Spark session and the folder containing the fleet's tables.

Every module has a companion ``*_sql`` module with a reference implementation in plain, single-node DuckDB SQL. The
tests validate the Spark results against it.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = """
    assessment files storage exports cleaning signals quality performance faults losses capacity models streams
    """.split()


def get_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by function name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
