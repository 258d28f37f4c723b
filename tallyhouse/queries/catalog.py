"""Catalog of all predefined queries, keyed by name."""

import inspect
from importlib import import_module

from tallyhouse.queries.support import Query

TOPICS = "etl quality dashboard spending accounts portfolio features anomalies forecasts model_runs streams"


def _discover_queries(topic: str) -> dict[str, Query]:
    module = import_module(f"{__package__}.{topic}")
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == module.__name__ and name[0] != "_"
    }


QUERIES = {
    name: query
    for topic in TOPICS.split()
    for name, query in _discover_queries(topic).items()
}
