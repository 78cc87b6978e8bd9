"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import (
    cleaning,
    datasets,
    deployed,
    evaluation,
    features,
    ingest,
    profiling,
    rules,
    sampling,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the three derived dataset queries and every public function of the query modules, keyed by name."""
    queries = [datasets.purchase_clean, datasets.purchase_features, datasets.card_clean]
    for module in (
        ingest,
        cleaning,
        features,
        profiling,
        sampling,
        training,
        evaluation,
        deployed,
        rules,
        streams,
    ):
        functions = inspect.getmembers(module, inspect.isfunction)
        queries += [
            query
            for name, query in functions
            if query.__module__ == module.__name__ and not name.startswith("_")
        ]
    return {query.__name__: query for query in queries}
