"""Broadcast variables for models and indexes."""

import pickle

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class WorkerCachedBroadcast:
    """Broadcast of a bounded-size object that each Python worker deserialises once and caches across tasks.

    Unlike a plain broadcast, it uses cloudpickle so that the class definition is shipped with the object.
    """

    def __init__(self, spark: SparkSession, value):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self):
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]
