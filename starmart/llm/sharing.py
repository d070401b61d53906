"""Broadcast fixed-size models to executors."""

import pickle
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


def share(spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast an object together with its class definition.

    Each Python worker deserializes it once and reuses it, including its caches, across tasks.
    """
    return spark.sparkContext.broadcast(_PickleWithCode(model))


class _PickleWithCode:
    """Wrapper that unpickles to the wrapped object, even where its class is not installed."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)
