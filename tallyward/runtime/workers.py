"""Serialization helpers for the NumPy and Arrow code that runs on executors."""

import pickle
import sys

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object whose class is pickled by value. A plain broadcast would pickle the class by reference."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
