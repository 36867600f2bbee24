"""What tasks hold while they run, on workers that don't have this package.

Functions travel by value, but Spark pickles broadcast objects and cached functions by name, which
only works where the package is installed. These two classes avoid names.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class Kept(dict):
    """A cache that stays behind when the function that fills it is sent to a task."""

    def __reduce__(self):
        return Kept, ()


class Shared:
    """An object broadcast as bytes, which each worker process reads once."""

    def __init__(self, held: object):
        self._sent = SparkSession.active().sparkContext.broadcast(cloudpickle.dumps(held))

    @property
    def value(self) -> object:
        # Worker processes keep a broadcast from one task to the next, and so what it holds.
        if not hasattr(self._sent, "held"):
            self._sent.held = cloudpickle.loads(self._sent.value)
        return self._sent.held
