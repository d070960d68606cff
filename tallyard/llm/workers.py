"""Models and caches that a Python worker reuses across tasks."""

from collections.abc import Callable, Hashable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Just under the resize threshold of a dict with 2**20 slots.
DEFAULT_CACHE_SIZE = 690_000


def once_per_worker(
    spark: SparkSession, factory: Callable[[], Any]
) -> Callable[[], Any]:
    """Return a getter for use in tasks that calls `factory` once per worker and caches the result.

    The closure of `factory` is broadcast, so its size must be bounded. A worker releases the result when it
    starts a task that does not use it. A result with reference cycles would stay in memory during that task.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> Any:
        state = broadcast.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["recipe"])()
        return state["built"]

    return get_or_create


class BoundedCache(dict):
    """Memoizes `compute` for short keys. Evicts the newest quarter when full, since frequent keys appear early."""

    def __init__(
        self,
        compute: Callable[[Any], Any],
        capacity: int = DEFAULT_CACHE_SIZE,
        longest_key: int = 64,
    ):
        if capacity < 1:
            raise ValueError("A memo must have room for one entry at least.")
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._longest_key = longest_key

    def __missing__(self, key: Hashable) -> Any:
        value = self._compute(key)
        if len(key) <= self._longest_key:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 4 + 1):
                    self.popitem()
            self[key] = value
        return value
