"""Collect metrics such as row counts during a write, without a second pass over the data."""

import queue
import threading

from pyspark.sql import Column, DataFrame, Observation

METRICS_WAIT_SECONDS = 60


class ObservedMetrics:
    """Aggregates that Spark computes as a side effect of the first action on ``rows``.

    Use only after the last shuffle, where Spark counts each task once regardless of retries.
    """

    def __init__(self, rows: DataFrame, **aggregates: Column):
        self._source = rows
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self._observation = Observation()
        self.rows = (
            rows.observe(self._observation, *self._aggregates) if aggregates else rows
        )

    def result(self) -> dict:
        """Return the metrics by name. Call this after the action has finished.

        Metrics are delivered via Spark's listener bus, which drops events under heavy load, so ``Observation.get``
        could block forever. On timeout, they are recomputed in a separate job.
        """
        if not self._aggregates:
            return {}
        result_queue = queue.SimpleQueue()
        threading.Thread(
            target=lambda: result_queue.put(self._observation.get), daemon=True
        ).start()
        try:
            return result_queue.get(timeout=METRICS_WAIT_SECONDS)
        except queue.Empty:
            return self._source.agg(*self._aggregates).first().asDict()
