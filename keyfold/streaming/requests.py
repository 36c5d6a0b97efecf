"""Serve and monitor a stream of lookup requests with at-least-once, out-of-order delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.times import truncate_to_hour
from keyfold.operators.joins import prefilter_by_keys
from keyfold.operators.rows import drop_null_keys
from keyfold.serving.live import LiveTable, run_date_of
from keyfold.serving.reads import REQUEST_ID, answer_requests
from keyfold.storage.batched import BatchedTable
from keyfold.streaming.table import StreamedTable


class RequestAnswers(StreamedTable):
    """Stores one answer per request, with ``columns`` from the generation that was live when its batch ran."""

    def __init__(
        self, spark: SparkSession, root: str, live: LiveTable, columns: Sequence[str]
    ):
        super().__init__(spark, root)
        self.live = live
        self.columns = columns
        self.table = BatchedTable(spark, f"{root}/answers")

    def changes(self, stream: DataFrame) -> DataFrame:
        return (
            drop_null_keys(stream, self.live.key)
            .select(REQUEST_ID, self.live.key)
            .dropDuplicates([REQUEST_ID])
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Answer from a generation resolved once per batch, so a publish needs no restart and never splits a batch."""
        key = self.live.key
        generation = self.live.generation()
        answers = answer_requests(changes, self.live, generation)
        answered_by = F.lit(run_date_of(generation)).cast("date").alias("answered_by")
        self.table.add(
            answers.select(REQUEST_ID, key, answered_by, "found", *self.columns),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class MissRates(StreamedTable):
    """Counts requests and misses per hour and caller. ``live_keys`` is a static table with one row per key."""

    def __init__(self, spark: SparkSession, root: str, live_keys: DataFrame, key: str):
        super().__init__(spark, root)
        self.key = key
        self.live_keys = live_keys.select(key, F.lit(True).alias("live"))
        self.table = BatchedTable(spark, f"{root}/hours", combine=self._add_up)

    def changes(self, stream: DataFrame) -> DataFrame:
        hour = truncate_to_hour("requested_at")
        caller = F.coalesce("caller", F.lit("unknown"))
        unique_requests = drop_null_keys(stream, self.key).dropDuplicates([REQUEST_ID])
        return unique_requests.select(
            self.key, hour.alias("hour_start"), caller.alias("caller")
        )

    def condense(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy("hour_start", "caller", self.key).agg(
            F.count("*").alias("requests")
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        candidate_keys = prefilter_by_keys(self.live_keys, changes, self.key)
        counts = changes.join(candidate_keys, self.key, "left").withColumn(
            "misses", F.expr("if(live, 0, requests)")
        )
        self.table.add(self._add_up(counts), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().withColumn(
            "miss_share", F.try_divide("misses", "requests")
        )

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start", "caller").agg(
            *(F.sum(name).alias(name) for name in ("requests", "misses"))
        )
