"""Base class and shared helpers for streaming tables.

These streams use no watermark: rows can arrive days late, and dropping them would make the table inconsistent
with the nightly build. State therefore grows with the number of keys and is stored off-heap in RocksDB.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.session import PARQUET_CODEC
from keyfold.storage import files

# Applied only to settings that the session has not configured explicitly.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

DEDUP_SALT_BUCKETS = 1024


class StreamedTable(ABC):
    """A table stored under ``root`` along with the checkpoint of its streaming query.

    After a failure, Spark replays the last micro-batch with the same batch ID. The tables skip IDs they have
    already committed, which gives exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def changes(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformation. If it aggregates, ``apply`` receives only the updated keys."""
        return stream

    def condense(self, changes: DataFrame) -> DataFrame:
        """Pre-aggregate a micro-batch in a single pass before it is passed to ``apply``."""
        return changes

    @abstractmethod
    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of changes to the table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of its last completed batch."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._take_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with _state_store_defaults(self.spark):
            return writer.start(checkpointLocation=f"{self.root}/checkpoint")

    def catch_up(self, stream: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def _take_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Stage the micro-batch as Parquet, then apply it.

        Evaluating a batch commits its state, so it must be fully evaluated exactly once, even on replay.
        The staged copy is safe to reread, has size statistics for join planning, and survives executor loss.
        """
        staging_dir = files.allocate_unique_folder(
            f"{self.root}/incoming", f"batch{batch_id}"
        )
        batch_df = self.condense(changes)
        try:
            batch_df.write.parquet(staging_dir, compression=PARQUET_CODEC)
            self.apply(
                self.spark.read.schema(batch_df.schema).parquet(staging_dir), batch_id
            )
        finally:
            files.delete_if_owned(self.spark, staging_dir)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch where it first appears.

    A single ``dropDuplicates`` would shuffle every duplicate of a hot row to one task. To avoid this skew, rows are
    first deduplicated within ``DEDUP_SALT_BUCKETS`` salt buckets. The salt comes from the input partition ID,
    which is stable across task retries.
    """
    salted = stream.withColumn(
        "_lane", F.spark_partition_id() % DEDUP_SALT_BUCKETS
    ).dropDuplicates()
    return salted.drop("_lane").dropDuplicates()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults. A query copies the config on start, so they can then be unset."""
    unset_keys = [
        key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
