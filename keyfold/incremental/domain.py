"""Domains stored as partial aggregates, so that new source rows are merged without reprocessing old ones."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.rows import drop_null_keys
from keyfold.operators.sizes import materialize_if_large
from keyfold.storage.batched import BatchedTable, Transform


@dataclass(frozen=True)
class MergeableDomain:
    """A domain where ``reduce`` builds per-key partial aggregates, ``combine`` merges and ``finish`` finalizes them.

    Distinct counts are not additive across batches, but counts of first occurrences are. If ``first_sightings_of``
    lists columns, ``reduce`` receives a second argument: their distinct combinations not seen in any earlier batch.

    For the driving domain, ``window_column`` is the date column that the rolling window filters on.
    """

    source: str
    reduce: Callable[..., DataFrame]
    combine: Transform
    finish: Transform = lambda df: df
    first_sightings_of: Sequence[str] = ()
    window_column: str | None = None


class StoredDomain:
    """The partial aggregates of one domain, stored under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, key: str, rules: MergeableDomain
    ):
        self.key = key
        self.rules = rules
        self.partials = BatchedTable(spark, f"{root}/partials", [key], rules.combine)
        self.sightings = BatchedTable(
            spark, f"{root}/sightings", rules.first_sightings_of
        )

    def take_in(self, df: DataFrame, batch_id: int) -> None:
        if not self.partials.has(batch_id):
            extra_args = (
                [self._first_sightings(df, batch_id)]
                if self.rules.first_sightings_of
                else []
            )
            self.partials.add(self.rules.reduce(df, *extra_args), batch_id)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the finalized domain, optionally restricted to the keys in ``keys_df``."""
        return self.rules.finish(
            self.partials.read() if keys_df is None else self.partials.read_for(keys_df)
        )

    def _first_sightings(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return uncounted first occurrences. They are stored before counting, so a restart finds the same rows."""
        columns = self.sightings.keys
        last_batch_id = self.partials.last_batch()
        new_df = drop_null_keys(df, *columns).select(*columns).distinct()
        if self.sightings.facts():
            new_df = materialize_if_large(new_df, "sighted")
            new_df = new_df.join(self.sightings.read_for(new_df), columns, "left_anti")
        self.sightings.add(
            new_df.withColumn("_batch", F.lit(batch_id).cast("bigint")), batch_id
        )
        stored_df = self.sightings.uncombined(after=last_batch_id)
        return (
            stored_df
            if last_batch_id is None
            else stored_df.filter(F.col("_batch") > last_batch_id)
        ).drop("_batch")
