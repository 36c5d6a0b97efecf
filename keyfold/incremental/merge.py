"""Merge record versions and change data capture (CDC) feeds, handling late, duplicate and out-of-order rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.collapse import latest_per_key, ranking_columns
from keyfold.operators.rows import drop_null_keys
from keyfold.storage.batched import BatchedTable, UpsertTable

CHANGE_TYPES = ("insert", "update", "delete")


def upsert_latest(
    table: UpsertTable, versions_df: DataFrame, order_by: Sequence[str], batch: int
) -> None:
    """Upsert the latest version of each key if the key is new or the version is newer than the stored one.

    Sets ``merge_action`` to 'inserted' or 'updated'. Stale and duplicate versions are not written.
    """
    keys = table.keys
    rank = F.struct(*ranking_columns(versions_df, keys, order_by))
    latest_df = latest_per_key(drop_null_keys(versions_df, *keys), keys, order_by)
    joined_df = latest_df.join(
        table.read_for(latest_df).select(*keys, rank.alias("_stored")), keys, "left"
    )
    action = F.when(F.isnull("_stored"), "inserted").when(
        rank > F.col("_stored"), "updated"
    )
    upserts_df = joined_df.select(
        *versions_df.columns, action.alias("merge_action")
    ).filter(F.isnotnull("merge_action"))
    table.upsert(upserts_df, batch)


def get_latest_changes(
    changes_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return each key's latest change by ``change_id``, with a ``deletes`` flag. Supports streaming DataFrames."""
    valid_df = drop_null_keys(changes_df, *keys).filter(
        F.col("change_type").isin(*CHANGE_TYPES)
    )
    df = valid_df.selectExpr(
        *keys,
        *value_cols,
        "change_id AS last_change_id",
        "change_type = 'delete' AS deletes"
    )
    return latest_per_key(df, keys, ["last_change_id"])


class ChangeFeedTable:
    """A table maintained from a CDC feed of inserts, updates and deletes.

    Changes are ordered by log position rather than arrival, so a batch is written without reading the table.
    Deletes are kept as tombstones, so that an older change cannot restore a deleted row.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, values: Sequence[str]):
        self.key = key
        self.values = values
        self.table = BatchedTable(
            spark, root, [key], lambda df: latest_per_key(df, [key], ["last_change_id"])
        )

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Store the initial snapshot, which must have one row per key. Any change takes precedence over it."""
        cdc_defaults = ["CAST(NULL AS BIGINT) AS last_change_id", "false AS deletes"]
        self.table.add(snapshot_df.selectExpr(self.key, *self.values, *cdc_defaults), 0)

    def apply(self, changes_df: DataFrame) -> None:
        """Apply a batch of changes atomically. Replaying changes is idempotent."""
        self.table.add(
            get_latest_changes(changes_df, [self.key], self.values),
            self.table.facts().get("batch", 0) + 1,
        )

    def read(self) -> DataFrame:
        """Return the non-deleted rows with their ``last_change_id``, which is null for unchanged snapshot rows."""
        return self.table.read().filter("NOT deletes").drop("deletes")
