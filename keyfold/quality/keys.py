"""Key audits: orphaned foreign keys, and keys whose latest record is ambiguous."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.values import normalize_key, concat_matching_names
from keyfold.operators.collapse import latest_per_key
from keyfold.operators.rows import LANDED_AT, drop_null_keys, union_labelled
from keyfold.run import Tables


def orphan_keys(child_tables: Tables, parent_df: DataFrame, column: str) -> DataFrame:
    """For each child table, return the values of ``column`` that are missing from ``parent_df``.

    ``near_match`` flags keys that differ from a parent key only in case or padding, which suggests a typo
    rather than a missing row.
    """
    key = F.col(column).alias("key_value")
    child_keys = {
        name: drop_null_keys(df, column).select(key, LANDED_AT)
        for name, df in child_tables.items()
    }
    child_keys_df = (
        union_labelled("table_name", child_keys)
        .groupBy("table_name", "key_value")
        .agg(
            F.count("*").alias("orphan_rows"), F.min(LANDED_AT).alias("first_landed_at")
        )
    )
    parent_keys_df = drop_null_keys(parent_df, column).select(key)
    orphans_df = flag_near_matches(
        child_keys_df.join(parent_keys_df.distinct(), "key_value", "left_anti"),
        parent_keys_df,
        "key_value",
    )
    return orphans_df.select(
        "table_name",
        F.lit(column).alias("column_name"),
        "key_value",
        "orphan_rows",
        "first_landed_at",
        "near_match",
    )


def flag_near_matches(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Add ``near_match``: whether ``reference_df`` contains the key, ignoring case and surrounding spaces."""
    normalized_df = (
        reference_df.select(normalize_key(key).alias("_canonical"))
        .distinct()
        .withColumn("near_match", F.lit(True))
    )
    joined_df = df.withColumn("_canonical", normalize_key(key)).join(
        normalized_df, "_canonical", "left"
    )
    return joined_df.select(*df.columns, F.isnotnull("near_match").alias("near_match"))


def find_latest_record_conflicts(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return keys whose latest records share a timestamp but differ, so the tie-breaker decides which is served.

    Aggregates by distinct row, then by key and timestamp, then by key. Each step uses partial aggregation before
    the shuffle, so neither hot keys nor heavily duplicated rows overload a single task.
    """
    value_cols = [name for name in df.columns if name not in (key, time_col, LANDED_AT)]
    row_counts_df = (
        drop_null_keys(df, key)
        .groupBy(key, time_col, *value_cols)
        .agg(F.count("*").alias("copies"))
    )
    per_timestamp_df = row_counts_df.groupBy(
        F.col(key).alias("key_value"), time_col
    ).agg(
        F.sum("copies").alias("tied_rows"),
        F.count("*").alias("variants"),
        concat_matching_names(
            {name: _has_multiple_values(name) for name in value_cols}
        ).alias("differing_columns"),
    )
    return (
        latest_per_key(per_timestamp_df, ["key_value"], [time_col])
        .filter("variants > 1")
        .drop(time_col)
    )


def _has_multiple_values(column: str) -> Column:
    """Check whether a group has more than one distinct value, counting null as a value."""
    return F.expr(
        f"min(`{column}`) != max(`{column}`) OR count(`{column}`) NOT IN (0, count(*))"
    )
