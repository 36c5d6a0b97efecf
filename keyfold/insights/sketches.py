"""Sketch-based approximations of metrics that are expensive to compute exactly."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.times import explode_date_range
from keyfold.operators.reports import calendar_days, total
from keyfold.operators.rows import drop_null_keys, union_all

# 2^14 registers: 16 KB per sketch at most, and a standard error of 0.8%.
HLL_BITS = 14

# Approximate number of quantile summary entries per partition. The relative rank error is at most 1 / TILES_PER_RUN.
TILES_PER_RUN = 200
MAX_RUNS = 4_096


def build_daily_key_sketches(df: DataFrame, date_column: str, **keys: str) -> DataFrame:
    """Return one row per ``day`` with its ``row_count`` and a HyperLogLog sketch of each key, named by its keyword."""

    def build_sketch(key: str) -> Column:
        # Hash the key first, because the sketch ignores empty strings.
        return F.hll_sketch_agg(F.when(F.isnotnull(key), F.xxhash64(key)), HLL_BITS)

    return (
        drop_null_keys(df, date_column)
        .groupBy(F.col(date_column).alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            *(build_sketch(key).alias(name) for name, key in keys.items()),
        )
    )


def estimate_rolling_key_counts(
    sketches_df: DataFrame, start_date: date, end_date: date, window_days: int
) -> DataFrame:
    """Merge daily sketches into an exact row count and approximate distinct key counts per ``window_end``."""
    min_end = F.greatest("day", F.lit(start_date))
    max_end = F.least(F.date_add("day", window_days), F.lit(end_date))
    exploded_df = sketches_df.filter(min_end <= max_end).withColumn(
        "window_end", explode_date_range(min_end, max_end)
    )
    dates_df = calendar_days(
        sketches_df.sparkSession, start_date, end_date, "window_end"
    )
    sketch_cols = [
        name for name in sketches_df.columns if name not in ("day", "row_count")
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in sketch_cols
    ]
    return (
        union_all([exploded_df, dates_df])
        .groupBy("window_end")
        .agg(total("row_count").alias("row_count"), *estimates)
    )


def estimate_shard_boundaries(df: DataFrame, key: str, num_shards: int) -> DataFrame:
    """Split distinct keys into ``num_shards`` roughly equal ranges and return the ``upper_key`` of all but the last.

    Spark's quantile sketch does not support strings. Instead, distinct keys are sorted within partitions and split into
    equal-sized tiles, and only each tile's maximum key and size are sorted globally. The keys are shuffled once.
    """
    num_partitions = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_RUNS
    )
    keys_df = drop_null_keys(df, key).select(key)
    [approx_key_count] = keys_df.agg(F.approx_count_distinct(key)).first()
    tile_id = F.expr(
        f"monotonically_increasing_id() DIV {max(approx_key_count // (num_partitions * TILES_PER_RUN), 1)}"
    )
    tiled_keys_df = (
        keys_df.distinct()
        .coalesce(num_partitions)
        .sortWithinPartitions(key)
        .withColumn("tile", tile_id)
    )
    tiles_df = tiled_keys_df.groupBy("tile").agg(
        F.max(key).alias("upper_key"), F.count("*").alias("size")
    )

    window = Window.orderBy("upper_key")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = tiles_df.withColumns(
        {
            "rank": F.sum("size").over(window),
            "all_keys": F.sum("size").over(full_window),
        }
    )
    # A tile provides the upper bound for every shard whose target end rank falls within it.
    first = F.expr(f"(rank - size) * {num_shards} DIV all_keys + 1")
    last = F.expr(f"least(rank * {num_shards} DIV all_keys, {num_shards - 1})")
    boundaries_df = ranked_df.filter(first <= last).withColumn(
        "boundary_no", F.explode(F.sequence(first, last))
    )
    return boundaries_df.select(F.col("boundary_no").cast("int"), "upper_key")


def find_hot_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of rows with a non-null key, with their row counts.

    A frequent-items sketch finds at most 2 / ``min_share`` candidates, with no false negatives. A second
    pass counts only those candidates, so the long tail of other keys is never shuffled.
    """
    keys_df = drop_null_keys(df, key).select(F.col(key).alias("key_value"))
    freq_df = keys_df.freqItems(["key_value"], min_share / 2)
    candidates_df = freq_df.select(
        F.explode("key_value_freqItems").alias("candidate")
    ).limit(math.ceil(2 / min_share))
    joined_df = keys_df.join(
        F.broadcast(candidates_df), F.col("key_value") == F.col("candidate"), "left"
    )
    counts_df = joined_df.groupBy(F.col("candidate").alias("key_value")).agg(
        F.count("*").alias("approx_rows")
    )
    share = F.col("approx_rows") / F.sum("approx_rows").over(Window.partitionBy())
    hot_keys_df = counts_df.withColumn("share", share).filter(
        F.col("share") >= min_share
    )
    return drop_null_keys(hot_keys_df, "key_value").drop("share")
