"""Skew-aware temporal operators: as-of joins and validity periods.

A window partitioned only by key would send all rows of a hot key to one task. Hot keys are therefore split into
time slices of roughly equal size. Each slice is windowed independently, and one summary row per slice carries
state across slice boundaries. Other keys are not split: their ``_slice`` is null, and they have no summary rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from keyfold.functions.values import with_pushdown_barrier
from keyfold.operators.collapse import latest_per_key, ranking_columns
from keyfold.operators.joins import enrich_by_foreign_key, hot_key_sizes
from keyfold.operators.rows import drop_null_keys, union_all
from keyfold.operators.sizes import is_small
from keyfold.session import materialize

# Timestamps sampled per slice to choose boundaries. This keeps most slices within 25% of the mean slice size.
SAMPLES_PER_SLICE = 32


def with_preceding_max(
    df: DataFrame, key: str, time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the maximum ``value_col`` over the key's earlier rows. (key, time) must be unique."""
    sliced_df = _with_slices(df, key, time_col)
    slice_max = (
        sliced_df.filter("_slice IS NOT NULL")
        .groupBy(key, "_slice")
        .agg(F.max(value_col).alias(value_col))
    )
    prior_max = slice_max.select(
        key,
        "_slice",
        F.max(value_col)
        .over(_preceding_rows(_cross_slice_window(key)))
        .alias("_carried"),
    )
    max_in_slice = F.max(value_col).over(
        _preceding_rows(_within_slice_window(key, time_col))
    )
    joined_df = sliced_df.join(prior_max, [key, "_slice"], "left")
    return joined_df.select(
        *df.columns, F.greatest(max_in_slice, "_carried").alias(output_col)
    )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    as_of: str,
    event_time: str,
    spread_by: str,
) -> DataFrame:
    """Left-join each row to the latest event for its key strictly before the time in its ``as_of`` column.

    Ties are broken as in ``latest_per_key``. To avoid pairing each row with every event for its key, the distinct
    as-of times are merged into the event timeline, resolved to their latest event, and equi-joined back.
    """
    event_struct = F.struct(*ranking_columns(events, [key], [event_time]))
    combined_df = union_all(
        [
            events.select(
                key, F.col(event_time).alias(as_of), event_struct.alias("_event")
            ),
            df.select(key, as_of, F.lit(True).alias("_asked")),
        ]
    )
    timeline = (
        drop_null_keys(combined_df, key, as_of)
        .groupBy(key, as_of)
        .agg(F.max("_event").alias("_event"), F.max("_asked").alias("_asked"))
    )
    latest_events = with_preceding_max(
        timeline, key, as_of, "_event", "_latest"
    ).filter("_asked")
    return enrich_by_foreign_key(
        df, latest_events.select(key, as_of, "_latest.*"), [key, as_of], spread_by
    )


def validity_periods(
    versions: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Build numbered SCD Type 2 periods, from ``valid_from`` to ``valid_to`` (exclusive), without gaps or overlaps.

    Versions with the same timestamp are deduplicated to the one with the greatest values. A version that leaves
    ``columns`` unchanged does not start a new period.
    """
    deduped = latest_per_key(
        drop_null_keys(versions, key, time_col).select(key, time_col, *columns),
        [key, time_col],
        [],
    )
    sliced_df = _with_slices(
        deduped.select(key, time_col, F.struct(*columns).alias("_values")),
        key,
        time_col,
    )
    across_slices = _cross_slice_window(key)
    within_slice = _within_slice_window(key, time_col)

    slice_ends = (
        sliced_df.filter("_slice IS NOT NULL")
        .groupBy(key, "_slice")
        .agg(F.max_by("_values", time_col).alias("_last"))
    )
    previous_slice_ends = slice_ends.select(
        key, "_slice", F.lag("_last").over(across_slices).alias("_inherited")
    )
    changes = (
        sliced_df.join(previous_slice_ends, [key, "_slice"], "left")
        .withColumn(
            "_previous", F.coalesce(F.lag("_values").over(within_slice), "_inherited")
        )
        .filter("NOT (_previous <=> _values)")
    )

    slice_stats = (
        changes.filter("_slice IS NOT NULL")
        .groupBy(key, "_slice")
        .agg(F.count("*").alias("_changes"), F.min(time_col).alias("_first"))
    )
    cross_slice_stats = slice_stats.select(
        key,
        "_slice",
        F.sum("_changes")
        .over(_preceding_rows(across_slices))
        .alias("_earlier_changes"),
        F.lead("_first").over(across_slices).alias("_next_change"),
    )
    version_no = F.row_number().over(within_slice) + F.coalesce(
        "_earlier_changes", F.lit(0)
    )
    return changes.join(cross_slice_stats, [key, "_slice"], "left").select(
        key,
        version_no.cast("int").alias("version_no"),
        F.col(time_col).alias("valid_from"),
        F.coalesce(F.lead(time_col).over(within_slice), "_next_change").alias(
            "valid_to"
        ),
        "_values.*",
    )


def _with_slices(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Add ``_slice``, an index that increases with time within a hot key and is null for all other keys."""
    null_slice = F.lit(None).cast("int")
    if is_small(df):
        return df.withColumn("_slice", null_slice)
    df = materialize(df, "timeline")
    boundaries = materialize(_slice_boundaries(df, key, time_col), "time-cuts")
    [max_boundary_count] = boundaries.agg(F.max(F.size("_cuts"))).first()
    if not max_boundary_count:
        return df.withColumn("_slice", null_slice)

    # Binary search for the number of boundaries at or before the row's timestamp, unrolled to allow codegen.
    sliced_df = df.join(F.broadcast(boundaries), key, "left").withColumn(
        "_slice", F.when(F.isnotnull("_cuts"), 0)
    )
    for step in (2**bit for bit in reversed(range(max_boundary_count.bit_length()))):
        reached_boundary = f"get(_cuts, _slice + {step - 1}) <= `{time_col}`"
        sliced_df = sliced_df.withColumn(
            "_slice", F.expr(f"_slice + if({reached_boundary}, {step}, 0)")
        )
    return sliced_df.select(*df.columns, with_pushdown_barrier("_slice"))


def _slice_boundaries(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return each hot key's sorted slice start times as ``_cuts``, a bounded array of about ``_pieces`` entries."""
    hot_df = df.join(F.broadcast(hot_key_sizes(df, [key])), key)
    sampled_df = hot_df.filter(
        F.pmod(F.xxhash64(key, time_col), "_rows")
        < F.col("_pieces") * SAMPLES_PER_SLICE
    )
    boundaries = F.filter(
        F.sort_array(F.collect_list(time_col)),
        lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0,
    )
    return sampled_df.groupBy(key).agg(boundaries.alias("_cuts"))


def _cross_slice_window(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy("_slice")


def _within_slice_window(key: str, time_col: str) -> WindowSpec:
    return Window.partitionBy(key, "_slice").orderBy(time_col)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
