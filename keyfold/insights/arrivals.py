"""Source arrival metrics, and the impact of late-arriving data on consumers of a nightly lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.times import (
    explode_date_range,
    run_date_at,
    run_start_of,
    seconds_between,
)
from keyfold.operators.collapse import ranking_columns
from keyfold.operators.reports import total
from keyfold.operators.rows import LANDED_AT, drop_null_keys, union_all, union_labelled
from keyfold.operators.timeline import with_preceding_max
from keyfold.quality.gates import exceeds_max_drop
from keyfold.run import Tables
from keyfold.serving.reads import deduplicate_requests


def count_daily_arrivals(tables: Tables) -> DataFrame:
    """Count ``landed_rows`` per table and day from its first to its last landing date, filling gaps with zero."""
    landed_dates = {
        name: df.select(F.to_date(LANDED_AT).alias("landed_date"))
        for name, df in tables.items()
    }
    counts_df = (
        union_labelled("table_name", landed_dates)
        .groupBy("table_name", "landed_date")
        .count()
    )
    next_landed_date = F.lead("landed_date").over(
        Window.partitionBy("table_name").orderBy("landed_date")
    )
    ranges_df = counts_df.withColumn(
        "last_date", F.coalesce(F.date_sub(next_landed_date, 1), "landed_date")
    )
    return ranges_df.withColumn(
        "day", explode_date_range(F.col("landed_date"), F.col("last_date"))
    ).select(
        "table_name",
        F.col("day").alias("landed_date"),
        F.expr("if(day = landed_date, count, 0)").alias("landed_rows"),
    )


def detect_volume_drops(tables: Tables, max_drop: float) -> DataFrame:
    """Return daily row counts, flagged as ``dropped`` if ``max_drop`` or more below the prior 7-day average."""
    week_window = (
        Window.partitionBy("table_name").orderBy("landed_date").rowsBetween(-7, -1)
    )
    prior_week_rows = F.when(
        F.count("*").over(week_window) == 7, F.sum("landed_rows").over(week_window)
    )
    has_dropped = exceeds_max_drop(
        F.col("prior_week_rows"), 7 * F.col("landed_rows"), max_drop
    )
    return (
        count_daily_arrivals(tables)
        .withColumn("prior_week_rows", prior_week_rows)
        .withColumn("dropped", F.coalesce(has_dropped, F.lit(False)))
    )


def count_late_rows(df: DataFrame, time_col: str) -> DataFrame:
    """Count rows per business date that landed too late for the next day's run, and report the maximum runs missed."""
    missed_runs = F.greatest(
        F.datediff(run_date_at(LANDED_AT), F.to_date(time_col)), F.lit(0)
    )
    return (
        drop_null_keys(df, time_col)
        .groupBy(F.to_date(time_col).alias("business_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(missed_runs > 0).alias("late_rows"),
            F.max(missed_runs).alias("max_missed_runs"),
        )
    )


def estimate_delay_quantiles(
    df: DataFrame, time_col: str, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of the delay from event time (``time_col``) to landing time, using a mergeable sketch.

    Each result is an observed delay, with a relative rank error of at most about 1 / ``accuracy``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    summary_df = drop_null_keys(df, time_col).agg(
        F.count("*").alias("measured_rows"),
        F.percentile_approx(
            seconds_between(time_col, LANDED_AT), fractions, accuracy
        ).alias("delays"),
    )
    quantiles_df = summary_df.select(
        "measured_rows", F.posexplode("delays").alias("place", "delay_seconds")
    )
    return quantiles_df.select(
        F.get(F.lit(list(percentiles)), "place").alias("pct"),
        "measured_rows",
        "delay_seconds",
    )


def count_stale_responses(
    requests_df: DataFrame,
    events_df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Count requests per run date for which ``value_col`` had changed since the run that served them.

    A key's value at a given time comes from its latest event that had landed by then. Request times and run start
    times are unioned with each key's timeline of landed events to look up the value as of each timestamp.
    """
    event = F.struct(*ranking_columns(events_df.drop(LANDED_AT), [key], [time_col]))
    # Events that landed well before the first request are visible to every run, so clamp them to one timestamp.
    timeline_start = requests_df.selectExpr(
        "min(requested_at) - INTERVAL 2 DAYS"
    ).scalar()
    clamped_time = F.greatest(LANDED_AT, timeline_start).alias("moment")
    arrivals_df = drop_null_keys(events_df, key).select(
        key, clamped_time, event.alias("event")
    )
    probes_df = deduplicate_requests(requests_df, key, "requested_at").select(
        key,
        F.stack(
            F.lit(2),
            *(F.col("requested_at"), F.lit(1), F.lit(False)),
            *(run_start_of(run_date_at("requested_at")), F.lit(0), F.lit(True)),
        ).alias("moment", "requests", "served"),
    )
    aggs = [F.sum("requests").alias("requests"), F.max("served").alias("served")]
    timeline_df = (
        union_all([arrivals_df, probes_df])
        .groupBy(key, "moment")
        .agg(F.max("event").alias("event"), *aggs)
    )
    as_of_df = with_preceding_max(timeline_df, key, "moment", "event", "known").filter(
        F.isnotnull("requests")
    )

    # Exactly one value was served per key and run. Requests with a different as-of value are stale.
    values_df = as_of_df.groupBy(
        key, run_date_at("moment").alias("run_date"), f"known.{value_col}"
    ).agg(*aggs)
    report_df = values_df.groupBy("run_date").agg(
        total("requests").alias("requests"),
        total("requests", ~F.col("served")).alias("stale_requests"),
    )
    return report_df.withColumn(
        "stale_share", F.try_divide("stale_requests", "requests")
    )
