"""Forecast each source's daily volume using a linear trend with multiplicative day-of-week seasonality.

Tables are first aggregated to one row per day, so all later steps scale only with the number of days.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.times import explode_date_range
from keyfold.insights.arrivals import count_daily_arrivals
from keyfold.operators.rows import union_all
from keyfold.run import Tables

# Training uses every day since data first landed, with weights that decay exponentially at this half-life.
HALF_LIFE_DAYS = 90

# Days below this fraction of their weekday's usual volume are treated as outages and excluded from the trend fit.
OUTAGE_RATIO = 0.25

# Half-width of the prediction interval, in standard deviations.
RANGE_DEVIATIONS = 3


def forecast_volume(
    tables: Tables,
    start_date: date,
    end_date: date,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return actual and expected row counts, with a prediction interval, for each table and day.

    Covers ``start_date`` to ``end_date`` inclusive. Training uses the full history strictly before ``start_date``.
    """
    daily_counts = _build_daily_series(tables, start_date, end_date)
    model = fit_volume(
        daily_counts.filter(F.col("landed_date") < F.lit(start_date)), half_life_days
    )
    forecast_days = daily_counts.filter(F.col("landed_date") >= F.lit(start_date)).join(
        model, ["table_name", "weekday"], "left"
    )
    expected = F.greatest(F.expr("(intercept + slope * day) * factor"), F.lit(0.0))
    # Use the Poisson standard deviation as a floor, since counts vary at least that much even with a stable history.
    margin = RANGE_DEVIATIONS * F.greatest(
        expected * F.col("deviation"), F.sqrt(expected)
    )
    return forecast_days.select(
        "table_name",
        "landed_date",
        F.col("landed_rows").alias("actual_rows"),
        expected.alias("expected_rows"),
        F.greatest(expected - margin, F.lit(0.0)).alias("low_rows"),
        (expected + margin).alias("high_rows"),
    )


def fit_volume(
    daily_counts: DataFrame, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Return the seasonal ``factor``, trend ``slope`` and ``intercept``, and relative error per table and weekday."""
    table_window = Window.partitionBy("table_name")
    weekday_window = Window.partitionBy("table_name", "weekday")
    active = daily_counts.withColumn(
        "so_far", F.sum("landed_rows").over(table_window.orderBy("day"))
    ).filter("so_far > 0")
    seasonal = (
        active.withColumn(
            "level",
            F.avg("landed_rows").over(table_window.orderBy("day").rowsBetween(-3, 3)),
        )
        .withColumn(
            "factor",
            F.median(F.try_divide("landed_rows", "level")).over(weekday_window),
        )
        .filter(f"factor > 0 AND landed_rows >= {OUTAGE_RATIO} * level * factor")
        .withColumn("adjusted", F.expr("landed_rows / factor"))
    )
    age_days = F.max("day").over(table_window) - F.col("day")
    weighted = seasonal.withColumn(
        "weight", F.pow(F.lit(0.5), age_days / half_life_days)
    )

    def weighted_mean(expr: str) -> Column:
        return F.sum(F.expr(f"weight * ({expr})")).over(table_window) / F.sum(
            "weight"
        ).over(table_window)

    with_means = weighted.withColumns(
        {"mean_day": weighted_mean("day"), "mean_rows": weighted_mean("adjusted")}
    )
    slope = F.try_divide(
        weighted_mean("(day - mean_day) * (adjusted - mean_rows)"),
        weighted_mean("pow(day - mean_day, 2)"),
    )
    with_trend = with_means.withColumn("slope", F.coalesce(slope, F.lit(0.0)))
    with_trend = with_trend.withColumn(
        "intercept", F.expr("mean_rows - slope * mean_day")
    )
    rmse = F.sqrt(weighted_mean("pow(adjusted - (intercept + slope * day), 2)"))
    fitted = with_trend.withColumn("deviation", F.try_divide(rmse, "mean_rows"))
    return fitted.select(
        "table_name", "weekday", "factor", "slope", "intercept", "deviation"
    ).distinct()


def _build_daily_series(tables: Tables, start_date: date, end_date: date) -> DataFrame:
    counts = count_daily_arrivals(tables)
    table_names = counts.sparkSession.range(1).select(
        F.explode(F.lit(list(tables))).alias("table_name")
    )
    first_arrivals = (
        union_all([counts, table_names])
        .groupBy("table_name")
        .agg(F.min("landed_date").alias("start"))
    )
    date_spine = first_arrivals.select(
        "table_name",
        explode_date_range(F.least("start", F.lit(start_date)), F.lit(end_date)).alias(
            "landed_date"
        ),
    )
    filled = date_spine.join(counts, ["table_name", "landed_date"], "left").fillna(
        {"landed_rows": 0}
    )
    return filled.withColumns(
        {
            "day": F.datediff("landed_date", F.lit(start_date)),
            "weekday": F.weekday("landed_date"),
        }
    )
