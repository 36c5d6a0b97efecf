"""Predict parcel transit time from pickup to delivery.

The model is a lookup table of medians, which minimise absolute error, by carrier and pickup weekday. The weekday
matters because parcels picked up late in the week are delayed by the weekend. Groups with too few parcels fall
back to a coarser grouping.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.times import seconds_between
from keyfold.operators.joins import enrich_by_foreign_key
from keyfold.operators.rows import drop_null_keys

MIN_PARCELS = 10
DEFAULT_DELIVERY_HOURS = 72.0


def parcel_journeys(events: DataFrame) -> DataFrame:
    """Return each parcel's first pickup and delivery times, and the ``actual_hours`` between them if positive."""

    def first_event_time(status: str) -> Column:
        return F.min(
            F.when(F.col("delivery_status") == status, F.col("event_timestamp"))
        ).alias(f"{status}_at")

    scans = drop_null_keys(events, "carrier", "tracking_number").filter(
        "delivery_status IN ('picked_up', 'delivered')"
    )
    parcels = scans.groupBy("carrier", "tracking_number").agg(
        first_event_time("picked_up"), first_event_time("delivered")
    )
    hours = seconds_between("picked_up_at", "delivered_at") / 3600
    return parcels.withColumn("actual_hours", F.when(hours > 0, hours))


def fit_delivery_hours(parcels: DataFrame) -> DataFrame:
    """Compute median ``hours`` over a cube of carrier and weekday, where a null key means all values.

    Hours are rounded up to one decimal place, so an exact median needs only a small histogram per group.
    """
    delivered = drop_null_keys(parcels, "actual_hours").withColumn(
        "weekday", F.weekday("picked_up_at")
    )
    medians = delivered.cube("carrier", "weekday").agg(
        (F.median(F.ceil(F.col("actual_hours") * 10)) / 10).alias("hours"),
        F.count("*").alias("parcels"),
    )
    return medians.filter(
        f"parcels >= {MIN_PARCELS} OR (carrier IS NULL AND weekday IS NULL)"
    )


def predict_delivery_hours(parcels: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_hours`` from the most specific model group available for each parcel."""

    def get_medians(*keys: str) -> DataFrame:
        predicates = [
            f"{name} IS {'NOT NULL' if name in keys else 'NULL'}"
            for name in ("carrier", "weekday")
        ]
        return model.filter(" AND ".join(predicates)).select(
            *keys, F.col("hours").alias("_".join(["hours", *keys]))
        )

    enriched = with_weekday = parcels.withColumn("weekday", F.weekday("picked_up_at"))
    for keys in (["carrier", "weekday"], ["carrier"], ["weekday"]):
        enriched = enrich_by_foreign_key(
            enriched,
            get_medians(*keys),
            keys,
            "tracking_number",
            skewed_like=with_weekday,
        )
    estimates = [
        "hours_carrier_weekday",
        "hours_carrier",
        "hours_weekday",
        get_medians().scalar(),
    ]
    return enriched.select(
        *parcels.columns,
        F.coalesce(*estimates, F.lit(DEFAULT_DELIVERY_HOURS)).alias("predicted_hours"),
    )
