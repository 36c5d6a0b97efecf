"""Jobs that train models on historical data and score a later holdout period to evaluate accuracy."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.times import timestamp_literal
from keyfold.jobs.common import EXTRACT_RUN, ORDERS, read_raw_tables
from keyfold.models import delivery, ticket_risk
from keyfold.models.volume import forecast_volume
from keyfold.run import Run
from keyfold.session import scratch_folder, materialize
from keyfold.shop import collapse
from keyfold.sources.tables import read_table, read_tables
from keyfold.storage.versioned import VersionedTable


def learned_volume_forecast(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN, days: int = 28
) -> DataFrame:
    """Forecast recent daily row counts from earlier data to distinguish weekly seasonality from real volume drops."""
    tables = read_tables(spark, data_dir, ["raw_orders", "raw_order_items"])
    return forecast_volume(
        tables, run.nights_before(days).run_date, run.nights_before(1).run_date
    )


def learned_ticket_risk(
    spark: SparkSession, data_dir: str, score_from: date = date(2026, 5, 1)
) -> DataFrame:
    """Train a support ticket risk model on older orders and write scores for newer orders as a domain table."""
    sources = read_raw_tables(spark, data_dir)
    folder = scratch_folder(spark, "ticket-risk")
    all_time_domains = ORDERS.domain_rows(sources, EXTRACT_RUN) | {
        "orders": collapse.latest_orders(sources["raw_orders"])
    }
    enrichments = [
        enrichment
        for enrichment in ORDERS.lookup.enrichments
        if enrichment.domain != "customer_support"
    ]
    features = replace(ORDERS.lookup, enrichments=enrichments)(
        all_time_domains, EXTRACT_RUN
    )
    labelled = ticket_risk.with_ticket_label(features, sources["raw_support_tickets"])
    orders = materialize(
        labelled.select(
            "order_id", "order_date", "had_ticket", *ticket_risk.INPUT_COLUMNS
        ),
        "labelled",
    )

    ticket_risk.train_ticket_risk(
        orders.filter(F.col("order_date") < score_from), f"{folder}/model"
    )
    predictions = ticket_risk.score_ticket_risk(
        orders.filter(F.col("order_date") >= score_from), f"{folder}/model"
    )
    scores_table = VersionedTable(spark, f"{folder}/scores")
    return scores_table.read(
        scores_table.replace(
            predictions.select("order_id", "had_ticket", "ticket_risk")
        )
    )


def learned_delivery_hours(
    spark: SparkSession, data_dir: str, score_from: datetime = datetime(2026, 5, 15)
) -> DataFrame:
    """Fit a delivery time model on parcels delivered before ``score_from`` and score those picked up since."""
    parcels = delivery.parcel_journeys(
        read_table(spark, data_dir, "raw_shipment_events")
    )
    model_table = VersionedTable(spark, scratch_folder(spark, "delivery-model"))
    cutoff = timestamp_literal(score_from)
    model_table.replace(
        delivery.fit_delivery_hours(parcels.filter(F.col("delivered_at") < cutoff))
    )
    holdout_parcels = parcels.filter(F.col("picked_up_at") >= cutoff).drop(
        "delivered_at"
    )
    return delivery.predict_delivery_hours(holdout_parcels, model_table.read())
