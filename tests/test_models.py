"""Tests for model accuracy on holdout data and for data leakage into training."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from statistics import mean

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from keyfold.jobs import learned
from keyfold.jobs.common import ORDERS
from keyfold.models.ticket_risk import score_ticket_risk, train_ticket_risk
from keyfold.models.volume import forecast_volume
from keyfold.session import create_small_df
from tests.support import assert_same_rows, fetch_sql_rows

PARCELS_SQL = """
    SELECT *, CASE WHEN delivered_at > picked_up_at
              THEN (epoch_us(delivered_at) - epoch_us(picked_up_at)) / 1e6 / 3600 END AS hours
    FROM (
        SELECT carrier, tracking_number, min(event_timestamp) FILTER (delivery_status = 'picked_up') AS picked_up_at,
               min(event_timestamp) FILTER (delivery_status = 'delivered') AS delivered_at
        FROM raw_shipment_events WHERE carrier NOTNULL AND tracking_number NOTNULL GROUP BY ALL
    )"""
SCORED_ORDERS_SQL = """
    SELECT order_id, EXISTS (FROM raw_support_tickets t WHERE t.order_id = o.order_id)
    FROM (SELECT DISTINCT order_id FROM raw_orders WHERE order_id NOTNULL AND order_date >= DATE '2026-05-01') o"""


def _copy_with_filters(source: str, target: Path, **filters) -> str:
    for name in ORDERS.sources:
        pq.write_table(
            pq.read_table(f"{source}/{name}.parquet", filters=filters.get(name)),
            target / f"{name}.parquet",
        )
    return str(target)


def test_volume_forecast_outperforms_recent_mean_baseline(spark, large_data_dir):
    forecast = learned.learned_volume_forecast(spark, large_data_dir).collect()
    for table in ("raw_orders", "raw_order_items"):
        days = [row for row in forecast if row.table_name == table]
        counts = dict(
            fetch_sql_rows(
                f"SELECT landed_at::DATE, count(*) FROM {table} GROUP BY 1",
                large_data_dir,
            )
        )
        recent_mean = mean(
            counts[date(2026, 6, 2) - timedelta(lag)] for lag in range(28)
        )
        assert sorted(day.landed_date for day in days) == [
            date(2026, 6, day) for day in range(3, 31)
        ]
        assert all(day.actual_rows == counts[day.landed_date] for day in days)
        mae = mean(abs(day.actual_rows - day.expected_rows) for day in days)
        assert mae <= 0.6 * mean(abs(day.actual_rows - recent_mean) for day in days)
        assert (
            sum(day.low_rows <= day.actual_rows <= day.high_rows for day in days) >= 21
        )
        assert mean(day.high_rows - day.low_rows for day in days) <= mean(
            day.actual_rows for day in days
        )


def test_volume_forecast_ignores_outages_and_holdout_days(spark):
    start = datetime(2026, 1, 5)
    baseline = {day: 0 if day % 7 == 6 else 40 for day in range(77)}
    observed = baseline | {22: 0, 45: 1, 71: 500, 72: 0}
    landing_times = [
        start + timedelta(day) for day, count in observed.items() for _ in range(count)
    ]
    df = create_small_df(spark, zip(landing_times), "landed_at timestamp_ntz")
    tables = {"steady": df, "silent": df.limit(0)}
    forecast = sorted(
        forecast_volume(tables, date(2026, 3, 16), date(2026, 3, 22)).collect()
    )
    assert [row[2:] for row in forecast[:7]] == [(0, 0, 0, 0)] * 7
    assert [row.actual_rows for row in forecast[7:]] == [
        observed[day] for day in range(70, 77)
    ]
    assert [row.expected_rows for row in forecast[7:]] == pytest.approx(
        [baseline[day] for day in range(70, 77)]
    )


def test_volume_prediction_intervals_are_valid_on_edge_cases(spark, awkward_dir):
    forecast = learned.learned_volume_forecast(spark, awkward_dir).collect()
    assert len(forecast) == 56
    assert all(
        0 <= row.low_rows <= row.expected_rows <= row.high_rows < math.inf
        for row in forecast
    )


def test_ticket_risk_meets_auc_and_calibration_targets_without_leakage(
    spark, data_dir, tmp_path
):
    scores = learned.learned_ticket_risk(spark, data_dir).toPandas()
    assert_same_rows(
        zip(scores.order_id, scores.had_ticket),
        fetch_sql_rows(SCORED_ORDERS_SQL, data_dir),
    )
    positive_count = scores.had_ticket.sum()
    negative_count = (~scores.had_ticket).sum()
    auc = (
        scores.ticket_risk.rank()[scores.had_ticket].mean() - (positive_count + 1) / 2
    ) / negative_count
    assert auc >= 0.65
    assert scores.ticket_risk.mean() == pytest.approx(
        scores.had_ticket.mean(), abs=0.05
    )

    not_in_holdout = ~pc.field("order_id").isin(list(scores.order_id))
    filtered_dir = _copy_with_filters(
        data_dir, tmp_path, raw_support_tickets=not_in_holdout
    )
    rescored = learned.learned_ticket_risk(spark, filtered_dir).toPandas()
    assert not rescored.had_ticket.any()
    assert_same_rows(
        zip(rescored.order_id, rescored.ticket_risk),
        zip(scores.order_id, scores.ticket_risk),
    )


def test_ticket_risk_scores_every_edge_case_order(spark, awkward_dir):
    scores = learned.learned_ticket_risk(spark, awkward_dir).collect()
    assert_same_rows(
        [row[:2] for row in scores], fetch_sql_rows(SCORED_ORDERS_SQL, awkward_dir)
    )
    assert all(0 <= row.ticket_risk <= 1 for row in scores)


def test_delivery_model_outperforms_median_baseline_without_leakage(
    spark, data_dir, tmp_path
):
    parcels = learned.learned_delivery_hours(spark, data_dir).collect()
    [(median,)] = fetch_sql_rows(
        f"SELECT median(hours) FROM ({PARCELS_SQL}) WHERE delivered_at < DATE '2026-05-15'",
        data_dir,
    )
    delivered = [row for row in parcels if row.actual_hours]
    mae = mean(abs(row.actual_hours - row.predicted_hours) for row in delivered)
    assert mae <= 0.6 * mean(abs(row.actual_hours - median) for row in delivered)

    cutoff_filter = (pc.field("delivery_status") != "delivered") | (
        pc.field("event_timestamp") < datetime(2026, 5, 15)
    )
    filtered_dir = _copy_with_filters(
        data_dir, tmp_path, raw_shipment_events=cutoff_filter
    )
    rescored_df = learned.learned_delivery_hours(spark, filtered_dir)
    assert_same_rows(
        rescored_df, [(*row[:3], None, row.predicted_hours) for row in parcels]
    )


@pytest.mark.parametrize("score_from", [datetime(2026, 5, 15), datetime(2020, 1, 1)])
def test_delivery_model_scores_every_parcel_even_without_history(
    spark, awkward_dir, score_from
):
    parcels = learned.learned_delivery_hours(spark, awkward_dir, score_from).collect()
    expected_sql = f"SELECT * EXCLUDE (delivered_at) FROM ({PARCELS_SQL}) WHERE picked_up_at >= TIMESTAMP '{score_from}'"
    assert_same_rows(
        [row[:4] for row in parcels], fetch_sql_rows(expected_sql, awkward_dir)
    )
    assert all(0 < row.predicted_hours < math.inf for row in parcels)


def test_oldest_landing_day_affects_forecast(spark):
    def predict_row_count(rows_on_oldest_day: int) -> float:
        days_df = spark.range(10 - rows_on_oldest_day, 3000).selectExpr(
            "int(greatest(id, 0) DIV 10) AS day"
        )
        landed_df = days_df.selectExpr(
            "CAST(DATE '2025-01-01' + day AS TIMESTAMP_NTZ) AS landed_at"
        )
        forecast_date = date(2025, 1, 1) + timedelta(300)
        return (
            forecast_volume({"rows": landed_df}, forecast_date, forecast_date)
            .first()
            .expected_rows
        )

    assert predict_row_count(10) == pytest.approx(10) != predict_row_count(25)


def test_ticket_risk_distinguishes_large_feature_values(spark, tmp_path):
    features = [
        "pow(10, id % 9) AS total_amount",
        "1 + id % 100 AS item_count",
        "'c' carrier",
        "'t' loyalty_tier",
    ]
    train_df = spark.range(900).selectExpr(
        *features, "id % 100 + 9 * (id % 9) > 99 AS had_ticket"
    )
    train_ticket_risk(train_df, f"{tmp_path}/model")
    rows = [
        (amount, item_count, "c", "t")
        for amount, item_count in [(2e6, 60), (2e6, 90), (9e7, 90)]
    ]
    df = create_small_df(
        spark,
        rows,
        "total_amount double, item_count bigint, carrier string, loyalty_tier string",
    )
    low, middle, high = (
        row.ticket_risk for row in score_ticket_risk(df, f"{tmp_path}/model").collect()
    )
    assert low < middle < high
