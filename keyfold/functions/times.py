"""Helpers for TIMESTAMP_NTZ arithmetic and the nightly schedule, all independent of the session time zone."""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_HOUR = 2


def run_start(run_date: date) -> datetime:
    """Return the run's start time, which is the exclusive landing-time cutoff for its input rows."""
    return datetime.combine(run_date, time(RUN_HOUR))


def timestamp_literal(timestamp: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def run_date_at(timestamp_col: str) -> Column:
    """Return the date of the latest run that started at or before ``timestamp_col``."""
    return F.expr(f"CAST(`{timestamp_col}` - INTERVAL {RUN_HOUR} HOURS AS DATE)")


def run_start_of(run_date: Column) -> Column:
    """Return the start timestamp for each run date."""
    return run_date.cast("timestamp_ntz") + F.expr(f"INTERVAL {RUN_HOUR} HOURS")


def first_run_date_after(timestamp_col: str) -> Column:
    """Return the date of the first run to include a row that landed at ``timestamp_col``."""
    return F.date_add(run_date_at(timestamp_col), 1)


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the signed number of seconds from ``start_col`` to ``end_col``, with microsecond precision."""
    return F.expr(
        f"CAST(CAST(`{end_col}` - `{start_col}` AS DECIMAL(18, 6)) AS DOUBLE)"
    )


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which would convert it to the session time zone."""
    midnight = F.to_date(timestamp_col).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp_col))


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    return F.explode(F.sequence(start_date, end_date))
