"""Jobs that build domain and lookup tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keyfold.jobs.common import EXTRACT_RUN, ORDERS, SHOP
from keyfold.plans.build import build, refresh_domain
from keyfold.plans.config import load_config
from keyfold.plans.division import Division
from keyfold.plans.preflight import preflight
from keyfold.plans.workspace import Workspace
from keyfold.run import Run
from keyfold.shop import CONFIG_DIR, shop_config
from keyfold.sources.tables import read_tables

WHOLESALE_EXTRACT_DATE = date(2001, 8, 1)


def domain_orders(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Write the driving domain: the latest version of every order in the rolling window."""
    return _build_domain(spark, data_dir, "orders", "raw_orders", run)


def domain_customer_attributes(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Write the latest profile for each customer."""
    return _build_domain(spark, data_dir, "customer_attributes", "raw_customers", run)


def domain_order_items(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Write the line item count, total quantity and distinct product count for each order."""
    return _build_domain(spark, data_dir, "order_items", "raw_order_items", run)


def domain_shipment(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Write the latest shipment scan for each order."""
    return _build_domain(spark, data_dir, "shipment", "raw_shipment_events", run)


def domain_customer_support(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Write the count and latest date of non-closed tickets for each order."""
    return _build_domain(
        spark, data_dir, "customer_support", "raw_support_tickets", run
    )


def order_lookup_build(
    spark: SparkSession,
    data_dir: str,
    run: Run = EXTRACT_RUN,
    min_rows: int = ORDERS.min_rows,
) -> DataFrame:
    """Reduce five sources to one row per key, validate the orders, and write one wide row per recent order."""
    return _build_lookup(spark, data_dir, replace(ORDERS, min_rows=min_rows), run)


def customer_lookup_build(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Write one wide row per customer: profile, recent orders and open tickets."""
    return _build_lookup(spark, data_dir, SHOP.division("customers"), run)


def product_lookup_build(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Write one wide row per product: its recent orders, buyers and open tickets."""
    return _build_lookup(spark, data_dir, SHOP.division("products"), run)


def ticket_lookup_build(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Write one wide row per recent ticket, with its customer, order and shipment."""
    return _build_lookup(spark, data_dir, SHOP.division("tickets"), run)


def added_domain_lookup(
    spark: SparkSession, data_dir: str, run_date: date = EXTRACT_RUN.run_date
) -> DataFrame:
    """Build the order lookup with a sixth domain and a shorter window, both from a configuration overlay."""
    config = shop_config("delivery_timing.toml")
    return _build_lookup(
        spark,
        data_dir,
        config.division("orders"),
        config.run(run_date),
        check_first=True,
    )


def integer_key_order_lookup(
    spark: SparkSession, data_dir: str, run_date: date = WHOLESALE_EXTRACT_DATE
) -> DataFrame:
    """Build the order lookup from the wholesale system, which has integer keys and different column names."""
    config = load_config(CONFIG_DIR / "wholesale.toml")
    return _build_lookup(
        spark, data_dir, config.division("wholesale_orders"), config.run(run_date)
    )


def _build_domain(
    spark: SparkSession, data_dir: str, name: str, source: str, run: Run
) -> DataFrame:
    return refresh_domain(
        Workspace.scratch(spark, name),
        ORDERS,
        name,
        read_tables(spark, data_dir, [source]),
        run,
    )


def _build_lookup(
    spark: SparkSession,
    data_dir: str,
    division: Division,
    run: Run,
    check_first: bool = False,
) -> DataFrame:
    workspace = Workspace.scratch(spark, division.name)
    sources = read_tables(spark, data_dir, division.sources)
    if check_first:
        preflight(division, sources, run)
    return workspace.lookup(division).read(build(workspace, division, sources, run))
