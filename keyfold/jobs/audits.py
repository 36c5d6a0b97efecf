"""Jobs that profile the source data and audit how the pipeline transforms it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyfold.jobs.common import EXTRACT_RUN, ORDERS, read_raw_tables
from keyfold.operators.diff import changed_rows
from keyfold.operators.rows import (
    LOADED_AT,
    in_window,
    status_is_not,
    union_all,
    union_labelled,
)
from keyfold.quality import coverage, gates, keys, profiles
from keyfold.quality.contracts import audit_contract
from keyfold.run import Run
from keyfold.serving.conform import audit_serving_types
from keyfold.serving.reads import suggest_keys
from keyfold.session import map_concurrently, materialize
from keyfold.shop import domains, shop_config, views
from keyfold.shop.collapse import CLOSED
from keyfold.sources.tables import read_table, read_tables

# Foreign key column -> (parent table, child tables that reference it).
FOREIGN_KEYS = {
    "order_id": (
        "raw_orders",
        ["raw_order_items", "raw_shipment_events", "raw_support_tickets"],
    ),
    "customer_id": ("raw_customers", ["raw_orders", "raw_support_tickets"]),
}

# Versioned table -> (key column, ordering column used to select the latest record).
VERSIONED_BY = {
    "raw_orders": ("order_id", "order_date"),
    "raw_customers": ("customer_id", "updated_at"),
    "raw_shipment_events": ("order_id", "event_timestamp"),
}


def enrichment_misses(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Count the unmatched orders in each enrichment join, to detect a source that has stopped matching."""
    return coverage.enrichment_misses(
        ORDERS.lookup, ORDERS.domain_rows(read_raw_tables(spark, data_dir), run)
    )


def serving_type_audit(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Count the lookup values that violate the serving schema, before they cause a long import to fail."""
    lookup_df = ORDERS.assemble(read_raw_tables(spark, data_dir), run)
    return audit_serving_types(
        lookup_df, ORDERS.key, ORDERS.serving.types, ORDERS.serving.max_lengths
    )


def contract_audit(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Validate each domain's columns, types and values against its shipped schema and an incorrectly edited one."""
    divisions = {
        "shipped": ORDERS,
        "edited": shop_config("edited_declarations.toml").division(ORDERS.name),
    }
    domain_dfs = ORDERS.domain_rows(read_raw_tables(spark, data_dir), run)

    def audit_domain(name: str) -> DataFrame:
        df = materialize(domain_dfs[name], name)
        schemas = {
            label: StructType.fromDDL(division.domains[name].schema)
            for label, division in divisions.items()
        }
        reports = {
            label: audit_contract(df, schema, schema.names[0])
            for label, schema in schemas.items()
        }
        return union_labelled("declaration", reports)

    report_df = union_labelled(
        "domain_name", map_concurrently(spark, audit_domain, domain_dfs)
    )
    return report_df.select("declaration", "domain_name", *report_df.columns[2:])


def source_row_accounting(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Reconcile row counts from each raw source to the lookup, so that no rows are dropped silently."""
    raw = read_raw_tables(spark, data_dir)
    driving_df = domains.orders(raw, run)
    no_filter = F.lit(True)
    inputs = {
        "orders": (
            raw["raw_orders"],
            "order_id",
            in_window("order_date", run.window_days, run.run_date),
        ),
        "customer_attributes": (raw["raw_customers"], "customer_id", no_filter),
        "order_items": (raw["raw_order_items"], "order_id", no_filter),
        "shipment": (raw["raw_shipment_events"], "order_id", no_filter),
        "customer_support": (
            raw["raw_support_tickets"],
            "order_id",
            status_is_not("ticket_status", CLOSED),
        ),
    }
    reports = {
        name: coverage.reconcile_source_rows(df, key, cond, driving_df)
        for name, (df, key, cond) in inputs.items()
    }
    return union_labelled("domain_name", reports)


def orphan_keys_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign keys with no matching order or customer, which the joins would silently ignore."""
    raw = read_raw_tables(spark, data_dir)
    return union_all(
        keys.orphan_keys(
            {name: raw[name] for name in child_tables}, raw[parent_table], column
        )
        for column, (parent_table, child_tables) in FOREIGN_KEYS.items()
    )


def ambiguous_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys whose latest records tie with conflicting values, so the tie-breaker decides which is served."""
    raw = read_tables(spark, data_dir, VERSIONED_BY)
    return union_labelled(
        "table_name",
        {
            name: keys.find_latest_record_conflicts(raw[name], *VERSIONED_BY[name])
            for name in raw
        },
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column, to help define schemas and serving length limits that match the data."""
    raw = read_raw_tables(spark, data_dir)
    return union_labelled(
        "table_name", {name: profiles.column_profile(df) for name, df in raw.items()}
    )


def source_grain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows per key in each source, to choose a deduplication or aggregation strategy and find hot keys."""
    raw = read_raw_tables(spark, data_dir)
    key_dfs = {name: df.select(df.colRegex("`.*_id`")) for name, df in raw.items()}
    return union_labelled(
        "table_name", {name: profiles.grain_profile(df) for name, df in key_dfs.items()}
    )


def lookup_generation_diff(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Diff the lookup against the previous nightly run, to validate a publish or send incremental updates."""
    old_df, new_df = _build_last_two_lookups(spark, data_dir, run)
    return changed_rows(old_df, new_df, ORDERS.key, [LOADED_AT]).select(
        ORDERS.key, "change_kind", "changed_columns"
    )


def lookup_fill_rate_gate(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN, max_drop: float = 0.1
) -> DataFrame:
    """Flag the lookup columns whose fill rate fell by ``max_drop`` or more relative to the previous nightly run."""
    return gates.gate_fill_rates(
        *_build_last_two_lookups(spark, data_dir, run), max_drop
    )


def open_ticket_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders whose open ticket count is inflated by superseded versions and duplicates."""
    return views.miscounted_open_tickets(
        read_table(spark, data_dir, "raw_support_tickets")
    )


def mistyped_key_suggestions(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Suggest a live order for each requested key that failed to match only because of case or padding."""
    tables = read_tables(spark, data_dir, ["raw_orders", "lookup_requests"])
    return suggest_keys(
        tables["lookup_requests"], domains.orders(tables, run), ORDERS.key
    )


def _build_last_two_lookups(
    spark: SparkSession, data_dir: str, run: Run
) -> list[DataFrame]:
    raw = read_raw_tables(spark, data_dir)
    return [
        ORDERS.assemble(nightly_run.visible(raw), nightly_run)
        for nightly_run in run.last_nights(2)
    ]
