"""Jobs that compute approximate statistics from sketches, within stated error bounds."""

from pyspark.sql import DataFrame, SparkSession

from keyfold.insights import sketches
from keyfold.insights.arrivals import estimate_delay_quantiles
from keyfold.jobs.common import EXTRACT_RUN, EVENT_TIME_COLUMNS
from keyfold.operators.rows import rolling_window, union_labelled
from keyfold.run import Run
from keyfold.serving.key_filter import KeyFilter
from keyfold.serving.reads import request_counts
from keyfold.session import scratch_folder
from keyfold.sources.tables import read_table, read_tables
from keyfold.storage.versioned import VersionedTable

# Join and request keys that are sensitive to data skew.
MONITORED_KEYS = {
    "raw_orders": ["customer_id"],
    "raw_order_items": ["order_id", "product_id"],
    "raw_shipment_events": ["order_id"],
    "lookup_requests": ["order_id"],
}


def approx_rolling_key_counts(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN, days_back: int = 91
) -> DataFrame:
    """Estimate rolling distinct order and customer counts for each recent day from stored daily sketches."""
    orders = read_table(spark, data_dir, "raw_orders")
    daily_sketches = sketches.build_daily_key_sketches(
        orders, "order_date", approx_orders="order_id", approx_customers="customer_id"
    )
    sketch_table = VersionedTable(spark, scratch_folder(spark, "daily-sketches"))
    sketch_table.replace(daily_sketches)
    first_window_end = run.nights_before(days_back).run_date
    return sketches.estimate_rolling_key_counts(
        sketch_table.read(), first_window_end, run.run_date, run.window_days
    )


def approx_shard_boundaries(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN, shards: int = 16
) -> DataFrame:
    """Estimate key boundaries that split the lookup into roughly equal shards for parallel import."""
    return sketches.estimate_shard_boundaries(
        _read_recent_orders(spark, data_dir, run), "order_id", shards
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot keys in the source tables and request log to identify data skew and caching candidates."""

    def find_hot_keys_by_column(df: DataFrame, keys: list[str]) -> DataFrame:
        return union_labelled(
            "column_name",
            {key: sketches.find_hot_keys(df, key, min_share) for key in keys},
        )

    tables = read_tables(spark, data_dir, MONITORED_KEYS)
    return union_labelled(
        "table_name",
        {
            name: find_hot_keys_by_column(tables[name], keys)
            for name, keys in MONITORED_KEYS.items()
        },
    )


def approx_landing_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion delay quantiles per source to tune the schedule and allowed lateness."""
    raw_tables = read_tables(spark, data_dir, EVENT_TIME_COLUMNS)
    delays = {
        name: estimate_delay_quantiles(raw_tables[name], time_column, (50, 90, 99))
        for name, time_column in EVENT_TIME_COLUMNS.items()
    }
    return union_labelled("table_name", delays)


def approx_live_key_filter(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN
) -> DataFrame:
    """Store an approximate membership filter of the live keys and test each requested key using only the filter."""
    key_filter = KeyFilter(spark, scratch_folder(spark, "key-filter"))
    key_filter.store(_read_recent_orders(spark, data_dir, run), "order_id")
    return key_filter.test(
        request_counts(read_table(spark, data_dir, "lookup_requests"), "order_id"),
        "order_id",
    )


def _read_recent_orders(spark: SparkSession, data_dir: str, run: Run) -> DataFrame:
    return rolling_window(
        read_table(spark, data_dir, "raw_orders"),
        "order_date",
        run.window_days,
        run.run_date,
    )
