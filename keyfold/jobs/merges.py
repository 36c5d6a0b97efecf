"""Jobs that incrementally merge new rows into a stored table instead of running a full refresh."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.incremental.lookup import IncrementalLookup
from keyfold.incremental.merge import upsert_latest
from keyfold.jobs.common import EXTRACT_RUN, ORDERS, read_raw_tables
from keyfold.operators.rows import filter_by_landing_time
from keyfold.run import Run
from keyfold.session import scratch_folder
from keyfold.shop import collapse
from keyfold.shop.mergeable import ORDER_DOMAINS
from keyfold.sources.tables import read_table
from keyfold.storage.batched import UpsertTable


def lookup_incremental_merge(
    spark: SparkSession, data_dir: str, run: Run = EXTRACT_RUN, nights: int = 3
) -> DataFrame:
    """Initialize the lookup as of a past run, then merge newly landed rows for each subsequent nightly run."""
    lookup = IncrementalLookup(
        spark, scratch_folder(spark, "incremental"), ORDERS, ORDER_DOMAINS
    )
    sources = read_raw_tables(spark, data_dir)
    for nightly_run in run.last_nights(nights):
        lookup.advance_to(nightly_run, sources)
    return lookup.read()


def customer_attributes_upsert(
    spark: SparkSession, data_dir: str, stored_until: datetime = datetime(2026, 6, 1)
) -> DataFrame:
    """Load profiles that landed before ``stored_until``, then upsert the rest, keeping the latest per customer."""
    customers = read_table(spark, data_dir, "raw_customers")
    table = UpsertTable(spark, scratch_folder(spark, "profiles"), ["customer_id"])
    initial_profiles = collapse.latest_profiles(
        filter_by_landing_time(customers, None, stored_until)
    )
    table.upsert(initial_profiles.withColumn("merge_action", F.lit("kept")), batch=0)
    upsert_latest(
        table,
        filter_by_landing_time(customers, stored_until, None).select(
            *initial_profiles.columns
        ),
        ["updated_at"],
        batch=1,
    )
    return table.read()
