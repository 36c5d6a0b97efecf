"""Serve lookup requests from a published table, without reading the source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.errors import UnknownColumnError
from keyfold.functions.documents import row_as_json
from keyfold.functions.values import normalize_key
from keyfold.operators.joins import enrich_by_foreign_key
from keyfold.operators.rows import drop_null_keys
from keyfold.operators.sizes import materialize_if_large
from keyfold.serving.live import LiveTable
from keyfold.storage.versioned import Version

REQUEST_ID = "request_id"


def point_lookup(live: LiveTable, value: object) -> DataFrame:
    """Return the live row whose key equals ``value``, if any. Opens only the file whose range covers the key."""
    version = live.generation()
    lookup_key = F.lit(value).try_cast(version.schema[live.key].dataType)
    file_range = (
        live.key_ranges(version)
        .filter(lookup_key.between(F.col("first_key"), F.col("last_key")))
        .first()
    )
    if file_range is None:
        return live.table.read_parts([], version.schema)
    df = live.spark.read.schema(version.schema).parquet(
        f"{live.table.root}/{file_range.file}"
    )
    return df.filter(F.col(live.key) == lookup_key)


def secondary_lookup(live: LiveTable, column: str, value: object) -> DataFrame:
    """Return all live rows whose secondary key equals ``value``, such as a customer's orders."""
    df = live.read()
    if column not in df.columns:
        raise UnknownColumnError(f"the live table has no column {column}")
    return df.filter(F.col(column) == F.lit(value).try_cast(df.schema[column].dataType))


def lookup_json(df: DataFrame, key: str) -> DataFrame:
    """Return each row's key and the JSON ``payload`` served to applications."""
    return df.select(key, row_as_json(df.schema).alias("payload"))


def fetch_json(live: LiveTable, value: object) -> str | None:
    """Return the JSON document for a key, or None if the key is not found."""
    row = lookup_json(point_lookup(live, value), live.key).first()
    return row.payload if row else None


def deduplicate_requests(requests: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the distinct requests with a non-null ``key``. The request log contains exact duplicates."""
    return drop_null_keys(requests, key).select(REQUEST_ID, key, *columns).distinct()


def request_counts(requests: DataFrame, key: str) -> DataFrame:
    """Count the distinct requests per non-null ``key`` as ``request_count``."""
    return (
        drop_null_keys(requests, key)
        .groupBy(key)
        .agg(F.count_distinct(REQUEST_ID).alias("request_count"))
    )


def answer_requests(
    requests: DataFrame, live: LiveTable, version: Version | None = None
) -> DataFrame:
    """Return one row per request with a non-null key, with a ``found`` flag and any matching published values.

    Opens only the files whose ranges cover a requested key. If the key set is small enough to broadcast, only the
    requested rows are shuffled.
    """
    keys_df = materialize_if_large(
        drop_null_keys(requests, live.key).select(live.key).distinct(), "requested-keys"
    )
    return join_answers(
        deduplicate_requests(requests, live.key),
        live.read_for(keys_df, version),
        live.key,
    )


def join_answers(requests: DataFrame, published: DataFrame, key: str) -> DataFrame:
    joined_df = enrich_by_foreign_key(
        requests, published.withColumn("found", F.lit(True)), [key], REQUEST_ID
    )
    return joined_df.select(
        REQUEST_ID, F.isnotnull("found").alias("found"), *published.columns
    )


def suggest_keys(requests: DataFrame, published: DataFrame, key: str) -> DataFrame:
    """Suggest a published key for each unmatched request key that differs from it only by case or padding.

    With multiple ``candidates``, prefer the one already in normalized form, then the smallest.
    """
    keys_df = published.select(key)
    unmatched = request_counts(requests, key).join(keys_df, key, "left_anti")
    sort_key = F.struct(F.col(key) != F.col("_canonical"), key)
    candidates = (
        keys_df.withColumn("_canonical", normalize_key(key))
        .groupBy("_canonical")
        .agg(
            F.min(sort_key)[key].alias(f"suggested_{key}"),
            F.count("*").alias("candidates"),
        )
    )
    return (
        unmatched.withColumn("_canonical", normalize_key(key))
        .join(candidates, "_canonical")
        .drop("_canonical")
    )


def lookup_requested_rows(
    requests: DataFrame, published: DataFrame, column: str, key: str
) -> DataFrame:
    """Return the published rows whose secondary key ``column`` was requested, with their ``request_count``."""
    return enrich_by_foreign_key(
        published,
        request_counts(requests, column),
        [column],
        spread_by=key,
        how="inner",
    )
