"""Skew-aware joins and join prefilters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.operators.rows import drop_null_keys
from keyfold.operators.sizes import fits_broadcast

HOT_KEY_ROWS_SETTING = "spark.keyfold.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 5_000
MIN_SPLIT_FRACTION = 2**-16
NULL_KEY_SALT_BUCKETS = 2**16
KEYS_PER_BLOOM_WORD = 4
BLOOM_WORDS_PER_TASK = 2**16
MAX_SIEVE_WORDS = 2**20
MAX_SIEVED_KEYS = 2**25


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], finest_share: float = MIN_SPLIT_FRACTION
) -> DataFrame:
    """Return the hot keys and their salt bucket counts (``_pieces``) from ``hot_key_sizes``, with a broadcast hint."""
    return F.broadcast(hot_key_sizes(rows, keys, finest_share).drop("_rows"))


def hot_key_sizes(
    rows: DataFrame, keys: Sequence[str], finest_share: float = MIN_SPLIT_FRACTION
) -> DataFrame:
    """Return the row count (``_rows``) and salt bucket count (``_pieces``) of each key too large for one bucket.

    The bucket size is the ``HOT_KEY_ROWS_SETTING`` threshold, or ``finest_share`` of the total rows of all keys above
    that threshold, whichever is larger. Fewer than ``1 / finest_share`` keys can exceed it, which bounds the broadcast
    size without truncating the result. The total bucket count is below ``2 / finest_share``.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    key_counts = (
        drop_null_keys(rows, *keys).groupBy(*keys).agg(F.expr("count(*) AS _rows"))
    )
    candidates = key_counts.filter(f"_rows > {threshold}")
    rows_per_bucket = candidates.agg(
        F.greatest(F.sum("_rows") * finest_share, F.lit(threshold))
    ).scalar()
    return candidates.withColumn(
        "_pieces", F.ceil(F.col("_rows") / rows_per_bucket)
    ).filter("_pieces > 1")


def enrich_by_entity_key(
    rows: DataFrame, enrichment_df: DataFrame, key: str
) -> DataFrame:
    """Left-join two tables that each have one row per key. Unmatched rows get nulls in the added columns."""
    return rows.join(enrichment_df, key, "left")


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join to the keys in ``keys_df`` if they can be broadcast. Use before a join that drops unmatched rows.

    Spark pushes a broadcast semi-join below any aggregation on that key, directly after the scan. If there are too
    many keys, ``rows`` is returned unchanged so that hot keys are still partially aggregated before the shuffle.
    """
    keys = keys_df.select(key)
    return (
        rows.join(keys, key, "left_semi").select(*rows.columns)
        if fits_broadcast(keys)
        else rows
    )


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` with a broadcast Bloom filter of the keys in ``keys_df``, without shuffling ``rows``.

    False positives are possible, so follow this with an exact join. Each key sets three bits of one 64-bit word.
    The filter size is capped, so beyond a few million keys the false positive rate rises until every row passes.
    ``keys_df`` is read twice.
    """
    if rows.select(*keys).dtypes != keys_df.select(*keys).dtypes:
        # Equal values of different types have different hashes.
        return rows
    key_count = keys_df.count()
    if key_count > MAX_SIEVED_KEYS:
        return rows
    num_words = min(key_count // KEYS_PER_BLOOM_WORD + 1, MAX_SIEVE_WORDS)
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 18), {num_words})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return rows.join(
        F.broadcast(bloom_filter.coalesce(num_words // BLOOM_WORDS_PER_TASK + 1)),
        may_match,
        "left_semi",
    )


def enrich_by_foreign_key(
    rows: DataFrame,
    enrichment_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` many-to-one to ``enrichment_df``, salting hot keys to avoid skew.

    Spark broadcasts a small ``enrichment_df``. Otherwise each hot key is salted with a hash of ``spread_by``, a
    column that distinguishes its rows, and the matching enrichment row is replicated once per salt bucket. Null
    keys never match, so they are salted without replication. Hashing keeps the salt deterministic on task retries.

    Hot keys are detected in ``rows``, or in ``skewed_like`` if given: a cheaper table with the same keys.
    """
    columns = [
        *rows.columns,
        *(name for name in enrichment_df.columns if name not in keys),
    ]
    if fits_broadcast(enrichment_df):
        return rows.join(enrichment_df, list(keys), how).select(*columns)

    hot_keys = find_hot_keys(rows if skewed_like is None else skewed_like, keys)
    has_null_key = " OR ".join(f"`{key}` IS NULL" for key in keys)
    salt = F.expr(
        f"pmod(xxhash64(`{spread_by}`), if({has_null_key}, {NULL_KEY_SALT_BUCKETS}, coalesce(_pieces, 1)))"
    )
    all_salts = F.expr("explode(sequence(0L, coalesce(_pieces, 1) - 1))")
    salted_df = (
        rows.join(hot_keys, list(keys), "left")
        .withColumn("_piece", salt)
        .drop("_pieces")
    )
    replicated_df = (
        enrichment_df.join(hot_keys, list(keys), "left")
        .withColumn("_piece", all_salts)
        .drop("_pieces")
    )
    return salted_df.join(replicated_df, [*keys, "_piece"], how).select(*columns)


def enrich_from_buckets(
    rows: DataFrame,
    enrichment_df: DataFrame,
    key: str,
    spread_by: str,
    skewed_like: DataFrame,
) -> DataFrame:
    """Left-join like ``enrich_by_foreign_key``, without shuffling an ``enrichment_df`` that is bucketed by ``key``.

    Hot keys are matched with a broadcast join. Rows with a hot or null key then need no particular bucket, so they
    are distributed across all buckets.
    """
    key_type = rows.schema[key].dataType
    if fits_broadcast(enrichment_df) or key_type.simpleString() not in (
        "string",
        "int",
        "bigint",
    ):
        return enrich_by_foreign_key(
            rows, enrichment_df, [key], spread_by, skewed_like=skewed_like
        )

    hot_keys = find_hot_keys(skewed_like, [key])
    columns = [name for name in enrichment_df.columns if name != key]
    hot_matches = enrichment_df.join(hot_keys, key, "left_semi").select(
        key, F.struct(*columns).alias("_hot_partner")
    )
    right_df = enrichment_df.select(
        F.col(key).alias("_key"), F.struct(*columns).alias("_partner")
    )
    is_regular_key = F.isnotnull(key) & F.isnull("_pieces")
    join_key = F.when(is_regular_key, F.col(key)).otherwise(
        F.hash(spread_by).cast(key_type)
    )
    left_df = rows.join(hot_keys, key, "left").join(
        F.broadcast(hot_matches), key, "left"
    )
    joined = left_df.join(
        right_df, (join_key == F.col("_key")) & is_regular_key, "left"
    )
    return joined.select(
        *rows.columns,
        *(F.coalesce("_hot_partner", "_partner")[name].alias(name) for name in columns),
    )
