"""A Bloom filter over the live keys, to reject requests for unknown keys before they reach the serving store.

It is a split-block Bloom filter stored as a table. A key's hash selects one block of eight words and sets one
bit in each. It is built with a ``bit_or`` per block and probed with a join, so it is never collected to one node.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.rows import drop_null_keys
from keyfold.storage.versioned import VersionedTable

# 12 bits per key gives a false positive rate of about 0.4%, and takes 1.7 bytes per key including block indexes.
BITS_PER_KEY = 12
WORD_COLUMNS = [f"word_{i}" for i in range(8)]


class KeyFilter:
    """A Bloom filter stored at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root)

    def store(self, df: DataFrame, key: str) -> None:
        """Rebuild the filter from the keys in ``df``. Duplicate keys are allowed."""
        keys_df = drop_null_keys(df, key)
        key_count = keys_df.agg(F.approx_count_distinct(key, 0.02)).first()[0]
        num_blocks = max(
            1, math.ceil(key_count * BITS_PER_KEY / (64 * len(WORD_COLUMNS)))
        )
        words = [F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()]
        self.table.replace(
            keys_df.groupBy(_block_index(key, num_blocks)).agg(*words),
            blocks=num_blocks,
        )

    def test(self, keys_df: DataFrame, key: str) -> DataFrame:
        """Add ``maybe_live`` to a DataFrame of distinct keys. There are no false negatives."""
        version = self.table.current()
        blocks_df = self.table.read(version)
        probes_df = keys_df.select(
            "*", _block_index(key, version.facts["blocks"])
        ).join(blocks_df, "block", "left")
        bit_checks = [
            F.coalesce(word, F.lit(0)).bitwiseAND(mask) != 0
            for word, mask in _bit_masks(key).items()
        ]
        return probes_df.select(
            *keys_df.columns, F.least(*bit_checks).alias("maybe_live")
        )


def _block_index(key: str, num_blocks: int) -> Column:
    return F.expr(f"pmod(xxhash64('block', `{key}`), {num_blocks}) AS block")


def _bit_masks(key: str) -> dict[str, Column]:
    """Return the key's single-bit mask for each word, selected by six bits of a second hash."""
    return {
        word: F.expr(
            f"shiftleft(1L, CAST(shiftright(xxhash64('bits', `{key}`), {6 * i}) & 63 AS INT))"
        )
        for i, word in enumerate(WORD_COLUMNS)
    }
