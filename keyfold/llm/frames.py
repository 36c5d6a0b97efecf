"""DataFrame utilities shared by the text operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.values import with_pushdown_barrier
from keyfold.session import scratch_folder
from keyfold.storage import files

# In Spark regexes this matches only ASCII whitespace: space, and tab through carriage return.
WHITESPACE_PATTERN = r"\s"
DOCUMENT_KEY_COLUMNS = ["doc", "variant"]

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_PACKED_PREFIX = "_packed_"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column | str) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def split_words(text: Column | str, separator: str = WHITESPACE_PATTERN) -> Column:
    """Split text on the regex character class ``separator``, dropping empty strings. Null gives an empty array."""
    return F.array_remove(F.split(null_to_empty(text), f"{separator}+"), "")


def document_key() -> dict[str, Column]:
    """Return the expressions for ``DOCUMENT_KEY_COLUMNS``, the composite key that identifies and orders documents.

    Ids may be null or duplicated. Null ids sort last. Rows with the same id but different texts are distinct documents,
    ordered by a hash of the text. Rows with the same id and text are the same document.
    """
    return {
        "doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)),
        "variant": F.hash(null_to_empty("text")),
    }


def pack_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Add working columns, encoding the original column names to avoid name collisions."""
    packed = (
        F.col(f"`{name.replace('`', '``')}`").alias(
            _PACKED_PREFIX + name.encode().hex()
        )
        for name in rows.columns
    )
    return rows.select(
        *packed, *(column.alias(name) for name, column in working_columns.items())
    )


def unpack_columns(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the original columns and append ``result_columns``, replacing any original column of the same name."""
    aliases = {
        bytes.fromhex(alias[len(_PACKED_PREFIX) :]).decode(): alias
        for alias in rows.columns
        if alias.startswith(_PACKED_PREFIX)
    }
    columns = {
        name.lower(): F.col(alias).alias(name) for name, alias in aliases.items()
    }
    return rows.select(
        *(columns | {name: F.col(name) for name in result_columns}).values()
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so that Spark cannot inline them into later filters or lambdas."""
    return rows.select(
        "*",
        with_pushdown_barrier(
            *(column.alias(name) for name, column in columns.items())
        ),
    )


class CheckpointManager:
    """Materialises intermediate DataFrames in the shared checkpoint directory, where they survive executor loss."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.temporary_paths: list[str] = []

    def temporary(self, rows: DataFrame, label: str) -> DataFrame:
        """Write a checkpoint that is deleted when the ``in_steps`` context exits."""
        self.temporary_paths.append(scratch_folder(self._spark, label))
        return self._write(rows, self.temporary_paths[-1])

    def lasting(self, rows: DataFrame, label: str) -> DataFrame:
        """Write a checkpoint that is kept after ``in_steps`` exits, so the operator's result can still read it."""
        return self._write(rows, scratch_folder(self._spark, label))

    def _write(self, rows: DataFrame, path: str) -> DataFrame:
        rows.write.parquet(path, compression="zstd")
        return self._spark.read.schema(rows.schema).parquet(path)


@contextmanager
def in_steps(spark: SparkSession) -> Iterator[CheckpointManager]:
    """Yield a ``CheckpointManager`` with per-job shuffle file cleanup and small Arrow batches temporarily enabled."""
    steps = CheckpointManager(spark)
    original_conf = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
    for name, value in _STEP_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield steps
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
        for path in steps.temporary_paths:
            files.delete_if_owned(spark, path)
