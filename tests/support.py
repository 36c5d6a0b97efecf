"""Test helpers for Spark sessions, row comparisons and query plan inspection."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from keyfold.operators.joins import HOT_KEY_ROWS_SETTING

# Force large-data code paths on tiny tables: disable automatic broadcast joins and treat most keys as hot.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "3",
}

# DuckDB-to-Spark type names, for the types whose names differ.
_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "HUGEINT": "bigint",
    "TIMESTAMP": "timestamp_ntz",
}


def start_session(warehouse_dir: Path) -> SparkSession:
    """Start a local session tuned for thousands of jobs too short to benefit from the optimising JIT compiler."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.warehouse.dir", str(warehouse_dir))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _normalize_value(value):
    if isinstance(value, float) and math.isnan(value):
        return ("not a number",)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Count the occurrences of each row, treating NaN values as equal."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def _run_sql_with_types(sql: str, data_dir: str) -> tuple[dict[str, str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return dict(zip(result.columns, map(str, result.types))), result.fetchall()


def _to_spark_type(duckdb_type: str) -> str:
    """Map a DuckDB type name to Spark's. All lists map to "array"; their elements are compared by value only."""
    return (
        "array"
        if duckdb_type.endswith("[]")
        else _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in a directory and return its column names and rows."""
    types, rows = _run_sql_with_types(sql, data_dir)
    return list(types), rows


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return run_sql(sql, data_dir)[1]


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    types, rows = _run_sql_with_types(sql, data_dir)
    actual_schema = [(name, dtype.partition("<")[0]) for name, dtype in actual.dtypes]
    expected_schema = [(name, _to_spark_type(dtype)) for name, dtype in types.items()]
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} instead of {expected_schema}"
    assert_same_rows(actual, rows)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_nodes(df: DataFrame) -> list:
    """Execute a DataFrame and return the nodes of its final physical plan."""

    def flatten_plan(node) -> list:
        if node.nodeName() == "AdaptiveSparkPlan":
            return flatten_plan(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return flatten_plan(node.plan())
        children = node.children()
        return [
            node,
            *(
                descendant
                for i in range(children.size())
                for descendant in flatten_plan(children.apply(i))
            ),
        ]

    df.collect()
    return flatten_plan(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""
    shuffle_metrics = (
        node.metrics().get("shuffleRecordsWritten") for node in collect_plan_nodes(df)
    )
    return sum(metric.get().value() for metric in shuffle_metrics if metric.isDefined())
