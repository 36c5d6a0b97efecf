"""Exact profiles of raw tables, for defining schemas, length limits and deduplication or aggregation rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.operators.reports import total
from keyfold.operators.rows import union_all


def column_profile(df: DataFrame) -> DataFrame:
    """Return null and distinct counts per column, plus empty and padded counts and max length for strings."""
    value = F.col("value")
    is_string = F.col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return (
        _value_counts(df)
        .groupBy("column_name")
        .agg(
            total("rows").alias("row_count"),
            total("rows", value.isNull()).alias("null_rows"),
            F.count(value).alias("distinct_values"),
            F.when(is_string, total("rows", value == "")).alias("empty_rows"),
            F.when(
                is_string, total("rows", value.startswith(" ") | value.endswith(" "))
            ).alias("padded_rows"),
            F.when(is_string, F.max(F.length(value))).alias("max_length"),
        )
    )


def grain_profile(keys_df: DataFrame) -> DataFrame:
    """Profile the rows per key for each key column: median, p99, maximum and the most frequent key.

    Exact percentiles are cheap here because n rows have at most sqrt(2n) distinct group sizes.
    """
    sizes_df = _value_counts(keys_df).withColumn(
        "size", F.when(F.isnotnull("value"), F.col("rows"))
    )
    largest_group = F.min(
        F.when(F.isnotnull("value"), F.struct(-F.col("size"), "value"))
    )
    return sizes_df.groupBy("column_name").agg(
        total("rows").alias("row_count"),
        total("rows", F.isnull("value")).alias("null_key_rows"),
        F.count("size").alias("distinct_keys"),
        F.count_if(F.col("size") > 1).alias("repeated_keys"),
        F.expr(
            "CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY size) AS BIGINT) AS median_rows"
        ),
        F.expr(
            "CAST(percentile_disc(0.99) WITHIN GROUP (ORDER BY size) AS BIGINT) AS p99_rows"
        ),
        F.max("size").alias("max_rows"),
        largest_group["value"].alias("top_key"),
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Count ``rows`` per ``column_name`` and ``value`` (as a string), using one scan and one shuffle.

    Values are unpivoted into one column per data type and grouped, so only distinct values are cast to string.
    Each input column also gets a placeholder row that adds nothing to the counts, so empty tables have a profile.
    """
    cols_by_type = {
        dtype: f"slot_{i}"
        for i, dtype in enumerate(sorted({dtype for _, dtype in df.dtypes}))
    }
    stack_args = [
        ", ".join(
            [
                str(i),
                *(
                    f"`{name}`" if col_type == dtype else "NULL"
                    for col_type in cols_by_type
                ),
            ]
        )
        for i, (name, dtype) in enumerate(df.dtypes)
    ]
    stacked_df = df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)})"
    ).toDF("place", *cols_by_type.values())
    counts_df = stacked_df.groupBy(*stacked_df.columns).agg(F.count("*").alias("rows"))
    placeholders_df = df.sparkSession.range(
        len(stack_args), numPartitions=1
    ).selectExpr("int(id) AS place")
    return union_all([counts_df, placeholders_df]).select(
        F.get(F.lit(df.columns), "place").alias("column_name"),
        F.coalesce(
            *(F.col(column).cast("string") for column in cols_by_type.values())
        ).alias("value"),
        "rows",
    )
