"""Conform a lookup to the narrower data types of the serving layer."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.values import concat_matching_names
from keyfold.operators.reports import aggregate_by_subject


def conform_to_serving(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns. Decimals are rounded half away from zero; values that cannot be cast become null."""
    return df.withColumns(
        {
            name: F.expr(f"TRY_CAST(`{name}` AS {dtype})")
            for name, dtype in types.items()
        }
    )


def lost_in_conversion(column: str, dtype: str) -> Column:
    """Flag non-null values that cannot be cast to ``dtype``, such as NaN to decimal or a barcode to int."""
    return F.expr(f"`{column}` IS NOT NULL AND TRY_CAST(`{column}` AS {dtype}) IS NULL")


def exceeds_max_length(column: str, max_length: int) -> Column:
    """Flag strings longer than ``max_length`` code points."""
    return F.length(column) > max_length


def overlong_columns(max_lengths: Mapping[str, int]) -> Column:
    """Return the comma-separated names of a row's columns that exceed their length limit, or an empty string."""
    return concat_matching_names(
        {name: exceeds_max_length(name, limit) for name, limit in max_lengths.items()}
    )


def audit_serving_types(
    df: DataFrame, key: str, types: Mapping[str, str], max_lengths: Mapping[str, int]
) -> DataFrame:
    """Report the violation count and smallest violating key for each constrained column, in one pass."""
    conditions = {
        name: exceeds_max_length(name, limit) for name, limit in max_lengths.items()
    }
    conditions |= {
        name: lost_in_conversion(name, dtype) for name, dtype in types.items()
    }
    metrics = {
        name: {
            "checked_values": F.count(name),
            "bad_rows": F.count_if(is_invalid),
            f"first_bad_{key}": F.min(F.when(is_invalid, F.col(key))),
        }
        for name, is_invalid in conditions.items()
    }
    return aggregate_by_subject(df, "column_name", metrics).withColumn(
        "passed", F.col("bad_rows") == 0
    )
