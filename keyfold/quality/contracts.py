"""Schema contract validation: column names, data types, and lossless casts where the types differ."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StructType

from keyfold.errors import QualityError
from keyfold.operators.reports import aggregate_by_subject


def find_type_mismatches(
    actual: StructType, expected: StructType
) -> dict[str, tuple[str, str]]:
    """Return the (actual, expected) types of each column whose types differ. Does not read any data."""
    actual_types, expected_types = (
        {f.name: f.dataType.simpleString() for f in schema}
        for schema in (actual, expected)
    )
    return {
        name: (dtype, expected_types[name])
        for name, dtype in actual_types.items()
        if expected_types.get(name, dtype) != dtype
    }


def is_lossy_cast(column: str, source_type: DataType, target_type: DataType) -> Column:
    """Flag values that do not survive a round-trip cast, such as 19.99 or '007' cast to an integer."""
    value = F.col(f"`{column}`")
    converted = value.try_cast(target_type)
    is_lossless = converted.try_cast(source_type).eqNullSafe(value)
    dtypes = (source_type, target_type)
    if any(isinstance(dtype, IntegralType) for dtype in dtypes) and (
        DoubleType() in dtypes or FloatType() in dtypes
    ):
        # Spark silently casts between the largest integer and the next power of two, so also compare parity.
        is_lossless &= (
            (converted % 2).try_cast("int").eqNullSafe((value % 2).try_cast("int"))
        )
    return ~is_lossless


def audit_contract(df: DataFrame, expected: StructType, key: str) -> DataFrame:
    """Return one row per expected or actual column, with the smallest ``key`` among its ``bad_rows``, in one pass.

    The ``status`` is 'missing' or 'extra' if only one schema has the column, and 'ok' if the types match. Otherwise
    it is 'lossy' if casting to the expected type would change any value, and 'convertible' if not.
    """
    mismatches = find_type_mismatches(df.schema, expected)
    key_type = df.schema[key].dataType

    def build_metrics(name: str) -> dict[str, Column]:
        if name in df.columns and name in expected.names:
            dtypes = df.schema[name].dataType, expected[name].dataType
            is_lossy = (
                is_lossy_cast(name, *dtypes) if name in mismatches else F.lit(False)
            )
            status = F.when(F.count_if(is_lossy) > 0, "lossy").otherwise(
                "convertible" if name in mismatches else "ok"
            )
            stats = (
                F.count(f"`{name}`"),
                F.count_if(is_lossy),
                F.min(F.when(is_lossy, F.col(key))),
            )
        else:
            status = F.lit("extra" if name in df.columns else "missing")
            stats = [
                F.lit(None).cast(dtype) for dtype in ("bigint", "bigint", key_type)
            ]
        return dict(
            zip(
                ("status", "checked_values", "bad_rows", "first_bad_key"),
                (status, *stats),
            )
        )

    return aggregate_by_subject(
        df,
        "column_name",
        {name: build_metrics(name) for name in (*expected.names, *df.columns)},
    )


def require_lossless(
    df: DataFrame, expected: StructType, key: str, subject: str
) -> None:
    """Raise QualityError listing the affected columns if casting to the expected types would change any value."""
    mismatches = find_type_mismatches(df.schema, expected)
    violations = (
        audit_contract(df.select(*{key, *mismatches}), expected, key)
        .filter("status = 'lossy'")
        .collect()
    )
    if violations:
        details = (
            f"{row.bad_rows} values of {row.column_name} do not fit {mismatches[row.column_name][1]}, "
            f"first at {key} = {row.first_bad_key!r}"
            for row in violations
        )
        columns = [row.column_name for row in violations]
        raise QualityError(
            f"{subject}: {'; '.join(details)}", gate="lossy_type", columns=columns
        )
