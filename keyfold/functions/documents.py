"""Serialize rows to JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampNTZType


def row_as_json(schema: StructType) -> Column:
    """Serialize a row as a compact JSON object with all columns in schema order, including nulls."""
    json_columns = [_json_value(field).alias(field.name) for field in schema]
    return F.to_json(F.struct(*json_columns), {"ignoreNullFields": "false"})


def format_timestamp(column: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, with six fractional digits only if the fraction is nonzero."""
    text = F.col(column).cast("string")
    dot_position = F.instr(text, ".")
    return F.when(dot_position > 0, F.rpad(text, dot_position + 6, "0")).otherwise(text)


def _json_value(field: StructField) -> Column:
    if isinstance(field.dataType, TimestampNTZType):
        return format_timestamp(field.name)
    if isinstance(field.dataType, DateType):
        return F.col(field.name).cast("string")
    return F.col(field.name)
