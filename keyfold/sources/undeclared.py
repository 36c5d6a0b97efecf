"""Layout detection and schema inference for delimited files with no declared schema, based on a full scan."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from keyfold.errors import MissingSourceError

DELIMITERS = ",;\t|"

# Matches fields that look like numbers, dates or times rather than column names.
_VALUE_PATTERN = r'"?[-+]?[0-9][-+0-9.: T]*"?'

# Matches values that would not round-trip through a numeric type: leading zeros, or too many digits for a decimal.
_NUMERIC_CODE_PATTERN = r"^\s*[-+]?(0[0-9]|[0-9]{39})"


@dataclass(frozen=True)
class CsvLayout:
    """CSV read options. ``multi_line`` allows line breaks inside quoted fields, but makes files non-splittable."""

    delimiter: str
    has_header: bool
    multi_line: bool = False

    def reader(self, spark: SparkSession) -> DataFrameReader:
        options = {
            "sep": self.delimiter,
            "header": self.has_header,
            "multiLine": self.multi_line,
        }
        return spark.read.options(
            **options, escape='"', enforceSchema=False, mode="FAILFAST"
        )


def detect_layout(
    spark: SparkSession,
    path: str,
    delimiter: str | None = None,
    has_header: bool | None = None,
    multi_line: bool = False,
) -> CsvLayout:
    """Detect the delimiter and header, unless they are specified.

    Picks the delimiter for which the most lines have the same field count as the first line. The first line is treated
    as a header unless one of its fields is empty, duplicated, or looks like a number or a date. Headerless files with
    only string columns therefore need an explicit ``has_header=False``.
    """
    lines = spark.read.text(path).filter("value != ''")
    first_row = lines.first()
    if first_row is None:
        raise MissingSourceError(f"there is no line in {path}")
    delimiter = delimiter or _detect_delimiter(lines, first_row.value)
    if has_header is None:
        names = re.findall(
            f"({_field_pattern(delimiter)}){re.escape(delimiter)}",
            first_row.value + delimiter,
        )
        has_header = len(set(names) - {""}) == len(names) and not any(
            re.fullmatch(_VALUE_PATTERN, name) for name in names
        )
    return CsvLayout(delimiter, has_header, multi_line)


def read_as_text(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read all fields as unmodified strings, and empty ones as null. Malformed lines or mismatched headers fail."""
    return _with_default_column_names(layout.reader(spark).csv(path), layout)


def read_inferring_types(
    spark: SparkSession, path: str, layout: CsvLayout
) -> DataFrame:
    """Read like ``read_as_text``, but infer the column types from all values.

    Integers are widened to bigint regardless of their current range, and timestamps have no time zone. A numeric column
    stays a string if any value has a leading zero, since 007 and 7 are different keys.
    """
    inferred_schema = layout.reader(spark).csv(path, inferSchema=True).schema
    raw_df = layout.reader(spark).csv(path)
    numeric_columns = [
        field.name
        for field in inferred_schema
        if isinstance(field.dataType, NumericType)
    ]
    code_flags = (
        raw_df.agg(
            *(
                F.bool_or(F.col(f"`{name}`").rlike(_NUMERIC_CODE_PATTERN))
                for name in numeric_columns
            )
        ).first()
        if numeric_columns
        else ()
    )
    code_columns = {
        name for name, is_code in zip(numeric_columns, code_flags) if is_code
    }
    type_overrides = {IntegerType(): LongType(), TimestampType(): TimestampNTZType()}
    data_types = [
        (
            StringType()
            if field.name in code_columns
            else type_overrides.get(field.dataType, field.dataType)
        )
        for field in inferred_schema
    ]
    return _with_default_column_names(
        layout.reader(spark).csv(
            path, StructType(list(map(StructField, inferred_schema.names, data_types)))
        ),
        layout,
    )


def _with_default_column_names(df: DataFrame, layout: CsvLayout) -> DataFrame:
    return (
        df
        if layout.has_header
        else df.toDF(*(f"column{index}" for index in range(len(df.columns))))
    )


def _field_pattern(delimiter: str) -> str:
    return f'(?:"[^"]*+(?:""[^"]*+)*+"|[^"{re.escape(delimiter)}]*+)'


def _detect_delimiter(lines: DataFrame, first_line: str) -> str:
    """Pick the best-matching delimiter. Break ties by how often it follows a leading number, then by field count."""

    def score_delimiter(delimiter: str) -> Column:
        field_regex = _field_pattern(delimiter)
        delimiter_regex = re.escape(delimiter)
        delimiter_count = max(
            len(re.findall(field_regex + delimiter_regex, first_line + delimiter)) - 1,
            1,
        )
        matches_field_count = F.col("value").rlike(
            rf"\A{field_regex}(?:{delimiter_regex}{field_regex}){{{delimiter_count}}}+\z"
        )
        follows_number = F.col("value").rlike(rf"\A{_VALUE_PATTERN}{delimiter_regex}")
        return F.array(
            F.count_if(matches_field_count),
            F.count_if(matches_field_count & follows_number),
            F.lit(delimiter_count),
        )

    scores = dict(zip(DELIMITERS, lines.agg(*map(score_delimiter, DELIMITERS)).first()))
    return max(DELIMITERS, key=scores.get)
