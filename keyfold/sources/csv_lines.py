"""Strict line-by-line CSV parsing and validation using Spark string functions.

Spark's CSV reader is permissive: it closes unterminated quotes, pads short lines and parses dates leniently. Lookups
must not serve guessed values, so here a line either matches its source schema exactly or is rejected with a reason.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyfold.errors import ConfigError
from keyfold.functions.values import with_pushdown_barrier
from keyfold.operators.rows import union_all

LINE_TEXT = "line_text"

# A field either contains no quotes or is fully quoted with inner quotes doubled. Possessive quantifiers keep
# matching in linear time and constant stack space, regardless of line length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Required format for each non-string type.
_INTEGER_PATTERN = r"-?[0-9]{1,18}"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
VALUE_PATTERNS = {
    "bigint": _INTEGER_PATTERN,
    "double": _INTEGER_PATTERN + r"(?:\.[0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


@dataclass(frozen=True)
class Source:
    """A CSV source with an optional DDL ``schema``.

    Without a schema, the dialect and columns are inferred and no lines are rejected. Only then can the source
    override ``separator`` or ``header`` detection, or enable ``multi_line``.
    """

    name: str
    schema: str | None = None
    separator: str | None = None
    header: bool | None = None
    multi_line: bool = False

    def __post_init__(self):
        if self.schema is not None and (
            self.separator not in (None, ",") or self.multi_line
        ):
            raise ConfigError(
                f"source {self.name} has a schema, so it must have one comma-separated row per line"
            )

    @property
    def table(self) -> str:
        return f"raw_{self.name}"

    @cached_property
    def column_types(self) -> dict[str, str]:
        if self.schema is None:
            raise ConfigError(
                f"source {self.name} needs a declared schema to be read line by line"
            )
        types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }
        unsupported = sorted(set(types.values()) - {"string", *VALUE_PATTERNS})
        if unsupported:
            raise ConfigError(
                f"source {self.name} declares types without a CSV form: {', '.join(unsupported)}"
            )
        return types


def is_data_line(source: Source) -> Column:
    """Return a predicate that excludes empty lines and header lines anywhere in a file."""
    return ~F.col(LINE_TEXT).isin("", ",".join(source.column_types))


def parse_lines(lines: DataFrame, source: Source) -> DataFrame:
    """Parse each data line, adding its typed values, a rejection ``reason`` and a ``bad_column``.

    ``reason`` is null for valid lines. Otherwise it is the first failed check: 'malformed',
    'field_count' or 'bad_value'. For 'bad_value', ``bad_column`` names the leftmost invalid field.
    """
    types = source.column_types
    raw_cols = {name: f"_text_{name}" for name in types}
    split_df = _with_fields(lines, source)
    split_df = split_df.withColumns(
        {col: _unquote(F.get("_fields", i)) for i, col in enumerate(raw_cols.values())}
    )
    typed_df = split_df.withColumns(
        {name: _typed_value(raw_cols[name], dtype) for name, dtype in types.items()}
    )

    field_count_matches = F.size("_fields") == len(types)
    invalid_columns = [
        F.when(F.isnull(name) & F.isnotnull(raw_col), name)
        for name, raw_col in raw_cols.items()
    ]
    validated_df = typed_df.withColumn(
        "bad_column", F.when(field_count_matches, F.coalesce(*invalid_columns))
    )
    reason = (
        F.when(F.isnull("_fields"), "malformed")
        .when(~field_count_matches, "field_count")
        .when(F.isnotnull("bad_column"), "bad_value")
    )
    return validated_df.select(
        *lines.columns,
        with_pushdown_barrier(*types, reason.alias("reason"), "bad_column"),
    )


def loaded_rows(
    parsed_df: DataFrame, source: Source, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the valid rows, with the ``keep`` columns followed by the typed source columns."""
    return parsed_df.filter(F.isnull("reason")).select(*keep, *source.column_types)


def rejected_lines(parsed_df: DataFrame, source: Source) -> DataFrame:
    """Return the invalid lines unchanged, with their ``reason`` and ``bad_column``."""
    return parsed_df.filter(F.isnotnull("reason")).drop(*source.column_types)


def infer_column_types(lines: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Infer the narrowest type matching all values per source, file and column, and flag schema drift as ``drifted``.

    Every line with the expected field count is checked, so even a single bad value in a file is detected.
    """
    fields = union_all(
        _explode_fields(lines.filter(F.col("source_name") == source.name), source)
        for source in sources
    )
    type_checks = {
        dtype: _typed_value("text", dtype).isNotNull() for dtype in VALUE_PATTERNS
    }
    type_checks["timestamp_ntz"] |= type_checks["date"]
    column_stats = fields.groupBy(
        "source_name", "file_name", "column_name", "declared_type"
    ).agg(
        F.count("text").alias("filled_values"),
        *(
            F.bool_and(F.when(F.isnotnull("text"), check)).alias(f"all_{dtype}")
            for dtype, check in type_checks.items()
        ),
    )
    inferred_type = F.coalesce(
        *(F.when(F.col(f"all_{dtype}"), dtype) for dtype in type_checks),
        F.lit("string"),
    )
    return column_stats.select(
        "source_name",
        "file_name",
        "column_name",
        F.replace(inferred_type, F.lit("_ntz")).alias("inferred_type"),
        "filled_values",
        (
            (F.col("filled_values") > 0) & (inferred_type != F.col("declared_type"))
        ).alias("drifted"),
    )


def _explode_fields(lines: DataFrame, source: Source) -> DataFrame:
    types = source.column_types
    complete_fields = F.when(F.size("_fields") == len(types), F.col("_fields"))
    fields = _with_fields(lines, source).select(
        "source_name", "file_name", F.posexplode(complete_fields)
    )
    return fields.select(
        "source_name",
        "file_name",
        F.get(F.lit(list(types)), "pos").alias("column_name"),
        F.get(F.lit(list(types.values())), "pos").alias("declared_type"),
        _unquote(F.col("col")).alias("text"),
    )


def _with_fields(lines: DataFrame, source: Source) -> DataFrame:
    """Split each data line into raw ``_fields``, or null if malformed. Most lines have no quotes and skip the regex."""
    line = F.col(LINE_TEXT)
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    fields = (
        F.when(line.contains("\n") | line.contains("\r"), None)
        .when(~line.contains('"'), F.split(line, ","))
        .when(line.rlike(_LINE_PATTERN), quoted_fields)
    )
    return lines.filter(is_data_line(source)).withColumn("_fields", fields)


def _unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape inner quotes. Empty fields, quoted or not, become null."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _typed_value(column: str, dtype: str) -> Column:
    if dtype == "string":
        return F.col(column)
    return F.when(
        F.rlike(column, F.lit(rf"\A{VALUE_PATTERNS[dtype]}\z")),
        F.col(column).try_cast(dtype),
    )
