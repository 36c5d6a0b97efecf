"""DuckDB reference queries for the CSV ingestion jobs."""

from keyfold.jobs.shared_sql import RAW_COLUMNS, RAW_TYPES, union_sql

_SOURCES = {
    table.removeprefix("raw_"): columns for table, columns in RAW_COLUMNS.items()
}
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_TYPE_PATTERNS = {
    "bigint": r"-?\d{1,18}",
    "double": r"-?\d{1,18}(\.\d+)?",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}


def _matches_type_sql(expr: str, data_type: str) -> str:
    has_valid_year = f"NOT starts_with({expr}, '0000-')"
    return f"(regexp_full_match({expr}, '{_TYPE_PATTERNS[data_type]}') AND {has_valid_year} AND TRY_CAST({expr} AS {data_type}) IS NOT NULL)"


def classified_lines_sql(source: str, lines_table: str = "source_csv_lines") -> str:
    """Build SQL that parses a source's lines into string fields and an ``outcome``: loaded, skipped or a rejection reason."""
    columns = _SOURCES[source]
    line_pattern = ",".join([_CSV_FIELD_PATTERN] * len(columns))
    raw_fields = ", ".join(
        f"regexp_extract(line_text, '^{line_pattern}$', {n}) AS f{n}"
        for n in range(1, len(columns) + 1)
    )
    unquoted_fields = ", ".join(
        f"""nullif(if(starts_with(f{n}, '"'), replace(f{n}[2:-2], '""', '"'), f{n}), '') AS {name}"""
        for n, name in enumerate(columns, start=1)
    )
    type_mismatch_cases = " ".join(
        f"WHEN {name} IS NOT NULL AND NOT {_matches_type_sql(name, RAW_TYPES[name])} THEN '{name}'"
        for name in columns
        if name in RAW_TYPES
    )
    return f"""
    SELECT *, CASE {type_mismatch_cases} END AS first_unfit,
           CASE WHEN line_text IN ('', '{",".join(columns)}') THEN 'skipped'
                WHEN regexp_matches(line_text, '[\\r\\n]') THEN 'malformed'
                WHEN NOT regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN 'malformed'
                WHEN NOT regexp_full_match(line_text, '{line_pattern}') THEN 'field_count'
                WHEN first_unfit IS NOT NULL THEN 'bad_value'
                ELSE 'loaded' END AS outcome
    FROM (SELECT *, {unquoted_fields} FROM (SELECT *, {raw_fields} FROM {lines_table} WHERE source_name = '{source}'))"""


def loaded_rows_sql(
    source: str, select_prefix: str = "", lines_table: str = "source_csv_lines"
) -> str:
    casts = ", ".join(
        f"TRY_CAST({name} AS {RAW_TYPES.get(name, 'string')}) AS {name}"
        for name in _SOURCES[source]
    )
    return f"SELECT {select_prefix} {casts} FROM ({classified_lines_sql(source, lines_table)}) WHERE outcome = 'loaded'"


LOAD_COUNTS_SQL = union_sql(
    f"""SELECT 'raw_{source}' AS table_name, count(*) FILTER (outcome = 'loaded') AS loaded_rows,
               count(*) FILTER (outcome NOT IN ('loaded', 'skipped')) AS rejected_lines,
               count(*) FILTER (outcome = 'skipped') AS skipped_lines,
               {" + ".join(f"count(*) FILTER (outcome = 'loaded' AND {name} IS NULL)" for name in columns)}
                   AS null_fields
        FROM ({classified_lines_sql(source)})"""
    for source, columns in _SOURCES.items()
)

REJECTED_LINES_SQL = union_sql(
    f"""SELECT line_id, source_name, file_name, line_text, outcome AS reason,
               CASE WHEN outcome = 'bad_value' THEN first_unfit END AS bad_column
        FROM ({classified_lines_sql(source)}) WHERE outcome NOT IN ('loaded', 'skipped')"""
    for source in _SOURCES
)

INFERRED_TYPES_SQL = union_sql(
    f"""SELECT source_name, file_name, '{name}' AS column_name,
               CASE WHEN count({name}) = 0 THEN 'string'
                    WHEN count({name}) = count_if({_matches_type_sql(name, "bigint")}) THEN 'bigint'
                    WHEN count({name}) = count_if({_matches_type_sql(name, "double")}) THEN 'double'
                    WHEN count({name}) = count_if({_matches_type_sql(name, "date")}) THEN 'date'
                    WHEN count({name}) = count_if({_matches_type_sql(name, "date")} OR {_matches_type_sql(name, "timestamp")}) THEN 'timestamp'
                    ELSE 'string' END AS inferred_type,
               count({name}) AS filled_values,
               filled_values > 0 AND inferred_type <> '{RAW_TYPES.get(name, "string")}' AS drifted
        FROM ({classified_lines_sql(source)}) WHERE outcome IN ('loaded', 'bad_value') GROUP BY source_name, file_name"""
    for source, columns in _SOURCES.items()
    for name in columns
)

COMBINED_ORDERS_SQL = f"""
SELECT *, 'stored' AS origin FROM raw_orders UNION ALL SELECT *, NULL, 'delivery' FROM ({loaded_rows_sql("orders")})"""

_LINE_STATES = "\nUNION ALL BY NAME\n".join(
    f"""({loaded_rows_sql(source, "line_id, source_name, 'loaded' AS state,")})
    UNION ALL BY NAME
    ({loaded_rows_sql(source, "line_id, source_name, 'replayed' AS state, repair_id,", "offered")}
     QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY repaired_at, repair_id) = 1)"""
    for source in _SOURCES
)
REPLAYED_LINES_SQL = f"""
WITH rejected AS (SELECT line_id, source_name FROM ({REJECTED_LINES_SQL})),
offered AS (FROM csv_line_repairs JOIN rejected USING (line_id) WHERE line_text IS NOT NULL),
stored AS ({_LINE_STATES})
SELECT line_id, source_name, state, repair_id, * EXCLUDE (line_id, source_name, state, repair_id)
FROM (FROM stored UNION ALL BY NAME SELECT *, 'quarantined' AS state FROM rejected ANTI JOIN stored USING (line_id))"""
