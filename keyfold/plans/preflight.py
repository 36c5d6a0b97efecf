"""Phase one: detect invalid queries and schema drift with Spark's analyzer, before reading any data."""

import logging
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from keyfold.errors import PreflightError
from keyfold.operators.rows import LOADED_AT, align_to_schema
from keyfold.plans.division import Division, JoinedLookup, Query
from keyfold.quality.contracts import (
    is_lossy_cast,
    require_lossless,
    find_type_mismatches,
)
from keyfold.run import Run, Tables
from keyfold.session import materialize

log = logging.getLogger(__name__)

CHECKS = ("contract", "dry_run", "drift", "coverage")

# Errors raised by an invalid query: an analysis failure, an unknown table, or an unescaped brace in the SQL.
_RESOLUTION_ERRORS = (AnalysisException, KeyError, ValueError)


@dataclass(frozen=True)
class Finding:
    """A failed check. ``domain`` is None when the failure is in the lookup query."""

    check: str
    domain: str | None
    detail: str
    columns: Sequence[str] = ()

    def __str__(self) -> str:
        return f"{self.check} check failed for {self.domain or 'the lookup'}: {self.detail}"


def preflight(division: Division, sources: Tables, run: Run) -> list[str]:
    """Validate a division, raising PreflightError with all findings if any check fails.

    Log and return a warning for each column whose type differs from its declared type. The build validates the values.
    """
    findings = inspect_division(division, sources, run)
    if findings:
        raise PreflightError(
            f"division {division.name}: " + "; ".join(map(str, findings))
        )
    type_warnings = [
        f"{name}.{column} is {actual} but declared {declared}"
        for name, df in division.domain_rows(sources, run).items()
        for column, (actual, declared) in find_type_mismatches(
            df.schema, _declared_schema(division, name)
        ).items()
    ]
    for warning in type_warnings:
        log.warning("division %s: %s", division.name, warning)
    return type_warnings


def inspect_division(division: Division, sources: Tables, run: Run) -> list[Finding]:
    """Return all findings in ``CHECKS`` order. The lookup is checked only if every domain is valid."""
    results = {
        name: _resolve_domain(division, name, sources, run) for name in division.domains
    }
    findings = [result for result in results.values() if isinstance(result, Finding)]
    if not findings:
        domains = {
            name: align_to_schema(df, _declared_schema(division, name))
            for name, df in results.items()
        }
        findings = _lookup_findings(division, domains, run)
    return sorted(findings, key=lambda finding: CHECKS.index(finding.check))


def conform_domain(
    division: Division, name: str, sources: Tables, run: Run
) -> DataFrame:
    """Return a domain's DataFrame with its declared column order and types.

    Missing or extra columns raise PreflightError. If a column's type differs, all its values are checked, and a lossy
    cast raises QualityError.
    """
    df = _resolve_domain(division, name, sources, run)
    if isinstance(df, Finding):
        raise PreflightError(f"division {division.name}: {df}")
    declared_schema = _declared_schema(division, name)
    if find_type_mismatches(df.schema, declared_schema):
        df = materialize(df, name)
        require_lossless(
            df, declared_schema, declared_schema.names[0], f"domain {name}"
        )
    return align_to_schema(df, declared_schema)


def find_referenced_columns(
    lookup: Query, domains: Tables, run: Run
) -> dict[str, set[str]]:
    """Return the columns of each domain that the lookup references in its output, join keys or conditions.

    Custom lookup queries are checked with the analyzer: a column is referenced if dropping it breaks the query
    or changes its output schema. This handles aliases and ``*``, and ignores column names in comments.
    """
    if isinstance(lookup, JoinedLookup):
        declared_columns = {
            spec.domain: {spec.key, *spec.columns} for spec in lookup.contributions
        }
        return {name: declared_columns.get(name, set()) for name in domains}

    empty_domains = {name: _empty_like(df) for name, df in domains.items()}
    output_dtypes = lookup(empty_domains, run).dtypes

    def is_referenced(name: str, column: str) -> bool:
        try:
            return (
                lookup(
                    empty_domains | {name: _empty_like(domains[name].drop(column))}, run
                ).dtypes
                != output_dtypes
            )
        except AnalysisException:
            return True

    return {
        name: {column for column in df.columns if is_referenced(name, column)}
        for name, df in domains.items()
    }


def _empty_like(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the same schema but no lineage, so the analyzer cannot resolve dropped columns."""
    return align_to_schema(df.sparkSession.range(0).drop("id"), df.schema)


def _declared_schema(division: Division, name: str) -> StructType:
    return StructType.fromDDL(division.domains[name].schema)


def _resolve_domain(
    division: Division, name: str, sources: Tables, run: Run
) -> DataFrame | Finding:
    domain = division.domains[name]
    if domain.schema is None:
        return Finding("contract", name, "no schema is declared")
    try:
        declared_schema = _declared_schema(division, name)
    except AnalysisException as error:
        return Finding("contract", name, _format_error(error))
    try:
        df = domain.query(sources, run)
        actual = Counter(df.columns)
        expected = Counter(declared_schema.names)
        mismatched = sorted((actual - expected) + (expected - actual))
        if mismatched:
            return Finding(
                "drift",
                name,
                f"query and declaration disagree on {', '.join(mismatched)}",
                mismatched,
            )
        for column in find_type_mismatches(df.schema, declared_schema):
            df.filter(
                is_lossy_cast(
                    column, df.schema[column].dataType, declared_schema[column].dataType
                )
            )
        return df
    except _RESOLUTION_ERRORS as error:
        return Finding("dry_run", name, _format_error(error))


def _lookup_findings(
    division: Division, domains: Mapping[str, DataFrame], run: Run
) -> Iterator[Finding]:
    serving = division.serving
    required_columns = [
        division.key,
        *serving.types,
        *serving.max_lengths,
        *serving.indexed_columns,
    ]
    try:
        division.lookup(domains, run).select(*required_columns)
    except _RESOLUTION_ERRORS as error:
        yield Finding("dry_run", None, _format_error(error))
        return
    for name, referenced_columns in find_referenced_columns(
        division.lookup, domains, run
    ).items():
        unused_columns = sorted(
            set(domains[name].columns) - referenced_columns - {LOADED_AT}
        )
        if unused_columns:
            yield Finding(
                "coverage",
                name,
                f"the lookup never uses {', '.join(unused_columns)}",
                unused_columns,
            )


def _format_error(error: Exception) -> str:
    return (
        f"there is no table {error}"
        if isinstance(error, KeyError)
        else str(error).strip().splitlines()[0]
    )
