"""Division definitions: an entity type's domains, lookup query and serving settings."""

import string
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from keyfold.errors import ConfigError
from keyfold.functions.times import timestamp_literal
from keyfold.operators.joins import (
    enrich_by_entity_key,
    enrich_by_foreign_key,
    enrich_from_buckets,
    prefilter_by_keys,
)
from keyfold.operators.rows import drop_null_keys, select_with_load_time
from keyfold.operators.sizes import is_small, materialize_if_large
from keyfold.run import Run, Tables
from keyfold.serving.settings import Serving

Query = Callable[[Tables, Run], DataFrame]


@dataclass(frozen=True)
class SqlQuery:
    """A query defined in Spark SQL.

    Reference tables as ``{name}``, and escape literal braces by doubling them. ``:run_date``, ``:window_days`` and
    ``:loaded_at`` are bound as parameters.
    """

    text: str

    def __call__(self, tables: Tables, run: Run) -> DataFrame:
        referenced_tables = {
            name: tables[name]
            for _, name, _, _ in string.Formatter().parse(self.text)
            if name
        }
        parameters = {
            "run_date": run.run_date,
            "window_days": run.window_days,
            "loaded_at": timestamp_literal(run.loaded_at),
        }
        return next(iter(tables.values())).sparkSession.sql(
            self.text, parameters, **referenced_tables
        )


@dataclass(frozen=True)
class Domain:
    """A dataset with one row per key, defined by a query over the sources and a DDL schema with the key first."""

    query: Query
    schema: str | None = None


@dataclass(frozen=True)
class Contribution:
    """The join key and columns that a lookup selects from a domain."""

    domain: str
    key: str
    columns: Sequence[str]


@dataclass(frozen=True)
class JoinedLookup:
    """A lookup that left-joins enrichments onto the driving domain, so unmatched entities are kept."""

    driving: Contribution
    enrichments: Sequence[Contribution] = ()
    stamped: bool = True

    @property
    def contributions(self) -> list[Contribution]:
        return [self.driving, *self.enrichments]

    def __call__(self, domains: Tables, run: Run, bucketed: bool = False) -> DataFrame:
        """Join the domains. ``bucketed`` optimizes the plan for domains bucketed by key without changing the result."""
        key = self.driving.key
        projected = {
            spec.domain: domains[spec.domain].select(spec.key, *spec.columns)
            for spec in self.contributions
        }
        df = driving_df = drop_null_keys(projected[self.driving.domain], key)
        foreign_key_specs = [spec for spec in self.enrichments if spec.key != key]
        # Join on foreign keys first, while the rows are narrow. The entity key joins then share one shuffle.
        # Bucketed entity key joins need no shuffle while partitioning is preserved, so there foreign keys go last.
        if not bucketed:
            for spec in foreign_key_specs:
                df = enrich_by_foreign_key(
                    df, projected[spec.domain], [spec.key], key, skewed_like=driving_df
                )
        for spec in self.enrichments:
            if spec.key == key:
                df = enrich_by_entity_key(df, projected[spec.domain], key)
        if bucketed:
            for spec in foreign_key_specs:
                df = enrich_from_buckets(
                    df, projected[spec.domain], spec.key, key, skewed_like=driving_df
                )
        columns = [
            key,
            *(column for spec in self.contributions for column in spec.columns),
        ]
        return (
            select_with_load_time(df, columns, run.loaded_at)
            if self.stamped
            else df.select(*columns)
        )


@dataclass(frozen=True)
class Division:
    """The pipeline for one entity type. The driving domain determines which entities exist; others only add columns.

    The quality gate requires at least ``min_rows`` driving rows with unique keys. If set, ``max_drop`` and
    ``max_fill_drop`` limit the fractional drop in row count and the drop in any column's fill rate, compared with the
    live table. ``bucket_domains`` requires permission to create tables in the session's catalog. ``trim_domains``
    filters domains on the entity key to the driving domain's entities. ``dated_snapshots`` also stores a snapshot of
    every build under its run date.
    """

    name: str
    key: str
    sources: Sequence[str]
    domains: Mapping[str, Domain]
    driving_domain: str
    lookup: Query
    min_rows: int = 1
    allow_duplicate_keys: bool = False
    max_drop: float | None = None
    max_fill_drop: float | None = None
    bucket_domains: bool = False
    trim_domains: bool = False
    dated_snapshots: bool = False
    serving: Serving = Serving()

    def __post_init__(self):
        if self.driving_domain not in self.domains:
            raise ConfigError(
                f"division {self.name} lacks its driving domain {self.driving_domain}"
            )

    def domain_rows(self, sources: Tables, run: Run) -> dict[str, DataFrame]:
        """Return a lazy DataFrame for each domain."""
        return {
            name: domain.query(sources, run) for name, domain in self.domains.items()
        }

    def assemble(
        self, sources: Tables, run: Run, driving_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the lazy lookup DataFrame without running quality gates or writing domain tables.

        ``driving_df`` overrides the driving domain. A large driving domain is materialized once. If its keys fit in a
        broadcast, the other sources are filtered to those keys before aggregation.
        """
        domains = self.domain_rows(sources, run)
        driving_df = domains[self.driving_domain] if driving_df is None else driving_df
        if isinstance(self.lookup, JoinedLookup) and not all(
            map(is_small, domains.values())
        ):
            driving_df = materialize_if_large(driving_df, "driving")
            for spec in self.lookup.enrichments:
                domains[spec.domain] = prefilter_by_keys(
                    domains[spec.domain], driving_df, spec.key
                )
        return self.lookup(domains | {self.driving_domain: driving_df}, run)
