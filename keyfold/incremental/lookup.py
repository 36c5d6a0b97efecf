"""Incrementally maintain a lookup table from newly landed rows.

Only entities that a batch can affect are rebuilt, and only those that changed are written. Their existing rows are
read from the files that contain their keys. The driving domain's key and date columns are scanned to find the
entities affected by a customer change or a shift of the rolling window.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.errors import ConfigError
from keyfold.functions.times import run_start
from keyfold.incremental.domain import MergeableDomain, StoredDomain
from keyfold.operators.diff import changed_rows
from keyfold.operators.joins import enrich_by_foreign_key
from keyfold.operators.rows import LOADED_AT, filter_by_landing_time, union_all
from keyfold.plans.division import Division, JoinedLookup
from keyfold.quality.gates import require_min_rows, require_quality
from keyfold.run import Run, Tables
from keyfold.session import cached, map_concurrently, run_concurrently
from keyfold.storage.batched import UpsertTable

_NET_ROW_CHANGE_SQL = (
    "count_if(change_kind = 'added') - count_if(change_kind = 'removed')"
)


class IncrementalLookup:
    """A division's incrementally maintained domain and lookup tables, stored under ``root``.

    Each table tracks its last batch and the lookup commits last, so a restart never ingests a row twice. If a
    run fails the quality gate, the lookup is left unchanged and the next run catches up.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        division: Division,
        domains: Mapping[str, MergeableDomain],
    ):
        if not isinstance(division.lookup, JoinedLookup) or set(domains) != set(
            division.domains
        ):
            raise ConfigError(
                f"division {division.name} needs a joined lookup and a mergeable form of each domain"
            )
        self.spark = spark
        self.division = division
        self.key = division.key
        self.domains = {
            spec.domain: StoredDomain(
                spark, f"{root}/domains/{spec.domain}", spec.key, domains[spec.domain]
            )
            for spec in division.lookup.contributions
        }
        self.driving = self.domains[division.driving_domain]
        self.enrichments = {
            name: domain
            for name, domain in self.domains.items()
            if domain is not self.driving
        }
        self.lookup = UpsertTable(spark, f"{root}/lookup", [self.key])

    def read(self) -> DataFrame:
        """Return the lookup table. Each row's ``_loaded_at`` comes from the last run that changed it."""
        return self.lookup.read()

    def advance_to(self, run: Run, sources: Tables) -> None:
        """Ingest the rows that landed between the last ingested run and ``run``. Run dates may be skipped."""
        batch_id = run.run_date.toordinal()

        def ingest_new_rows(domain: StoredDomain) -> None:
            last_batch_id = domain.partials.last_batch()
            since = (
                None
                if last_batch_id is None
                else run_start(date.fromordinal(last_batch_id))
            )
            domain.take_in(
                filter_by_landing_time(
                    sources[domain.rules.source], since, run.loaded_at
                ),
                batch_id,
            )

        map_concurrently(self.spark, ingest_new_rows, self.domains.values())
        self._update_lookup(run, batch_id, self.division.min_rows)

    def advance(self, new_rows: Tables, run: Run, batch_id: int) -> None:
        """Ingest one streaming micro-batch, with no minimum row count. Do not mix this with ``advance_to``."""
        map_concurrently(
            self.spark,
            lambda d: d.take_in(new_rows[d.rules.source], batch_id),
            self.domains.values(),
        )
        self._update_lookup(run, batch_id, min_rows=0)

    def _update_lookup(self, run: Run, batch_id: int, min_rows: int) -> None:
        """Apply a batch. Only the first is fully validated; later ones keep keys unique and update the row count."""
        if self.lookup.has(batch_id):
            return
        metadata = self.lookup.facts()
        window_start = run.window_start.isoformat()
        if not metadata:
            full_enrichments = {
                name: domain.read() for name, domain in self.enrichments.items()
            }
            self.lookup.upsert(
                self._assemble(run, self._driving_rows(run), full_enrichments),
                batch_id,
                check=lambda df: {"row_count": require_quality(df, self.key, min_rows)},
                window_start=window_start,
            )
            return

        window_starts = sorted(
            [date.fromisoformat(metadata["window_start"]), run.window_start]
        )
        with (
            cached(self._affected(metadata["batch"], *window_starts)) as affected_df,
            cached(self._driving_rows(run, affected_df)) as driving_df,
        ):
            readers = {
                name: partial(self._partners, domain, driving_df)
                for name, domain in self.enrichments.items()
            }
            old_df, *enrichment_dfs = run_concurrently(
                self.spark,
                partial(self.lookup.read_for, affected_df),
                *readers.values(),
            )
            new_df = self._assemble(run, driving_df, dict(zip(readers, enrichment_dfs)))
            with cached(
                changed_rows(old_df, new_df, self.key, ignore=[LOADED_AT])
            ) as changes_df:
                [net_row_change] = changes_df.selectExpr(_NET_ROW_CHANGE_SQL).first()
                row_count = (
                    metadata["row_count"]
                    if "row_count" in metadata
                    else self.read().count()
                ) + net_row_change
                require_min_rows(row_count, min_rows)
                merge_df = changes_df.select(
                    *new_df.columns,
                    (F.col("change_kind") == "removed").alias("removed"),
                )
                self.lookup.upsert(
                    merge_df,
                    batch_id,
                    delete="removed",
                    window_start=window_start,
                    row_count=row_count,
                )

    def _affected(
        self, last_batch_id: int, min_window_start: date, max_window_start: date
    ) -> DataFrame:
        """Return the keys of entities that have new rows in any domain, or that entered or left the window.

        Superseded driving rows are also scanned. This may return a few extra keys, but avoids a shuffle.
        """
        versions_df = self._dated_from(
            self.driving.partials.uncombined(), min_window_start
        )
        window_column = self.driving.rules.window_column
        affected_dfs = (
            [versions_df.filter(F.col(window_column) < max_window_start)]
            if window_column
            else []
        )
        for domain in self.domains.values():
            keys_df = domain.partials.uncombined(after=last_batch_id).select(domain.key)
            if domain.key != self.key:
                foreign_keys_df = versions_df.select(self.key, domain.key)
                keys_df = enrich_by_foreign_key(
                    foreign_keys_df, keys_df.distinct(), [domain.key], self.key, "inner"
                )
            affected_dfs.append(keys_df)
        return union_all(
            keys_df.select(self.key) for keys_df in affected_dfs
        ).distinct()

    def _driving_rows(self, run: Run, keys_df: DataFrame | None = None) -> DataFrame:
        return self._dated_from(self.driving.read(keys_df), run.window_start)

    def _partners(self, domain: StoredDomain, driving_df: DataFrame) -> DataFrame:
        keys_df = driving_df.select(domain.key)
        return domain.read(keys_df if domain.key == self.key else keys_df.distinct())

    def _assemble(
        self, run: Run, driving_df: DataFrame, enrichments: Tables
    ) -> DataFrame:
        return self.division.lookup(
            {self.division.driving_domain: driving_df, **enrichments}, run
        )

    def _dated_from(self, df: DataFrame, start_date: date) -> DataFrame:
        window_column = self.driving.rules.window_column
        return df.filter(F.col(window_column) >= start_date) if window_column else df
