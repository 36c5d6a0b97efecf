"""Phase two: refresh the domain tables, then replace the lookup if the driving domain passes its quality gates."""

import math
from functools import partial

from pyspark.sql import DataFrame

from keyfold.errors import QualityError
from keyfold.operators.sizes import input_bytes, is_small, materialize_if_large
from keyfold.plans.division import Division, JoinedLookup
from keyfold.plans.preflight import conform_domain
from keyfold.plans.workspace import Workspace
from keyfold.quality.gates import require_fill_rates, require_quality, require_volume
from keyfold.run import Run, Tables
from keyfold.serving.conform import conform_to_serving
from keyfold.session import map_concurrently, run_concurrently
from keyfold.storage.versioned import Version

SOURCE_BYTES_PER_BUCKET = 512 << 20

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


def refresh_domain(
    workspace: Workspace, division: Division, name: str, sources: Tables, run: Run
) -> DataFrame:
    """Validate a domain against its declared schema, replace its table, and return the written rows."""
    table = workspace.domain(division, name)
    return table.read(
        table.replace(conform_domain(division, name, sources, run), run_id=run.run_id)
    )


def build(
    workspace: Workspace, division: Division, sources: Tables, run: Run
) -> Version:
    """Build a division's lookup table. A failed quality gate raises QualityError and keeps the previous lookup.

    The gates and the join both read the written domain tables, so the lookup is built from the validated rows.
    The returned version records its ``build_id`` and ``driving_rows``, the count later used to reconcile the served
    table. Volume and fill rate drops are measured against the live table, so a rejected run never becomes the baseline.
    """
    spark = workspace.spark
    lookup_table = workspace.lookup(division)
    refresh = partial(_refresh_for_join, workspace, division, sources=sources, run=run)

    def refresh_and_validate_driving() -> tuple[DataFrame, int]:
        df = refresh(division.driving_domain)
        return df, require_quality(
            df, division.key, division.min_rows, division.allow_duplicate_keys
        )

    def refresh_enrichments(scope: DataFrame | None = None) -> dict[str, DataFrame]:
        names = [name for name in division.domains if name != division.driving_domain]
        return map_concurrently(spark, partial(refresh, scope=scope), names)

    if division.trim_domains:
        driving_df, num_rows = refresh_and_validate_driving()
        enrichments = refresh_enrichments(scope=driving_df.select(division.key))
    else:
        (driving_df, num_rows), enrichments = run_concurrently(
            spark, refresh_and_validate_driving, refresh_enrichments
        )
    live_table = workspace.live(division).table
    baseline = live_table.current()
    if baseline and division.max_drop is not None:
        require_volume(baseline.rows, num_rows, division.max_drop)

    domains = {division.driving_domain: driving_df, **enrichments}
    if isinstance(division.lookup, JoinedLookup):
        lookup_df = division.lookup(domains, run, bucketed=division.bucket_domains)
    else:
        lookup_df = division.lookup(domains, run)
    part = lookup_table.write_part(lookup_df)
    if baseline and baseline.rows and division.max_fill_drop is not None:
        serving_df = conform_to_serving(
            lookup_table.read_parts([part], lookup_df.schema), division.serving.types
        )
        try:
            require_fill_rates(
                live_table.read(baseline), serving_df, division.max_fill_drop
            )
        except QualityError:
            lookup_table.abandon(part)
            raise
    metadata = {
        "run_id": run.run_id,
        "build_id": run.new_build_id(),
        "driving_rows": num_rows,
    }
    version = lookup_table.commit(Version(lookup_df.schema, [part], metadata))
    if division.dated_snapshots:
        workspace.snapshots(division).store(run.run_date, lookup_table.read(version))
    return version


def _refresh_for_join(
    workspace: Workspace,
    division: Division,
    name: str,
    sources: Tables,
    run: Run,
    scope: DataFrame | None = None,
) -> DataFrame:
    """Write a domain, bucketed by its key if configured. Domains on the entity key are filtered to ``scope``, if given.

    If ``scope`` is small enough to broadcast, Spark applies it before aggregating the source. Bucketing avoids
    another shuffle in the quality gate and the join.
    """
    table = workspace.domain(division, name)
    df = conform_domain(division, name, sources, run)
    key = df.columns[0]
    if key == division.key and scope is not None:
        df = df.join(scope, division.key, "left_semi")
    if division.bucket_domains:
        part = table.write_buckets(df, [key], _bucket_count(workspace, sources))
        table.commit(Version(df.schema, [part], {"run_id": run.run_id}))
        return table.read_in_buckets(part, df.schema)
    return table.read(table.replace(df, run_id=run.run_id))


def _bucket_count(workspace: Workspace, sources: Tables) -> int:
    """Use one bucket per shuffle partition to avoid an extra shuffle, unless the largest source needs more.

    For small sources the count is capped at the number of cores to avoid nearly empty files.
    """
    shuffle_partitions = int(workspace.spark.conf.get("spark.sql.shuffle.partitions"))
    if all(map(is_small, sources.values())):
        return min(shuffle_partitions, workspace.spark.sparkContext.defaultParallelism)
    required_buckets = math.ceil(
        max(map(input_bytes, sources.values())) / SOURCE_BYTES_PER_BUCKET
    )
    return min(max(shuffle_partitions, required_buckets), MAX_BUCKETS)


def build_validated_lookup(
    division: Division, sources: Tables, run: Run
) -> tuple[DataFrame, int]:
    """Validate the driving domain, and return the lazy lookup DataFrame and its entity count.

    Intended for callers that write the lookup once and do not need domain tables.
    """
    driving_df = materialize_if_large(
        division.domains[division.driving_domain].query(sources, run), "driving"
    )
    num_rows = require_quality(
        driving_df, division.key, division.min_rows, division.allow_duplicate_keys
    )
    return division.assemble(sources, run, driving_df), num_rows
