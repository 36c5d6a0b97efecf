"""Coverage of each domain in the lookup. Left joins hide unmatched rows, so they are counted explicitly.

The driving table is always pre-aggregated to a row count per key before joining, so hot keys do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.operators.reports import aggregate_by_subject, total
from keyfold.operators.rows import LOADED_AT, union_labelled
from keyfold.plans.division import Contribution, JoinedLookup
from keyfold.plans.preflight import find_referenced_columns
from keyfold.run import Run, Tables


def enrichment_misses(lookup: JoinedLookup, domains: Tables) -> DataFrame:
    """For each enrichment, count the unmatched entities and those for which its first column is null."""
    driving_df = domains[lookup.driving.domain]

    def count_unmatched(enrichment: Contribution) -> DataFrame:
        marker_df = domains[enrichment.domain].select(
            enrichment.key, F.isnotnull(enrichment.columns[0]).alias("marked")
        )
        return (
            _count_entities_per_key(driving_df, enrichment.key)
            .join(marker_df, enrichment.key, "left")
            .agg(
                total("entities").alias("lookup_rows"),
                total("entities", F.isnull("marked")).alias("missing_rows"),
                total("entities", F.expr("marked IS NOT TRUE")).alias(
                    "null_marker_rows"
                ),
            )
        )

    report_df = union_labelled(
        "domain_name", {e.domain: count_unmatched(e) for e in lookup.enrichments}
    )
    return report_df.withColumn(
        "missing_share", F.try_divide("missing_rows", "lookup_rows")
    )


def column_coverage(lookup: JoinedLookup, domains: Tables, run: Run) -> DataFrame:
    """Report whether the lookup uses each domain column (``wired``), and its non-null count in both tables."""
    driving_df = domains[lookup.driving.domain]
    referenced_columns = find_referenced_columns(lookup, domains, run)

    def build_metrics(domain: str, column: str) -> dict[str, Column]:
        is_referenced = F.lit(column in referenced_columns[domain])
        return {
            "wired": is_referenced,
            "domain_filled_rows": F.count(column),
            "lookup_filled_rows": F.when(
                is_referenced, total("entities", F.isnotnull(column))
            ),
        }

    def compute_coverage(contribution: Contribution) -> DataFrame:
        domain_df = domains[contribution.domain]
        if contribution is lookup.driving:
            weighted_df = domain_df.withColumn("entities", F.lit(1))
        else:
            weighted_df = domain_df.join(
                _count_entities_per_key(driving_df, contribution.key),
                contribution.key,
                "left",
            )
        columns = [column for column in domain_df.columns if column != LOADED_AT]
        return aggregate_by_subject(
            weighted_df,
            "column_name",
            {name: build_metrics(contribution.domain, name) for name in columns},
        )

    return union_labelled(
        "domain_name", {c.domain: compute_coverage(c) for c in lookup.contributions}
    )


def reconcile_source_rows(
    raw_df: DataFrame, key: str, condition: Column, driving_df: DataFrame
) -> DataFrame:
    """Return a one-row breakdown of source rows: null key, filtered out, collapsed by key, or kept in the domain.

    ``condition`` is the domain's filter. ``unused_rows`` counts domain rows with no match in ``driving_df``.
    """
    counts_df = raw_df.groupBy(key).agg(
        F.count("*").alias("raw"), F.count_if(condition).alias("kept")
    )
    has_key = F.isnotnull(key)
    in_domain = has_key & (F.col("kept") > 0)
    return counts_df.join(_count_entities_per_key(driving_df, key), key, "left").agg(
        total("raw").alias("raw_rows"),
        total("raw", ~has_key).alias("null_key_rows"),
        total(F.expr("raw - kept"), has_key).alias("filtered_rows"),
        total(F.expr("kept - 1"), in_domain).alias("collapsed_rows"),
        F.count_if(in_domain).alias("domain_rows"),
        F.count_if(in_domain & F.isnull("entities")).alias("unused_rows"),
    )


def _count_entities_per_key(driving_df: DataFrame, key: str) -> DataFrame:
    return driving_df.groupBy(key).agg(F.count("*").alias("entities"))
