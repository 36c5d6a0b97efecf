"""Preview the first rows of a lookup without the cost of a full build."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from keyfold.operators.rows import limit_rows
from keyfold.plans.division import Division, JoinedLookup
from keyfold.run import Run, Tables
from keyfold.session import materialize


def preview(
    division: Division,
    sources: Tables,
    run: Run,
    count: int,
    order_by: Sequence[Column],
) -> DataFrame:
    """Return the first ``count`` lookup rows, with row numbers.

    ``order_by`` must define a total order using the driving domain's columns. The entities are selected first. If
    their keys fit in a broadcast, Spark filters each source by them before aggregation, so the enrichments are
    scanned but very little data is shuffled.
    """
    domains = division.domain_rows(sources, run)
    top_entities = materialize(
        domains[division.driving_domain].orderBy(*order_by).limit(count), "preview"
    )
    domains[division.driving_domain] = top_entities
    if isinstance(division.lookup, JoinedLookup):
        for spec in division.lookup.enrichments:
            domains[spec.domain] = domains[spec.domain].join(
                top_entities, spec.key, "left_semi"
            )
    return limit_rows(division.lookup(domains, run), count, order_by)
