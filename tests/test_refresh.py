"""Tests for build, serving and nightly runs of a two-domain division under failures, restarts and reruns."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from keyfold import Contribution, Division, Domain, JoinedLookup, Run, Serving, SqlQuery
from keyfold.errors import QualityError
from keyfold.jobs.common import ORDERS
from keyfold.plans.build import build
from keyfold.plans.preflight import preflight
from keyfold.sources.sqlite import SqliteConnector
from keyfold.storage.versioned import VersionedTable
from tests.support import assert_same_rows, collect_plan_nodes

THINGS_DIVISION = Division(
    name="things",
    key="id",
    sources=["things", "sizes"],
    domains={
        "things": Domain(SqlQuery("SELECT id FROM {things}"), "id bigint"),
        "sizes": Domain(
            SqlQuery("SELECT id, size FROM {sizes}"), "id bigint, size bigint"
        ),
    },
    driving_domain="things",
    lookup=JoinedLookup(
        Contribution("things", "id", []),
        [Contribution("sizes", "id", ["size"])],
        stamped=False,
    ),
    min_rows=10,
    serving=Serving(types={"size": "int"}),
)
FIRST, SECOND, THIRD = Run(date(2026, 7, 1), 90).last_nights(3)


@pytest.fixture
def tables(spark):
    def make_tables(row_count: int, sizes: str = "(0, 7)") -> dict:
        return {
            "things": spark.range(row_count, numPartitions=1),
            "sizes": spark.sql(f"VALUES {sizes} AS t(id, size)"),
        }

    return make_tables


def _with_serving_overrides(**overrides) -> Division:
    return replace(
        THINGS_DIVISION, serving=replace(THINGS_DIVISION.serving, **overrides)
    )


def _count_rows_by_generation(workspace) -> dict[str, int]:
    live = workspace.live(THINGS_DIVISION)
    return {name: live.read(name).count() for name in live.generations()}


def _fail_once(monkeypatch, target, name: str, should_fail=lambda *args: True) -> None:
    original = getattr(target, name)

    def failing_wrapper(*args):
        if not should_fail(*args):
            return original(*args)
        monkeypatch.setattr(target, name, original)
        raise OSError("storage is unreachable")

    monkeypatch.setattr(target, name, failing_wrapper)


def test_failed_quality_check_preserves_lookup_after_domains_are_replaced(
    workspace, tables
):
    build(workspace, THINGS_DIVISION, tables(12), FIRST)
    with pytest.raises(QualityError, match="9 rows.*minimum is 10"):
        build(workspace, THINGS_DIVISION, tables(9), SECOND)
    assert workspace.domain(THINGS_DIVISION, "things").read().count() == 9
    assert workspace.lookup(THINGS_DIVISION).read().count() == 12


def test_lossy_cast_to_declared_type_fails_build(workspace, tables):
    warnings = preflight(THINGS_DIVISION, tables(10), FIRST)
    assert warnings == [
        f"sizes.{name} is int but declared bigint" for name in ("id", "size")
    ]
    build(workspace, THINGS_DIVISION, tables(10, "(0, 20D)"), FIRST)
    with pytest.raises(
        QualityError, match="1 values of size do not fit bigint, first at id = 3"
    ):
        build(workspace, THINGS_DIVISION, tables(11, "(0, 20D), (3, 19.99D)"), SECOND)
    assert_same_rows(workspace.domain(THINGS_DIVISION, "sizes").read(), [(0, 20)])
    assert workspace.lookup(THINGS_DIVISION).current().rows == 10


@pytest.mark.parametrize("bucket_domains", [False, True])
def test_build_supports_hyphenated_key_column_at_any_size(
    spark, workspace, either_size, bucket_domains
):
    domain = Domain(
        SqlQuery("SELECT id AS `order-id` FROM {things}"), "`order-id` bigint"
    )
    lookup = JoinedLookup(
        Contribution("a", "order-id", []), [Contribution("b", "order-id", [])]
    )
    division = Division(
        "odd", "order-id", ["things"], {"a": domain, "b": domain}, "a", lookup
    )
    division = replace(division, bucket_domains=bucket_domains)
    assert build(workspace, division, {"things": spark.range(5)}, FIRST).rows == 5
    assert (
        bool(workspace.domain(division, "a").current().parts[0].buckets)
        == bucket_domains
    )


def test_large_order_build_shuffles_once_and_compresses_with_zstd(
    workspace, sources, as_if_large, monkeypatch
):
    written_dfs = []
    write_part = VersionedTable.write_part

    def spy_write_part(table, df):
        written_dfs.append(df)
        return write_part(table, df)

    monkeypatch.setattr(VersionedTable, "write_part", spy_write_part)
    build(workspace, ORDERS, sources, THIRD)
    shuffles = [
        node
        for node in collect_plan_nodes(written_dfs[-1])
        if node.nodeName() == "Exchange"
    ]
    # Ignore the shuffles that count hot keys, which have at most two columns.
    assert sum(node.output().size() > 2 for node in shuffles) == 1
    lookup = workspace.lookup(ORDERS)
    assert_same_rows(
        lookup.read(), ORDERS.lookup(ORDERS.domain_rows(sources, THIRD), THIRD)
    )
    footers = map(pq.read_metadata, Path(lookup.root).glob("*/*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_build_stores_one_snapshot_per_date_when_enabled(workspace, tables):
    for run in (FIRST, SECOND, SECOND):
        build(
            workspace, replace(THINGS_DIVISION, dated_snapshots=True), tables(10), run
        )
    daily_counts_df = (
        workspace.snapshots(THINGS_DIVISION).read().groupBy("run_date").count()
    )
    assert_same_rows(daily_counts_df, [(FIRST.run_date, 10), (SECOND.run_date, 10)])


def test_trimmed_domains_contain_only_driving_domain_keys(
    workspace, tables, either_size
):
    build(
        workspace,
        replace(THINGS_DIVISION, trim_domains=True),
        tables(10, "(0, 1), (99, 2)"),
        FIRST,
    )
    assert_same_rows(workspace.domain(THINGS_DIVISION, "sizes").read(), [(0, 1)])
