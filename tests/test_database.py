"""Tests for the serving database, using a SQLite file and embedded Derby over JDBC."""

import sqlite3
from datetime import date, datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from keyfold import Index, Serving
from keyfold.errors import QualityError, ReconciliationWarning, StateError
from keyfold.serving.database import ServingDatabase
from keyfold.serving.reads import lookup_json
from keyfold.session import create_small_df
from keyfold.sources import jdbc, sqlite
from keyfold.storage.versioned import VersionedTable
from tests.support import assert_same_rows, settings

URLS = {"file": "sqlite:{}/serving.db", "jdbc": "jdbc:derby:{}/serving;create=true"}
SCHEMA = "id string, owner string, note string, amount decimal(18,2), count int, day date, time timestamp_ntz"


def _make_row(key: str, owner: str | None = None, note: str | None = None) -> tuple:
    return (
        key,
        owner,
        note,
        Decimal("-9999999999999999.10"),
        None,
        date(2026, 7, 1),
        datetime(2026, 7, 1, 2, 0, 0, 1),
    )


@pytest.fixture(scope="module", params=URLS.values(), ids=URLS)
def url(spark, request, tmp_path_factory):
    db_dir = tmp_path_factory.mktemp("database")
    spark._jvm.System.setProperty("derby.stream.error.file", f"{db_dir}/derby.log")
    return request.param.format(db_dir)


@pytest.fixture
def database(spark, url, tmp_path):
    serving = Serving(
        max_lengths={"id": 3, "note": 2},
        indexes=[Index(["owner", "day"])],
        database_url=url,
    )
    return ServingDatabase(spark, tmp_path.name, "id", serving)


@pytest.fixture
def quarantine(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path))


@pytest.fixture
def publish(spark, database, quarantine):
    return lambda *rows: database.publish(
        create_small_df(spark, rows, SCHEMA), quarantine, build_id=repr(rows)
    )


@pytest.fixture
def read(spark, database):
    return lambda generation="live": database.read(
        create_small_df(spark, [], SCHEMA).schema, generation
    )


def test_publish_preserves_values_and_quarantines_rows_over_max_length(
    publish, read, quarantine
):
    valid_rows = [
        _make_row("a"),
        _make_row("a ", "", ""),
        _make_row("A", "x ", " x"),
        _make_row("", "x"),
        _make_row("😀😀😀", None, "😀😀"),
    ]
    with pytest.warns(ReconciliationWarning):
        result = publish(*valid_rows, _make_row("b", note="ab "), _make_row("long"))
    assert (result.loaded_rows, result.set_aside_rows) == (5, 2)
    assert_same_rows(read(), valid_rows)
    assert_same_rows(
        quarantine.read(),
        [(*_make_row("b", note="ab "), "note"), (*_make_row("long"), "id")],
    )


def test_generations_rotate_once_per_run_and_roll_back(publish, read, database):
    for key in "abcdd":
        publish(_make_row(key))
    assert [read(generation).first().id for generation in database.tables] == [
        "d",
        "c",
        "b",
    ]
    assert not database.connector.exists(database.staging)
    for key in "cb":
        database.roll_back()
        assert read().first().id == key
    with pytest.raises(StateError):
        database.roll_back()


def test_failed_load_or_swap_leaves_live_table_unchanged(
    publish, read, database, monkeypatch
):
    publish(_make_row("a"))
    with pytest.raises(QualityError):
        publish(_make_row("b"), _make_row("b"))
    rename = database.connector.rename
    with monkeypatch.context() as patched, pytest.raises(
        (Py4JJavaError, sqlite3.Error)
    ):
        patched.setattr(
            database.connector,
            "rename",
            lambda old, new: rename(old.replace("staging", "absent"), new),
        )
        publish(_make_row("c"))
    assert_same_rows(read(), [_make_row("a")])
    publish(_make_row("d"))
    assert_same_rows(read(), [_make_row("d")])


def test_double_commit_does_not_duplicate_rows(publish, read, database, monkeypatch):
    original_insert = database.connector.insert

    def duplicate_first_insert(*args):
        monkeypatch.setattr(database.connector, "insert", original_insert)
        original_insert(*args)
        original_insert(*args)

    monkeypatch.setattr(database.connector, "insert", duplicate_first_insert)
    publish(_make_row("a"))
    assert_same_rows(read(), [_make_row("a")])


@pytest.mark.filterwarnings("ignore::keyfold.errors.ReconciliationWarning")
def test_apply_delta_writes_only_changes_and_is_atomic_and_idempotent(
    spark, read, database, quarantine, monkeypatch
):
    old_rows = [
        _make_row("a"),
        _make_row("a "),
        _make_row("b", ""),
        _make_row("c"),
        _make_row("d", note="long"),
        _make_row("e"),
        _make_row("e "),
    ]
    new_rows = [
        _make_row("a"),
        _make_row("A"),
        _make_row("b"),
        _make_row("c", note="long"),
        _make_row("d"),
        _make_row("e", "x"),
        _make_row("e "),
    ]
    old_df, new_df = (
        create_small_df(spark, rows, SCHEMA) for rows in (old_rows, new_rows)
    )
    monkeypatch.setattr(sqlite, "ROWS_PER_READ", 1)
    database.publish(old_df, quarantine, "one")
    with pytest.raises(StateError, match="holds the build one"):
        database.apply_delta(old_df, "another", new_df, "two", quarantine)
    with monkeypatch.context() as patched, pytest.raises(
        (Py4JJavaError, sqlite3.Error)
    ):
        patched.setattr(database.connector, "stored_columns", lambda schema: ["absent"])
        database.apply_delta(old_df, "one", new_df, "two", quarantine)
    assert_same_rows(read(), [row for row in old_rows if row[0] != "d"])

    for expected in [(2, 2, 2), (0, 0, 0)]:
        result = database.apply_delta(old_df, "one", new_df, "two", quarantine)
        assert (result.inserted, result.updated, result.deleted) == expected
        assert_same_rows(read(), [row for row in new_rows if row[0] != "c"])


def test_database_lookups_match_keys_exactly(spark, publish, database, monkeypatch):
    # Synthetic keys, including some that resemble SQL injection or LIKE wildcards.
    rows = [
        _make_row(key, "o", "\x1f\\") for key in ("", "a", "b ", "'", "%", "😀", "😀 ")
    ]
    lookup_keys = [
        "",
        " ",
        "a",
        "a ",
        "A",
        "b",
        "b ",
        "'",
        "_",
        "😀",
        "' OR ''='",
        "x" * 40_000,
    ]
    publish(*rows)
    monkeypatch.setattr(jdbc, "VALUES_PER_QUERY", 3)
    monkeypatch.setattr(jdbc, "QUERIES_PER_JOB", 2)
    documents = dict(lookup_json(create_small_df(spark, rows, SCHEMA), "id").collect())
    requests = create_small_df(
        spark,
        [*enumerate(lookup_keys), *enumerate(lookup_keys), (99, None)],
        "request_id int, id string",
    )
    expected = [
        (request_id, key, key in documents, documents.get(key))
        for request_id, key in enumerate(lookup_keys)
    ]
    assert_same_rows(database.answer(requests), expected)
    assert [list(database.find_json("id", key)) for key in ("😀", "b")] == [
        [documents["😀"]],
        [],
    ]
    assert sorted(database.find_json("owner", "o")) == sorted(documents.values())
    if isinstance(database.connector, sqlite.SqliteConnector):
        assert list(
            database.connector.find_json(database.tables["live"], "id", "a")
        ) == [documents["a"]]


def test_insert_limits_writer_tasks_and_round_trips_all_rows(spark, database):
    df = spark.range(25_000, numPartitions=8).selectExpr(
        "conv(id, 10, 36) id", "'x' owner", "DATE '2026-07-01' day"
    )
    connector = database.connector
    job_group = database.serving.database_url
    connector.execute(
        [f'CREATE TABLE "many" ({", ".join(connector.column_definitions(df.schema))})']
    )
    spark.sparkContext.setJobGroup(job_group, "")
    try:
        connector.insert(df, "many")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    [job] = tracker.getJobIdsForGroup(job_group)
    assert [
        tracker.getStageInfo(stage).numTasks
        for stage in tracker.getJobInfo(job).stageIds
    ] == [2]
    assert_same_rows(connector.read(spark, "many", df.schema), df)


def test_large_insert_encodes_at_full_parallelism_and_limits_writer_tasks(
    spark, tmp_path, as_if_large, monkeypatch
):
    exprs = [
        "if(id % 3 = 0, NULL, id + (1L << 62)) big",
        "nullif(string(id % 7), '0') text",
        "id / 3 share",
        "id",
    ]
    df = spark.range(4000, numPartitions=8).selectExpr(*exprs)
    job_group = str(tmp_path)
    connector = sqlite.SqliteConnector(f"sqlite:{tmp_path}/serving.db", max_writers=2)
    connector.execute(
        [
            f'CREATE TABLE "records" ({", ".join(connector.column_definitions(df.schema))})'
        ]
    )
    monkeypatch.setattr(sqlite, "PIECE_BYTES", 5000)
    spark.sparkContext.setJobGroup(job_group, "")
    try:
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
            connector.insert(df, "records")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    last_stages = [
        max(tracker.getJobInfo(job).stageIds)
        for job in sorted(tracker.getJobIdsForGroup(job_group))
    ]
    assert [tracker.getStageInfo(stage).numTasks for stage in last_stages] == [8, 2]
    assert_same_rows(connector.read(spark, "records", df.schema), df)


def test_read_supports_column_projection(spark, publish, database):
    publish(_make_row("a", "o", "n"))
    assert_same_rows(
        database.read(create_small_df(spark, [], "note string, id string").schema),
        [("n", "a")],
    )


def test_postgres_columns_use_declared_lengths_and_standard_types(spark):
    serving = Serving(
        max_lengths={"id": 3}, database_url="jdbc:postgresql://made-up.example/shop"
    )
    connector = ServingDatabase(spark, "things", "id", serving).connector
    definitions = connector.column_definitions(
        create_small_df(spark, [], f"{SCHEMA}, share double").schema
    )
    types = [definition.partition(" ")[2] for definition in definitions]
    assert types[:8] == [
        "VARCHAR(3)",
        "TEXT",
        "TEXT",
        "DECIMAL(18,2)",
        "INT",
        "DATE",
        "TIMESTAMP",
        "DOUBLE PRECISION",
    ]
