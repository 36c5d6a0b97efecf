"""Tests for CSV parsing and ingestion. The malformed lines are synthetic."""

from datetime import date, datetime

import pytest

from keyfold.errors import ConfigError, MissingSourceError
from keyfold.session import create_small_df
from keyfold.sources.csv_lines import (
    Source,
    infer_column_types,
    loaded_rows,
    parse_lines,
    rejected_lines,
)
from keyfold.sources.raw import RawTables
from keyfold.storage.versioned import VersionedTable
from tests.support import assert_same_rows

SAMPLE_SOURCE = Source(
    "sample", "text string, whole bigint, real double, day date, time timestamp_ntz"
)
NOTES_SOURCE = Source("notes", "id bigint, note string")

VALID_LINES = {
    "a,-007,1.50,2024-02-29,2026-01-01 23:59:59": (
        "a",
        -7,
        1.5,
        date(2024, 2, 29),
        datetime(2026, 1, 1, 23, 59, 59),
    ),
    ",,,,": (None,) * 5,
    '"","","","",""': (None,) * 5,
    'NULL,"1","2",,': ("NULL", 1, 2.0, None, None),
    '"a,""b"",c",,,,': ('a,"b",c', None, None, None, None),
    '"""",,,,': ('"', None, None, None, None),
    " \\😀\t ,,,,": (" \\😀\t ", None, None, None, None),
    '"' + 'x""' * 100_000 + '",,,,': ('x"' * 100_000, None, None, None, None),
}
REJECTED_LINES = {
    '"open,,,,': ("malformed", None),
    'in"side,,,,': ("malformed", None),
    '"a" ,,,,': ("malformed", None),
    '"a"",,,,': ("malformed", None),
    '"two\nlines",,,,': ("malformed", None),
    "a,,,,\r": ("malformed", None),
    " ": ("field_count", None),
    "a;1;1;;": ("field_count", None),
    "a,many,,,,": ("field_count", None),
    "a,1.5,NaN,,": ("bad_value", "whole"),
    "a,1234567890123456789,,,": ("bad_value", "whole"),
    "a, 1,,,": ("bad_value", "whole"),
    "a,1\u2028,,,": ("bad_value", "whole"),
    "a,,1e5,,": ("bad_value", "real"),
    "a,,,2026-02-30,": ("bad_value", "day"),
    "a,,,,2026-01-01": ("bad_value", "time"),
    "a,,,,2026-01-01 23:59:60": ("bad_value", "time"),
    '"text",whole,real,day,time': ("bad_value", "whole"),
}
SKIPPED_LINES = ["", "text,whole,real,day,time"]


def test_every_line_is_loaded_rejected_or_skipped(spark):
    parsed_df = parse_lines(
        create_small_df(
            spark,
            zip([*VALID_LINES, *REJECTED_LINES, *SKIPPED_LINES]),
            "line_text string",
        ),
        SAMPLE_SOURCE,
    )
    assert_same_rows(loaded_rows(parsed_df, SAMPLE_SOURCE), VALID_LINES.values())
    assert_same_rows(
        rejected_lines(parsed_df, SAMPLE_SOURCE),
        [(line, *error) for line, error in REJECTED_LINES.items()],
    )


def test_single_outlier_widens_inferred_column_type(spark):
    lines = [",1,1,2026-01-01,2026-01-01"] * 50 + [
        ",1.5,2,2026-01-01 10:00:00,",
        "cut,short",
    ]
    rows = [("sample", "one.csv", line) for line in lines]
    lines_df = create_small_df(
        spark, rows, "source_name string, file_name string, line_text string"
    )
    inferred_df = infer_column_types(lines_df, [SAMPLE_SOURCE])
    assert_same_rows(
        inferred_df.drop("source_name", "file_name"),
        [
            ("text", "string", 0, False),
            ("whole", "double", 51, True),
            ("real", "bigint", 51, True),
            ("day", "timestamp", 51, True),
            ("time", "date", 50, True),
        ],
    )


@pytest.fixture
def raw(spark, tmp_path):
    return RawTables(spark, f"{tmp_path}/raw")


def test_loads_directories_and_single_files_idempotently(raw, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "a.csv").write_bytes(b"id,note\r\n1,x\r\n\r\none,y\r\n")
    (tmp_path / "notes" / "b.csv").write_text("id,note\n1,x\n2,")
    (tmp_path / "sample.csv").write_text("text,whole,real,day,time\n")
    for _ in range(2):
        raw.load_folders([NOTES_SOURCE, SAMPLE_SOURCE], str(tmp_path))
    assert_same_rows(raw.table(NOTES_SOURCE).read(), [(1, "x"), (1, "x"), (2, None)])
    assert_same_rows(
        raw.quarantine(NOTES_SOURCE).read(),
        [("notes", "a.csv", "one,y", "bad_value", "id")],
    )
    assert_same_rows(
        raw.report([NOTES_SOURCE, SAMPLE_SOURCE]),
        [("raw_notes", 3, 1, 3, 1), ("raw_sample", 0, 0, 1, 0)],
    )


@pytest.mark.parametrize(
    "make_empty",
    [lambda path: None, lambda path: path.mkdir(), lambda path: path.touch()],
)
def test_missing_source_raises_before_any_table_is_replaced(raw, tmp_path, make_empty):
    (tmp_path / "notes.csv").write_text("1,x\n")
    make_empty(tmp_path / "sample")
    with pytest.raises(MissingSourceError, match="sample"):
        raw.load_folders([NOTES_SOURCE, SAMPLE_SOURCE], str(tmp_path))
    assert raw.table(NOTES_SOURCE).current() is None


def test_load_lines_raises_for_source_without_lines(spark, raw):
    with pytest.raises(MissingSourceError, match="sample"):
        raw.load_lines(
            [NOTES_SOURCE, SAMPLE_SOURCE],
            create_small_df(
                spark, [("notes", "1,x")], "source_name string, line_text string"
            ),
        )


def test_infers_types_for_source_without_schema(raw, tmp_path):
    text = (
        'text,whole,real,day,time\n"a,""b",1,1.5,2026-01-02,2026-01-02 03:04:05\n,,,,\n'
    )
    (tmp_path / "loose.csv").write_text(text)
    raw.load_folders([Source("loose")], str(tmp_path))
    loaded_df = raw.table(Source("loose")).read()
    assert dict(loaded_df.dtypes) == SAMPLE_SOURCE.column_types
    assert_same_rows(
        loaded_df,
        [
            ('a,"b', 1, 1.5, date(2026, 1, 2), datetime(2026, 1, 2, 3, 4, 5)),
            (None,) * 5,
        ],
    )
    assert_same_rows(raw.report([Source("loose")]), [("raw_loose", 2, 0, 1, 5)])


def test_source_without_schema_supports_custom_delimiter_and_multiline_fields(
    raw, tmp_path
):
    (tmp_path / "loose.csv").write_text('id;note\n1;"two\nlines"\n')
    source = Source("loose", separator=";", multi_line=True)
    raw.load_folders([source], str(tmp_path))
    assert_same_rows(raw.table(source).read(), [(1, "two\nlines")])


def test_numbers_with_leading_zeros_are_inferred_as_strings(raw, tmp_path):
    (tmp_path / "loose.csv").write_text(
        "key,parcel,count,share\n007,00340434161094042557,0,0.5\n7,1,10,-0.25\n"
    )
    raw.load_folders([Source("loose")], str(tmp_path))
    expected = [("007", "00340434161094042557", 0, 0.5), ("7", "1", 10, -0.25)]
    assert_same_rows(raw.table(Source("loose")).read(), expected)


@pytest.mark.parametrize(
    ("text", "columns", "rows"),
    [
        ("id;name\n1;a,b,c\n2;d,e,f\n", ["id", "name"], [(1, "a,b,c"), (2, "d,e,f")]),
        ("1;a,b,c\n", ["column0", "column1"], [(1, "a,b,c")]),
        (
            '1|"a|b"|\n2| c\\ |x;y\n',
            ["column0", "column1", "column2"],
            [(1, "a|b", None), (2, " c\\ ", "x;y")],
        ),
        (
            "last, first\tborn\tcity\nDoe, J\t1990\tX\n",
            ["last, first", "born", "city"],
            [("Doe, J", 1990, "X")],
        ),
        ("id\tname\n", ["id", "name"], []),
        ("name\nx\n", ["name"], [("x",)]),
    ],
)
def test_delimiter_and_header_are_detected(raw, tmp_path, text, columns, rows):
    (tmp_path / "loose.csv").write_text(text)
    raw.load_folders([Source("loose")], str(tmp_path))
    assert raw.table(Source("loose")).read().columns == columns
    assert_same_rows(raw.table(Source("loose")).read(), rows)


def test_interrupted_replay_does_not_drop_or_duplicate_lines(spark, raw, monkeypatch):
    lines = [(1, "notes", "1,a"), (2, "notes", "two,b"), (3, "notes", "3")]
    raw.load_lines(
        [NOTES_SOURCE],
        create_small_df(
            spark, lines, "line_id bigint, source_name string, line_text string"
        ),
    )
    repair_rows = [
        (9, 2, "2,early", 1),
        (8, 2, "2,late", 2),
        (7, 2, "bad", 0),
        (6, 1, "1,needless", 0),
        (5, 3, None, 0),
    ]
    repairs_df = create_small_df(
        spark,
        repair_rows,
        "repair_id bigint, line_id bigint, line_text string, repaired_at int",
    )
    expected = [
        (1, "loaded", None, 1, "a"),
        (2, "replayed", 9, 2, "early"),
        (3, "quarantined", None, None, None),
    ]
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(VersionedTable, "replace", lambda *args, **kwargs: 1 / 0)
        raw.replay([NOTES_SOURCE], repairs_df)
    assert_same_rows(raw.trace(NOTES_SOURCE), expected)
    raw.replay([NOTES_SOURCE], repairs_df)
    assert_same_rows(raw.trace(NOTES_SOURCE), expected)
    assert (
        raw.table(NOTES_SOURCE).read().count(),
        raw.quarantine(NOTES_SOURCE).read().count(),
    ) == (2, 1)


def test_rejects_unsupported_csv_type(spark):
    with pytest.raises(ConfigError, match="binary"):
        parse_lines(spark.sql("SELECT '' AS line_text"), Source("odd", "blob binary"))
