"""Generate small synthetic shop tables in which nearly every row is an edge case.

Values are sampled from short lists, so ties, duplicates, nulls and boundary values are common.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TICK = timedelta(microseconds=1)
TEXT = pa.string()
DAY = pa.date32()
TIME = pa.timestamp("us")
WHOLE = pa.int64()
REAL = pa.float64()

# U+FFFD sorts before the emoji by code point, but after it in UTF-16.
ORDERS = (
    [f"O-{n}" for n in range(45)]
    + ["O-1"] * 25
    + [None, "", " O-2", "O-2 ", "o-3", "\ufffd", "😀", "O'%\"", "é"]
)
CUSTOMERS = [f"C-{n}" for n in range(14)] + ["C-1"] * 9 + [None, "", "c-2", " C-3"]
PRODUCTS = [f"P-{n}" for n in range(12)] + ["P-1"] * 7 + [None, "", "p-1"]
ORPHAN_KEYS = ["O-404", "o-7 ", " o-8", "É", "\tO-9"]
NAMES = [
    None,
    "",
    "NULL",
    " Ann ",
    'say "hi", \\ ok',
    "two\r\nlines\n",
    "\x01\x1f\x7f\t/",
    "\ufffd",
]
NAMES += ["😀" * 500, "x" * 501]
EMAILS = [
    None,
    "",
    "junk",
    "a@x.test",
    " A@X.test ",
    "b@x.test",
    "É@x.test",
    "é@x.test",
    *[None] * 30,
]
AMOUNTS = [
    None,
    0.0,
    1.005,
    2.675,
    -0.125,
    0.1 + 0.2,
    -0.001,
    1e16,
    9999999999999998.0,
    math.nan,
    math.inf,
    -math.inf,
]
QUANTITIES = [None, None, 0, 1, 1, 2, 3, -2, 2**31 - 1, 2**31, -(2**31), 2**62]
DAYS = [
    None,
    date(1970, 1, 1),
    date(2025, 10, 2),
    date(2025, 10, 3),
    date(2026, 1, 15),
    date(2026, 7, 21),
]
DAYS += [
    date(2026, 4, 1) + timedelta(n) for n in (-2, -1, 0, 1, 2, 30, 45, 61, 84, 90, 91)
]
RUN_STARTS = [
    datetime(2026, 6, 29, 2),
    datetime(2026, 6, 30, 2),
    datetime(2026, 7, 1, 2),
]
MIDNIGHTS = [datetime(2026, 4, 2), datetime(2026, 4, 3), datetime(2026, 6, 1)]
TIMES = [
    boundary + offset
    for boundary in RUN_STARTS + MIDNIGHTS
    for offset in (-TICK, timedelta(0), 120_000 * TICK)
]
LANDING_TIMES = [
    *TIMES,
    datetime(2025, 9, 1, 12),
    datetime(2026, 1, 1, 2),
    datetime(2026, 3, 8, 2, 30),
]
REPAIR_TIMES = [datetime(2026, 7, 2), datetime(2026, 7, 3) - TICK, datetime(2026, 7, 3)]

CSV_FIELD_VALUES = {
    "text": [
        "",
        '""',
        "NULL",
        " a ",
        '"a,b"',
        '"say ""hi"""',
        "back\\slash",
        "😀",
        "closed",
        "open",
        "a\u2028b",
    ],
    "day": ["2026-06-01", "2026-04-02", '"2026-05-05"', "2024-02-29", ""] * 3
    + ["2026-02-30", "2026-6-1", " 2026-06-01"],
    "time": ["2026-06-01 10:00:00", "2026-03-08 02:30:00", ""] * 4
    + ["2026-06-01", "2026-06-01 24:00:00", "soon"],
    "whole": ["1", "-0", "007", '"12"', "", "9" * 18] * 3
    + ["1.5", "+1", "9" * 19, "١", "1e3"],
    "real": ["1", "-2.50", "1.005", "", "9" * 18 + ".5"] * 3
    + ["NaN", "1.", ".5", "1e5"],
    "order": [f"O-{n}" for n in range(40)] + ["", '"O-1"', "O-1 "],
    "customer": [f"C-{n}" for n in range(8)] + [""],
}
CSV_SOURCES = {
    "orders": "order_id:order customer_id:customer order_date:day order_status:text total_amount:real",
    "customers": "customer_id:customer customer_name:text customer_email:text loyalty_tier:text signup_date:day "
    "updated_at:time",
    "order_items": "order_id:order product_id:text quantity:whole",
    "shipment_events": "order_id:order carrier:text tracking_number:whole ship_date:day delivery_status:text "
    "event_timestamp:time",
    "support_tickets": "ticket_id:text order_id:order customer_id:customer ticket_status:text created_at:time",
    "unheard_of": "anything:text",
}
CORRUPTION_TEMPLATES = ["{}"] * 25 + [
    "",
    "{},spare",
    '"{}',
    '{}"',
    'x"y,{}',
    "{0}\n{0}",
    "{}\r",
    " ",
    "a;b;c",
]


def write_edge_case_tables(
    folder: Path, seed: int = 0, empty: tuple[str, ...] = ()
) -> str:
    """Write all tables to ``folder`` and return its path. Tables listed in ``empty`` are written with no rows."""
    rng = random.Random(seed)

    def generate_table(num_rows: int, **columns) -> pa.Table:
        """Build a table from ``(type, values)`` specs. Ranges serve as unique IDs; other values are sampled."""
        arrays = {
            name: pa.array(
                (
                    list(values)
                    if isinstance(values, range)
                    else rng.choices(values, k=num_rows)
                ),
                dtype,
            )
            for name, (dtype, values) in columns.items()
        }
        return pa.table(arrays)

    def add_duplicates(table: pa.Table) -> pa.Table:
        return table.take(
            [
                *range(table.num_rows),
                *rng.choices(range(table.num_rows), k=table.num_rows // 5),
            ]
        )

    order_fk = (TEXT, ORDERS + ORPHAN_KEYS)
    customer_fk = (TEXT, [*CUSTOMERS, "C-404", "c-5"])
    landing_time = (TIME, LANDING_TIMES)
    event_time = (TIME, [None, None, *LANDING_TIMES])
    order_values = {
        "customer_id": customer_fk,
        "order_date": (DAY, DAYS),
        "order_status": (TEXT, [None, "", "paid", "Paid", "s" * 50, "s" * 50 + " "]),
        "total_amount": (REAL, AMOUNTS),
    }
    base_tables = {
        "raw_orders": generate_table(
            170, order_id=(TEXT, ORDERS), **order_values, landed_at=landing_time
        ),
        "raw_customers": generate_table(
            90,
            customer_id=(TEXT, CUSTOMERS),
            customer_name=(TEXT, NAMES + [None] * 6),
            customer_email=(TEXT, EMAILS),
            loyalty_tier=(TEXT, [None, "gold", "gold", "silver"]),
            signup_date=(DAY, [None, date(2025, 1, 1), date(2025, 1, 1)]),
            updated_at=event_time,
            landed_at=landing_time,
        ),
        "raw_order_items": generate_table(
            160,
            order_id=order_fk,
            product_id=(TEXT, PRODUCTS),
            quantity=(WHOLE, QUANTITIES),
            landed_at=landing_time,
        ),
        "raw_shipment_events": generate_table(
            160,
            order_id=order_fk,
            carrier=(TEXT, [None, "", "Swift", "swift", "\ufffd", "😀"]),
            tracking_number=(TEXT, [None, "T1", "T2", "T3", "t" * 101]),
            ship_date=(DAY, DAYS),
            delivery_status=(TEXT, [None, "picked_up", "delivered", "Delivered"]),
            event_timestamp=event_time,
            landed_at=landing_time,
        ),
        "raw_support_tickets": generate_table(
            90,
            ticket_id=(TEXT, [None, "", *(f"T-{n}" for n in range(30))]),
            order_id=order_fk,
            customer_id=customer_fk,
            ticket_status=(
                TEXT,
                [None, "", "open", "pending", "closed", "closed", "Closed", "closed "],
            ),
            created_at=event_time,
            landed_at=landing_time,
        ),
        "lookup_requests": generate_table(
            250,
            request_id=(WHOLE, range(250)),
            requested_at=(TIME, [*LANDING_TIMES, datetime(2026, 6, 30, 18)]),
            caller=(TEXT, [None, "unknown", "bot", "Bot"]),
            order_id=order_fk,
            customer_id=customer_fk,
        ),
        "order_changes": generate_table(
            90,
            change_id=(WHOLE, range(-30, 60)),
            change_type=(TEXT, ["insert", "update", "delete", "heartbeat", "DELETE"]),
            order_id=order_fk,
            **order_values,
            changed_at=landing_time,
            landed_at=(
                TIME,
                [
                    datetime(2026, 7, 3) - TICK,
                    datetime(2026, 7, 3),
                    datetime(2026, 7, 5),
                ],
            ),
        ),
    }
    tables = {name: add_duplicates(table) for name, table in base_tables.items()} | {
        "source_csv_lines": _generate_csv_lines(rng)
    }

    wholesale_time = (
        TIME,
        [
            None,
            datetime(2001, 5, 3) - TICK,
            datetime(2001, 5, 3),
            datetime(2001, 8, 2, 9),
        ],
    )
    tables["orders"] = generate_table(
        50,
        o_orderkey=(WHOLE, range(50)),
        o_custkey=(WHOLE, [None, 0, 1, 1, 1, 9]),
        o_orderstatus=(TEXT, [None, "F"]),
        o_totalprice=(REAL, AMOUNTS),
        o_orderdate=wholesale_time,
    )
    tables["customer"] = generate_table(
        3, c_custkey=(WHOLE, range(3)), c_name=(TEXT, NAMES)
    )
    tables["lineitem"] = generate_table(
        120,
        l_orderkey=(WHOLE, list(range(60))),
        l_partkey=(WHOLE, [None, 1, 2]),
        l_quantity=(REAL, [None, 1.0, 2.5]),
        l_returnflag=(TEXT, [None, "A", "R"]),
        l_shipdate=wholesale_time,
    )
    lines = tables["source_csv_lines"]["line_text"].to_pylist()
    repaired_ids = rng.choices(range(len(lines)), k=900)
    repairs = generate_table(
        900, repair_id=(WHOLE, range(900)), repaired_at=(TIME, REPAIR_TIMES)
    )
    repairs = repairs.append_column(
        "line_id",
        [[rng.choice([line_id] * 20 + [None, -1]) for line_id in repaired_ids]],
    )
    texts = [
        rng.choice([None, *lines[max(line_id - 5, 0) : line_id + 5]])
        for line_id in repaired_ids
    ]
    tables["csv_line_repairs"] = add_duplicates(
        repairs.append_column("line_text", [texts])
    )
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if name in empty else table, folder / f"{name}.parquet"
        )
    return str(folder)


def _generate_csv_lines(rng: random.Random) -> pa.Table:
    lines = []
    for source, schema_spec in CSV_SOURCES.items():
        names, dtypes = zip(*(column.split(":") for column in schema_spec.split()))
        texts = [",".join(names)] * 2
        for _ in range(120):
            texts.append(
                rng.choice(CORRUPTION_TEMPLATES).format(
                    ",".join(rng.choice(CSV_FIELD_VALUES[dtype]) for dtype in dtypes)
                )
            )
        lines += [(source, f"{source}_{rng.randrange(25)}.csv", text) for text in texts]
    names = ("line_id", "source_name", "file_name", "line_text")
    return pa.Table.from_pylist(
        [dict(zip(names, (line_id, *line))) for line_id, line in enumerate(lines)]
    )
