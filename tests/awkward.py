"""Small synthetic versions of all input tables, designed to exercise edge cases.

Values are drawn from short lists, so ties and collisions are common. The data is skewed towards one
seller, one event id and one exact duplicate, and timestamps cluster at day and window boundaries.
"""

import csv
import json
import random
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse import schema
from tests.support import format_event_fields, at, csv_line

MONEY = pa.decimal128(18, 2)
INSTANT = pa.timestamp("us", "UTC")
TEXT = pa.string()
NUMBER = pa.int64()
DAY = pa.date32()
MEASURES = ("inflow", "outflow", "net_change", "running_balance")

SCHEMAS = {
    "raw_events": to_arrow_schema(schema.RAW_SCHEMA),
    "legacy_events": to_arrow_schema(schema.EVENT_SCHEMA),
    "event_messages": to_arrow_schema(schema.MESSAGE_SCHEMA),
    "event_changes": to_arrow_schema(schema.CHANGE_SCHEMA),
    "export_lines": pa.schema(
        dict(
            line_id=NUMBER,
            export_name=TEXT,
            file_name=TEXT,
            line_no=NUMBER,
            line_text=TEXT,
        )
    ),
    "upload_rows": pa.schema(
        dict(row_id=NUMBER, file_name=TEXT, **dict.fromkeys(schema.EVENT_COLUMNS, TEXT))
    ),
    "legacy_balances": pa.schema(
        dict(dt=DAY, seller_id=TEXT, **dict.fromkeys(MEASURES, MONEY))
    ),
    "opening_balances": pa.schema(
        dict(seller_id=TEXT, window_start=DAY, opening_balance=MONEY)
    ),
    "risk_labels": pa.schema(
        dict(label_id=NUMBER, seller_id=TEXT, as_of=DAY, in_arrears=pa.int32())
    ),
    "run_requests": pa.schema(
        dict(request_id=NUMBER, requested_at=INSTANT, ds=DAY, export_name=TEXT)
    ),
    "test_rules": pa.schema(
        dict(rule_id=NUMBER, model_name=TEXT, column_name=TEXT, test_kind=TEXT)
        | dict(accepted=pa.list_(TEXT))
    ),
}

SELLERS = ["big"] * 8 + ["a", "a", "A", "a ", " ", "ｂ", "😀", "", None]
TYPES = ["order", "payout", "refund"] * 4 + ["fee", "ORDER", "", None]
SOURCES = ["shop"] * 6 + [
    'a,"b"',
    " pad ",
    "back\\slash",
    "NA",
    "#1",
    "n\0l",
    "窓口",
    "",
    None,
]
MULTILINE_SOURCES = ["two\nlines", "cr\rlf\r\n"]
AMOUNTS = ["10.00", "-10.00"] * 5 + [
    "2.50",
    "-7.25",
    "0.00",
    "0.01",
    "-300.00",
    "10000.00",
]
INVALID_AMOUNTS = ["-10000.01", "25000.00", "1000000.01", "9999999999999999.99", None]
AMOUNT_STRINGS = [
    *(
        " 12.5 ",
        "+.5",
        "5.",
        "1e4",
        "1E-400",
        "0e9999999999",
        "-10000.000",
        "9999." + "9" * 30,
    ),
    *(
        "10000." + "0" * 30 + "1",
        "1e400",
        "inf",
        "NaN",
        "10d",
        "1,5",
        "\t1",
        "١٢",
        ".",
        "",
        None,
    ),
]
DAYS = [
    *(
        "1969-12-31",
        "2025-10-31",
        "2025-11-01",
        "2025-11-30",
        "2025-12-01",
        "2026-01-01",
    ),
    *("2026-01-29", "2026-01-31", "2026-02-01", "2026-03-01", "2026-03-02"),
    *(f"2026-02-{day}" for day in range(14, 29)),
]
EVENT_OFFSET_SECONDS = [
    0,
    0,
    0.000001,
    59.5,
    60,
    119.5,
    900,
    1800,
    3600,
    3600.000001,
    7200,
    86399.999999,
]
LOAD_DELAY_SECONDS = [0, 0, 0, -0.5, 300, 86400, 86400.000001, 3 * 86400, 40 * 86400]


def tables(seed=7):
    rng = random.Random(seed)
    raw_events = _generate_raw_events(rng)
    return {
        "raw_events": raw_events,
        "legacy_events": _generate_legacy_events(rng, raw_events),
        "event_messages": _generate_messages(rng),
        "event_changes": _generate_changes(rng),
        "export_lines": _generate_export_lines(rng, raw_events),
        "upload_rows": _generate_upload_rows(rng),
        "legacy_balances": [
            {"dt": day, "seller_id": seller}
            | {
                name: _random_amount(rng, ["0", "0.01", "0.02", "-1", "1", None])
                for name in MEASURES
            }
            for seller, day in _sample_seller_days(rng, 80)
        ],
        "opening_balances": [
            {
                "seller_id": seller,
                "window_start": day,
                "opening_balance": _random_amount(rng, AMOUNTS),
            }
            for seller, day in _sample_seller_days(rng, 25)
        ],
        "risk_labels": [
            {
                "label_id": n,
                "seller_id": seller,
                "as_of": day,
                "in_arrears": rng.choice([0, 1, None]),
            }
            for n, (seller, day) in enumerate(_sample_seller_days(rng, 200) * 2)
        ],
        "run_requests": [
            {
                "request_id": request_id,
                "requested_at": at(rng.choice(DAYS[:4])),
                "ds": date.fromisoformat(rng.choice(DAYS[-8:])),
                "export_name": rng.choice(
                    ["nightly", "resend", "salvage", "bare", "a+b/ü%", "none"]
                ),
            }
            for request_id in rng.sample(range(99), 40)
        ],
        "test_rules": [
            {
                "rule_id": n,
                "model_name": rng.choice(["raw", "staging", "mart", "Raw"]),
                "column_name": rng.choice(
                    [*schema.RAW_SCHEMA.names, "dt", "inflow", "SELLER_ID"]
                ),
                "test_kind": rng.choice(
                    ["not_null", "unique", "accepted_values", "positive"]
                ),
                "accepted": rng.choice(
                    [None, [], ["order", "order", None, "big", "", "USD"]]
                ),
            }
            for n in range(150)
        ],
    }


def write_tables(output_dir, rows_by_table):
    """Write all tables to ``output_dir``. Tables missing from ``rows_by_table`` are empty."""
    for name, table_schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), table_schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _random_amount(rng, choices):
    text = rng.choice(choices)
    return text and Decimal(text)


def _sample_seller_days(rng, count):
    sellers = sorted({*SELLERS, "stranger"} - {None})
    return rng.sample(
        [(s, date.fromisoformat(day)) for s in sellers for day in DAYS], count
    )


def _generate_event(rng, sources=SOURCES):
    signed_amount = _random_amount(
        rng, AMOUNTS if rng.random() < 0.93 else INVALID_AMOUNTS
    )
    ts = at(rng.choice(DAYS)) + timedelta(seconds=rng.choice(EVENT_OFFSET_SECONDS))
    return {
        "event_id": rng.choice(
            [f"e{rng.randrange(900)}"] * 20 + ["hot"] * 5 + ["😀", "ｅ", "", None]
        ),
        "event_ts": ts if rng.random() < 0.97 else None,
        "seller_id": rng.choice(SELLERS),
        "event_type": rng.choice(TYPES),
        "currency": rng.choice(["USD"] * 5 + ["usd", "EUR", None]),
        "amount": (
            signed_amount and abs(signed_amount)
            if rng.random() < 0.9
            else _random_amount(rng, INVALID_AMOUNTS)
        ),
        "signed_amount": signed_amount,
        "direction": rng.choice(["in", "out"] * 5 + ["IN", None]),
        "source_system": rng.choice(sources),
    }


def _make_valid_event(row, event_id):
    defaults = {
        "event_ts": at("2025-11-30"),
        "amount": Decimal(1),
        "signed_amount": Decimal(-1),
    }
    event = {
        name: row[name] or defaults.get(name, "x") for name in schema.EVENT_COLUMNS
    }
    return event | {"event_id": event_id, "amount": Decimal("10.00")}


def _generate_raw_events(rng):
    rows = [_generate_event(rng, SOURCES + MULTILINE_SOURCES) for _ in range(1000)]
    for original in rng.sample(rows, 150):
        column = rng.choice(schema.EVENT_BODY_COLUMNS)
        rows.append(original | {column: _generate_event(rng)[column]})
    rows += [_make_valid_event(rows[0], "flood") | {"event_type": "refund"}] * 400
    delays = [timedelta(seconds=rng.choice(LOAD_DELAY_SECONDS)) for _ in rows]
    return [
        row | {"loaded_at": (row["event_ts"] or at(DAYS[2])) + delay}
        for row, delay in zip(rows, delays)
    ]


def _generate_legacy_events(rng, raw_events):
    events_by_id = {
        row["event_id"]: row
        for row in rng.sample(raw_events, 600)
        if row["event_id"] is not None
    }
    rows = [_make_valid_event(row, event_id) for event_id, row in events_by_id.items()]
    return [
        *rows,
        _make_valid_event(raw_events[1], "only-old")
        | {"event_ts": at("2025-11-02"), "seller_id": ""},
    ]


def _generate_export_lines(rng, raw_events):
    def generate_valid_events(day, prefix):
        return [
            _make_valid_event(_generate_event(rng), f"{prefix}{n}")
            | {"event_ts": at(day)}
            for n in range(12)
        ]

    excluded_dates = (date(2026, 2, 22), date(2026, 2, 27))
    restated_rows = [
        row
        for row in rng.sample(raw_events, 150)
        if row["source_system"] not in MULTILINE_SOURCES
    ]
    dirty_rows = restated_rows + [_generate_event(rng) for _ in range(250)]
    nightly_rows = [
        row
        for row in dirty_rows
        if not row["event_ts"] or row["event_ts"].date() not in excluded_dates
    ]
    valid_line = "x,2026-02-27 10:00:00,S,order,USD,1.00,1.00,in,shop"
    invalid_timestamps = ("02-30 10", "02-27 24", "2-27 10", "02-27T10")
    edge_case_lines = [
        *(
            "",
            " ",
            ",".join(schema.EVENT_COLUMNS),
            valid_line + ",",
            valid_line[:-5],
            ",,,,,,,,",
            valid_line,
        ),
        *(
            valid_line.replace("shop", cell)
            for cell in ('"open', 'a"b', '"a"b', '""', '""""', ' "a"')
        ),
        *(
            valid_line.replace("1.00", cell, 1)
            for cell in ("1.", "1.005", "+1", "1e2", "9" * 17, "-0")
        ),
        *(valid_line.replace("02-27 10", cell) for cell in invalid_timestamps),
    ]
    exports = {
        "nightly": nightly_rows + generate_valid_events("2026-02-27", "e"),
        "resend": generate_valid_events("2026-03-02", "r")
        + generate_valid_events("2026-02-24", "s"),
        "salvage": edge_case_lines + dirty_rows[:20],
        "a+b/ü%": generate_valid_events("2026-02-25", "e"),
        "bare": [],
    }
    lines = []
    for name, rows in exports.items():
        for part in range(2):
            quoting = [csv.QUOTE_MINIMAL, csv.QUOTE_ALL][part]
            data_lines = [
                row if isinstance(row, str) else csv_line(row, quoting)
                for row in rows[part::2]
            ]
            lines += [
                {
                    "export_name": name,
                    "file_name": f"{part}.csv",
                    "line_no": n,
                    "line_text": text,
                }
                for n, text in enumerate(
                    [",".join(schema.EVENT_COLUMNS), *data_lines], start=1
                )
            ]
    return [line | {"line_id": n} for n, line in enumerate(lines)]


def _generate_upload_rows(rng):
    def generate_valid_rows(file_name, count):
        events = [
            _make_valid_event(
                _generate_event(rng, SOURCES + MULTILINE_SOURCES), f"e{n}"
            )
            for n in range(count)
        ]
        return [
            format_event_fields(event) | {"file_name": file_name} for event in events
        ]

    rows = [
        format_event_fields(_generate_event(rng)) | {"file_name": "dirty.csv"}
        for _ in range(200)
    ]
    rows += (
        generate_valid_rows("in box/ü+1%.csv", 10)
        + generate_valid_rows("", 3)
        + generate_valid_rows("_hidden", 3)
    )
    rows += generate_valid_rows("at the limit.csv", 49) + [
        generate_valid_rows("at the limit.csv", 1)[0] | {"event_id": ""}
    ]
    rows += [
        generate_valid_rows(f"{n}.csv", 1)[0] | {"amount": text}
        for n, text in enumerate(AMOUNT_STRINGS)
    ]
    return [row | {"row_id": n} for n, row in enumerate(rows)]


def _generate_messages(rng):
    amount_literals = ("1.50", "1.500", "1e2", "-0", "9999999999999999.99", "true")
    payloads = [
        json.dumps(
            format_event_fields(_generate_event(rng, SOURCES + MULTILINE_SOURCES))
        )
        for _ in range(40)
    ] + [
        *(
            None,
            "",
            " ",
            "null",
            "[]",
            "[{}]",
            "12",
            '"{}"',
            "{}",
            " {}\n",
            "{} x",
            "{}{}",
        ),
        *("{},{}", "{}]", "{", "{'amount': '1'}", '{"amount": NaN}', '{"amount": 01}'),
        *("{1: 2}", '{"a": 1,}'),
        *(f'{{"amount": {literal}}}' for literal in amount_literals),
        '{"event_id": 1.10, "seller_id": false, "currency": "", "Amount": "x", "direction": null}',
        '{"note": "say \\":1,\\\\", "source_system": ":2,", '
        '"meta": {"amount": "x"}, "amount" : 3 }',
        '{"event_ts": "2026-02-30 10:00:00"}',
        '{"amount": [1]}',
        json.dumps({"source_system": "long\\ " * 20_000, "amount": 7}),
    ]
    rows = [
        {"message_id": n, "received_at": at(rng.choice(DAYS)), "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    return rows + rows[::3] + [rows[0]] * 40


def _generate_changes(rng):
    def generate_row_image():
        return rng.choice(
            [
                None,
                dict.fromkeys(schema.EVENT_BODY_COLUMNS),
                *[_generate_event(rng)] * 8,
            ]
        )

    rows, current_by_id = [], {}
    for change_id in range(300):
        event_id = rng.choice(
            ["hot", f"e{rng.randrange(40)}", f"new{rng.randrange(20)}"]
        )
        old_row = (
            current_by_id.get(event_id) if rng.random() < 0.7 else generate_row_image()
        )
        current_by_id[event_id] = generate_row_image()
        rows.append(
            {
                "change_id": change_id,
                "changed_at": at(rng.choice(DAYS)),
                "op": rng.choice("cuuudx"),
                "event_id": event_id,
                "old_row": old_row,
                "new_row": current_by_id[event_id],
            }
        )
    rows += rows[::4]
    rng.shuffle(rows)
    return rows
