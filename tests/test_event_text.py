"""Compare the strict parsers with pure Python references. All malformed inputs are synthetic."""

import json
import random
import re
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from tallyhouse.functions.event_text import csv_cells, json_cells, parse_time
from tallyhouse.queries.streams import stream_ingest_messages
from tallyhouse.schema import EVENT_COLUMNS, build_schema
from tests.support import collect_dicts, create_df, run_sql


def parse_texts(spark, parser, texts):
    df = create_df(
        spark, [{"text": text} for text in set(texts)], build_schema(text=StringType())
    )
    results = collect_dicts(df.withColumn("result", parser(col("text"))))
    return {row["text"]: row["result"] for row in results}


def blanks_as_null(fields):
    return fields and [value or None for value in fields.values()]


def generate_mutations(text, alphabet, count):
    rng = random.Random(3)
    for _ in range(count):
        chars = list(text)
        for _ in range(rng.randint(0, 3)):
            start = rng.randrange(len(chars) + 1)
            chars[start : start + rng.randint(0, 2)] = rng.choices(
                alphabet, k=rng.randint(0, 2)
            )
        yield "".join(chars)


def split_record(line):
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"':
            if state == "plain":
                return None
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += char
            state = "quoted" if state == "quoted" else "plain"
    return (
        [value or None for value in fields]
        if len(fields) == 9 and state != "quoted"
        else None
    )


def parse_json_event(payload):
    """Extract the event fields as text, or return None if the payload is not a valid JSON object.

    Numbers, booleans and nested values keep their original JSON text.
    """
    try:
        if not isinstance(json.loads(payload, parse_constant=int), dict):
            return None
    except (TypeError, ValueError):
        return None
    decoder = json.JSONDecoder()
    fields = {}
    remaining = payload.lstrip()[1:].lstrip()
    while remaining.startswith('"'):
        name, end = decoder.raw_decode(remaining)
        remaining = remaining[end:].lstrip()[1:].lstrip()
        value, end = decoder.raw_decode(remaining)
        fields[name] = (
            value if value is None or isinstance(value, str) else remaining[:end]
        )
        remaining = remaining[end:].lstrip()[1:].lstrip()
    return [fields.get(name) or None for name in EVENT_COLUMNS]


def read_time(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII):
        raise ValueError(text)
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


def read_amount(text):
    if not re.fullmatch(r"-?\d{1,16}(\.\d\d?)?", text, re.ASCII):
        raise ValueError(text)
    return Decimal(text)


def test_csv_cells_matches_reference_parser(spark):
    lines = generate_mutations(
        'a,"b,""c""",, d ,"",f\\,g,h,"i"', '",\\ #x\t\r\0\ufeff😀', 4000
    )
    for line, fields in parse_texts(spark, csv_cells, lines).items():
        assert blanks_as_null(fields) == split_record(line), line


def test_csv_cells_handles_very_long_fields(spark):
    line = "a," * 8 + '"' + 'x"",' * 200_000 + '"'
    assert (
        parse_texts(spark, csv_cells, [line])[line]["source_system"] == 'x",' * 200_000
    )


def test_json_cells_rejects_envelope_injection(spark):
    # These payloads are synthetic and intentionally malformed.
    payloads = [
        '{}],"objects":[{},{}',
        '{},{}],"x":[{}',
        '{}],"damage":null,"x":[{}',
        "{}]}",
        "",
    ]
    assert parse_texts(spark, json_cells, payloads) == dict.fromkeys(payloads)


def test_json_cells_matches_reference_parser(spark):
    payload = (
        '{"event_id":"a\\":1,", "amount" : -1.50,"x":[{"amount":2}],'
        '"currency":{"k": 1.0},"direction":1e2}'
    )
    payloads = generate_mutations(payload, "\"',:{}[]\\ \n\t0.e-x", 6000)
    for text, fields in parse_texts(spark, json_cells, payloads).items():
        assert blanks_as_null(fields) == parse_json_event(text), text


@pytest.mark.parametrize("depth", [1, 17, 100, 450])
def test_json_cells_preserves_nested_values_verbatim_at_any_depth(spark, depth):
    value = '[ {"k]": ' * depth + "1.50" + " }]" * depth
    payload = f'{{"x": {value}, "\\u0073eller_id" : {value}, "currency": "[ 1.0]"}}'
    fields = parse_texts(spark, json_cells, [payload])[payload]
    assert (fields["seller_id"], fields["currency"]) == (value, "[ 1.0]")


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    texts = [
        *generate_mutations("2024-02-29 23:59:59", "0123456789 -:T٣\n", 2000),
        "2026-03-08 02:30:00",
    ]
    for text, timestamp in parse_texts(spark, parse_time, texts).items():
        try:
            expected = read_time(text)
        except ValueError:
            expected = None
        assert timestamp == expected, text


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_ingested_messages_match_reference_parser(spark, request, tables):
    parsers = {
        "event_ts": read_time,
        "amount": read_amount,
        "signed_amount": read_amount,
    }

    def build_expected_row(payload):
        fields = parse_json_event(payload)
        if fields is None:
            return ["bad_json"] + [None] * 9
        try:
            typed_values = [
                value and parsers.get(name, str)(value)
                for name, value in zip(EVENT_COLUMNS, fields)
            ]
        except ValueError:
            return ["bad_value"] + [None] * 9
        return ["loaded", *typed_values]

    data_dir = request.getfixturevalue(tables)
    messages = run_sql(
        data_dir, "SELECT DISTINCT * FROM event_messages ORDER BY 1"
    ).to_pylist()
    result = collect_dicts(
        stream_ingest_messages(spark, data_dir).orderBy("message_id")
    )
    assert [list(row.values()) for row in result] == [
        [message["message_id"], *build_expected_row(message["payload"])]
        for message in messages
    ]
