"""Tests for CSV files with nonstandard headers and field counts. Malformed data is synthetic."""

import csv
import random

import pytest

from tallyhouse.functions.event_text import CSV_DIALECT, CSV_HEADER
from tallyhouse.operators.quality import Gate
from tallyhouse.plans import loads
from tallyhouse.schema import EVENT_COLUMNS
from tallyhouse.sources.archive import restore_exports
from tallyhouse.sources.exports import parse_exports
from tallyhouse.sources.uploads import read_uploads, read_uploads_stream
from tallyhouse.streaming.ingest import UploadIngestion
from tests.support import format_event_fields, csv_line, event, values, write_csv

SWAPPED_COLUMNS = [
    "event_id",
    "event_ts",
    "event_type",
    "seller_id",
    *EVENT_COLUMNS[4:],
]
EXTRA_FIELD_LINE = csv_line(event("long")).replace("10.00", "99,999.00", 1)
MISSING_FIELD_LINE = csv_line(event("short")).removesuffix(",shop")

parametrize_multiline = pytest.mark.parametrize("multiline", [False, True])


def write_csv_with_columns(path, columns, rows, encoding="utf-8"):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as csv_file:
        records = [
            [format_event_fields(row).get(name, "a,b") for name in columns]
            for row in rows
        ]
        csv.writer(csv_file).writerows([columns, *records])


def event_columns_without(column):
    return [name for name in EVENT_COLUMNS if name != column]


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "in"
    write_csv_with_columns(
        input_dir / "reversed", EVENT_COLUMNS[::-1], [event("reversed")], "utf-8-sig"
    )
    write_csv_with_columns(
        input_dir / "wider", ["note", *EVENT_COLUMNS, "note"], [event("wider")]
    )
    write_csv_with_columns(
        input_dir / "narrower", event_columns_without("currency"), [event("narrower")]
    )
    write_csv_with_columns(
        input_dir / "swapped", SWAPPED_COLUMNS, [event("swapped", seller=None)]
    )
    write_csv_with_columns(
        input_dir / "unsigned",
        event_columns_without("signed_amount"),
        [event("unsigned")],
    )
    write_csv_with_columns(
        input_dir / "twice", [*EVENT_COLUMNS, "amount"], [event("twice")]
    )
    write_csv(input_dir / "long", [event("beside long"), EXTRA_FIELD_LINE])
    write_csv(input_dir / "short", [MISSING_FIELD_LINE])
    return str(input_dir)


@parametrize_multiline
def test_quality_gate_maps_columns_by_name_and_blocks_invalid_files(
    spark, inbox, multiline
):
    uploads_df = read_uploads(spark, inbox, multiline)
    counts_df = Gate().counts(uploads_df, ["file_name"])
    assert values(counts_df.filter("NOT blocking"), "file_name") == [
        "narrower",
        "reversed",
        "wider",
    ]
    swapped_df = counts_df.filter("file_name = 'swapped'")
    assert values(swapped_df, "missing_required", "bad_domain") == [(1, 0)]
    assert {EXTRA_FIELD_LINE, MISSING_FIELD_LINE} < set(
        values(uploads_df, "unread_text")
    )


def test_quarantined_upload_preserves_raw_text_of_malformed_rows(
    spark, inbox, tmp_path
):
    job = UploadIngestion(spark, str(tmp_path / "job"))
    job.run_available(read_uploads_stream(spark, inbox))
    assert values(job.landing.read(), "event_id") == ["narrower", "reversed", "wider"]
    assert values(
        job.quarantine.read().filter("file_name = 'long'"), "event_id", "unread_text"
    ) == [
        (None, EXTRA_FIELD_LINE),
        ("beside long", None),
    ]


@parametrize_multiline
def test_load_by_header_loads_valid_files_and_rejects_invalid_ones(
    warehouse, inbox, multiline
):
    for _ in range(2):
        result = loads.load_by_header(warehouse, inbox, multiline=multiline)
    assert result.loaded_rows == 4
    assert values(
        warehouse.raw.read(), "event_id", "seller_id", "currency", "amount"
    ) == [
        ("narrower", "S1", None, 10),
        ("reversed", "S1", "USD", 10),
        ("swapped", None, "USD", 10),
        ("wider", "S1", "USD", 10),
    ]
    rejections = values(result.refused_files, "file_path", "reason")
    assert {path.rpartition("/")[2]: reason for path, reason in rejections} == {
        "long": "1 malformed records",
        "short": "1 malformed records",
        "twice": "the header repeats amount",
        "unsigned": "the header lacks signed_amount",
    }


@parametrize_multiline
def test_only_first_line_of_export_is_parsed_as_header(spark, tmp_path, multiline):
    line_a = csv_line(event("a"))
    line_b = csv_line(event("b"))
    exports = {
        "late header": [line_a, CSV_HEADER, line_b],
        "no header": [line_a, line_b, line_a],
        "shouting": [CSV_HEADER.upper(), line_a],
        "shouting and swapped": [",".join(SWAPPED_COLUMNS).upper(), line_a],
    }
    for name, lines in exports.items():
        (tmp_path / name).write_text("\n".join(lines))
    write_csv_with_columns(tmp_path / "swapped", SWAPPED_COLUMNS, [event("a")])
    parsed = parse_exports(spark, str(tmp_path), multiline=multiline)
    assert values(parsed.records, "export_name", "event_id", "seller_id") == [
        ("late header", "b", "S1"),
        ("no header", "a", "S1"),
        ("no header", "b", "S1"),
        ("shouting", "a", "S1"),
        ("swapped", "a", "S1"),
    ]
    malformed_files_df = parsed.file_faults.filter("malformed_records > 0")
    assert values(malformed_files_df, "export_name") == [
        "late header",
        "shouting and swapped",
    ]


def test_header_applies_to_every_file_split(spark, as_on_a_cluster, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    ids = [f"e{n:03}" for n in range(200)]
    write_csv_with_columns(tmp_path / "big", EVENT_COLUMNS[::-1], map(event, ids))
    assert (
        values(parse_exports(spark, str(tmp_path)).well_formed_or_raise(), "event_id")
        == ids
    )


@pytest.mark.parametrize("buffer", [128, 129, 1024])
def test_multiline_records_parse_across_buffer_boundaries(
    spark, tmp_path, monkeypatch, buffer
):
    monkeypatch.setitem(CSV_DIALECT, "inputBufferSize", str(buffer))
    rng = random.Random(buffer)
    sources = [
        "".join(rng.choices('ab,"\n\r \\😀', k=rng.choice([1, 2, 9, 300])))
        for _ in range(3000)
    ]
    rows = [event(source_system=source) for source in sources]
    for name, line_end in (("lf", "\n"), ("crlf", "\r\n")):
        write_csv(tmp_path / name, rows, line_end)
    assert values(read_uploads(spark, str(tmp_path), True), "source_system") == sorted(
        sources * 2
    )


def test_each_restored_part_starts_with_source_file_header(spark, tmp_path):
    lines_df = spark.sql(
        "SELECT 'x' export_name, 'f' file_name, id line_no, 'line ' || id line_text "
        "FROM range(1, 5)"
    )
    restore_exports(lines_df, str(tmp_path / "out"), lines_per_part=3)
    parts = sorted(path.read_text() for path in tmp_path.rglob("part-*.txt"))
    assert parts == ["line 1\nline 2\n", "line 1\nline 3\nline 4\n"]
