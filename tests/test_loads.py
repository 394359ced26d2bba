"""Tests for CSV loads and exports. Malformed lines are synthetic."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans import loads
from tallyhouse.plans.legacy import ConstrainedEventTable, ConstraintViolation
from tallyhouse.schema import EVENT_COLUMNS
from tallyhouse.sources.exports import (
    MAX_EXPORT_FILES,
    MalformedExportError,
    write_export,
)
from tallyhouse.sources.inputs import read_raw_events
from tallyhouse.sources.uploads import read_uploads
from tests.support import (
    assert_same_rows,
    at,
    csv_line,
    event,
    create_df,
    june,
    values,
    write_csv,
)

THREE_DAY_EVENTS = [event(f"e{day}", f"2026-06-0{day} 23:59:59") for day in (1, 2, 3)]


def read_raw_event_ids(warehouse):
    return values(warehouse.raw.read(), "event_id")


def test_load_day_overwrites_only_target_partition(spark, warehouse, tmp_path):
    warehouse.replace_raw(
        create_df(spark, [*THREE_DAY_EVENTS, event("timeless", None)])
    )
    other_day_files = {
        path for path in warehouse.raw.read().inputFiles() if "2026-06-02" not in path
    }
    records = [
        event("new", "2026-06-02"),
        event("other", "2026-06-03"),
        event("never", None),
    ]
    export_path = write_csv(tmp_path / "day.csv", records, line_end="\r\n")

    assert [loads.load_day(warehouse, export_path, june(2)) for _ in range(2)] == [1, 1]
    assert read_raw_event_ids(warehouse) == ["e1", "e3", "new", "timeless"]
    assert other_day_files < set(warehouse.raw.read().inputFiles())
    [(source, loaded_at)] = values(
        warehouse.raw.read_partitions([june(2)]), "source_system", "loaded_at"
    )
    assert source == "shop" and loaded_at != at("2026-06-02")

    assert loads.load_day(warehouse, export_path, june(1)) == 0
    assert read_raw_event_ids(warehouse) == ["e3", "new", "timeless"]


def test_load_days_overwrites_multiple_partitions_from_one_export(
    spark, warehouse, tmp_path
):
    warehouse.replace_raw(create_df(spark, THREE_DAY_EVENTS))
    records = [
        event("new", "2026-06-03"),
        event("new", "2026-06-03"),
        event("other", "2026-06-02"),
    ]
    export_path = write_csv(tmp_path / "days.csv", records)
    assert loads.load_days(warehouse, export_path, [june(3), june(1)]) == {
        june(3): 2,
        june(1): 0,
    }
    assert read_raw_event_ids(warehouse) == ["e2", "new", "new"]


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    "damage", ["cut,short", ",".join(EVENT_COLUMNS), csv_line(event(amount="1e3"))]
)
def test_single_malformed_record_fails_load(
    spark, warehouse, tmp_path, damage, multiline
):
    warehouse.replace_raw(create_df(spark, THREE_DAY_EVENTS))
    export_path = write_csv(tmp_path / "bad.csv", [event("new", "2026-06-02"), damage])
    with pytest.raises(MalformedExportError, match="1 malformed records.*bad.csv"):
        loads.load_day(warehouse, export_path, june(2), multiline)
    with pytest.raises(MalformedExportError):
        loads.load_all(warehouse, export_path, multiline)
    assert read_raw_event_ids(warehouse) == ["e1", "e2", "e3"]


def test_full_load_drops_other_partitions_and_sorts_each_file(
    spark, warehouse, tmp_path
):
    warehouse.replace_raw(create_df(spark, THREE_DAY_EVENTS))
    records = [event(seller, "2026-06-09", seller) for seller in "cab"]
    assert loads.load_all(warehouse, write_csv(tmp_path / "all.csv", records)) == 3
    [parquet_path] = tmp_path.glob("ware house/raw/events/*/*/*.parquet")
    assert parquet_path.parts[-3:-1] == ("dt=2026-06-09", "channel=export")
    assert pq.read_table(parquet_path)["seller_id"].to_pylist() == ["a", "b", "c"]

    assert loads.load_all(warehouse, write_csv(tmp_path / "none.csv", [])) == 0
    assert read_raw_event_ids(warehouse) == []


def test_backfill_quarantines_blocked_days_until_corrected(spark, warehouse, tmp_path):
    warehouse.replace_raw(create_df(spark, THREE_DAY_EVENTS))
    valid_event = event("good", "2026-06-01")
    invalid_event = event("bad", "2026-06-02", seller=None)
    export_path = write_csv(tmp_path / "first.csv", [valid_event, invalid_event])
    for _ in range(2):
        day_status_df = loads.backfill(warehouse, export_path, june(1), june(3))
        assert values(day_status_df.filter("published"), "ds") == [june(1), june(3)]
        assert read_raw_event_ids(warehouse) == ["e2", "good"]
        assert values(loads.get_blocked_days_table(warehouse).read(), "event_id") == [
            "bad"
        ]

    corrected_path = write_csv(
        tmp_path / "second.csv", [invalid_event | {"seller_id": "S1"}]
    )
    loads.backfill(warehouse, corrected_path, june(2), june(2))
    assert read_raw_event_ids(warehouse) == ["bad", "good"]
    assert loads.get_blocked_days_table(warehouse).read().isEmpty()


def test_salvage_preserves_line_numbers_across_file_splits(
    warehouse, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    records = [event(f"e{n}") for n in range(200)]
    records[70], records[71], records[180] = '"unclosed', "", event(None)
    export_path = write_csv(tmp_path / "damaged.csv", records)
    loader = loads.SalvageLoader(warehouse, "june")
    for _ in range(2):
        loader.load_files(export_path)
    assert loader.events.read().count() == 197
    assert values(loader.quarantine.read(), "line_no", "status", "line_text") == [
        (72, "bad_shape", '"unclosed'),
        (182, "missing_key", csv_line(event(None))),
    ]


def test_constrained_table_bulk_load_is_atomic(spark, tmp_path):
    table = ConstrainedEventTable(spark, str(tmp_path / "events"))
    assert table.bulk_load(write_csv(tmp_path / "1.csv", THREE_DAY_EVENTS)) == 3
    invalid_batch = [event("fine"), event("e1"), event("gap", currency=None)]
    with pytest.raises(
        ConstraintViolation, match="1 null_violations, 1 key_violations"
    ):
        table.bulk_load(write_csv(tmp_path / "2.csv", invalid_batch))
    assert values(table.read(), "event_id") == ["e1", "e2", "e3"]


@pytest.mark.parametrize("max_files", [MAX_EXPORT_FILES, 3])
def test_export_is_globally_sorted_across_part_files(
    spark, as_on_a_cluster, awkward_dir, tmp_path, monkeypatch, max_files
):
    monkeypatch.setattr("tallyhouse.sources.exports.MAX_EXPORT_FILES", max_files)
    raw_df = read_raw_events(spark, awkward_dir)
    write_export(raw_df, str(tmp_path))
    part_paths = sorted(tmp_path.glob("*.csv"))
    sort_keys = []
    for part_path in part_paths:
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            sort_keys += [
                (row["event_ts"], row["seller_id"]) for row in csv.DictReader(csv_file)
            ]
    assert 1 < len(part_paths) <= max_files
    assert len(sort_keys) == raw_df.count() and sort_keys == sorted(sort_keys)


def test_exported_timestamps_are_utc_even_in_session_dst_gap(spark, tmp_path):
    timestamps = [
        "0001-01-01 00:00:00",
        "1969-12-31 23:59:59.5",
        "2026-03-08 02:30:00.999",
    ]
    write_export(create_df(spark, [event(ts=ts) for ts in timestamps]), str(tmp_path))
    assert values(read_uploads(spark, str(tmp_path)), "event_ts") == [
        ts[:19] for ts in timestamps
    ]


def test_export_overwrites_previous_export_and_round_trips(spark, warehouse, tmp_path):
    output_dir = str(tmp_path / "out")
    events_df = create_df(
        spark, [event("a", source_system='x,"y"\nz\\'), event(" b ", signed="-0.50")]
    )
    write_export(create_df(spark, THREE_DAY_EVENTS), output_dir)
    write_export(events_df, output_dir)
    assert loads.load_all(warehouse, output_dir, multiline=True) == 2
    loaded_df = warehouse.raw.read().select(*EVENT_COLUMNS)
    assert_same_rows(loaded_df.toArrow(), events_df.select(*EVENT_COLUMNS).toArrow())


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = Path(write_csv(tmp_path / "notes.csv", []))
    with pytest.raises(FileExistsError):
        write_export(create_df(spark, THREE_DAY_EVENTS), str(tmp_path))
    assert notes_path.exists()
