"""Tests for loading exports, streams and salvaged files into one raw table, and delivery audits."""

import json
from datetime import timedelta

from tallyhouse.plans import loads, runs, transforms
from tallyhouse.schema import CHANGE_SCHEMA, MESSAGE_SCHEMA
from tallyhouse.sources.inputs import read_folder_stream
from tallyhouse.streaming.audit import DeliveryAudit
from tallyhouse.streaming.ingest import MessageIngestion
from tests.support import (
    format_event_fields,
    at,
    event,
    create_df,
    june,
    values,
    write_csv,
)


def message(message_id, row, received_at="2026-06-02"):
    return {
        "message_id": message_id,
        "received_at": at(received_at),
        "payload": json.dumps(format_event_fields(row)),
    }


def test_streamed_and_salvaged_rows_persist_in_mart_across_reloads(
    spark, warehouse, tmp_path
):
    export_path = write_csv(
        tmp_path / "day.csv", [event("exported", signed="1"), event("both")]
    )
    runs.run_day(warehouse, export_path, june(1), incremental=True)

    streamed_events = [
        event("streamed", signed="100"),
        event("both"),
        event("timeless", None),
    ]
    input_dir = str(tmp_path / "inbox")
    ingestion = MessageIngestion(spark, str(tmp_path / "topic"))
    messages = [message(*pair) for pair in enumerate(streamed_events)]
    create_df(spark, messages, MESSAGE_SCHEMA).write.parquet(input_dir)
    ingestion.run_available(read_folder_stream(spark, input_dir, MESSAGE_SCHEMA))
    salvage_loader = loads.SalvageLoader(warehouse, "june")
    # The first record is synthetic and intentionally truncated.
    salvage_loader.load_files(
        write_csv(tmp_path / "bad.csv", ["cut,", event("saved", signed="1000")])
    )

    for _ in range(2):
        assert warehouse.replace_channel(ingestion.events.read(), "stream-main") == 3
        assert salvage_loader.publish() == 1
        runs.run_day(warehouse, export_path, june(1), incremental=True)
        assert values(spark.table(warehouse.mart_name), "running_balance") == [1111]
        assert spark.table(warehouse.raw_name).count() == 6

    loads.load_day(warehouse, write_csv(tmp_path / "none.csv", []), june(1))
    warehouse.replace_channel(create_df(spark, []), "salvage-june")
    assert values(transforms.refresh_mart(warehouse).mart, "running_balance") == [110]


def test_raw_table_has_descriptions_and_defaults_loaded_at_on_sql_insert(
    spark, warehouse
):
    warehouse.register()
    assert spark.catalog.getTable(warehouse.raw_name).description
    assert all(
        column.description for column in spark.catalog.listColumns(warehouse.raw_name)
    )
    spark.sql(
        f"INSERT INTO {warehouse.raw_name} (event_id, dt, channel) "
        "VALUES ('a', DATE'2026-06-01', 'manual')"
    )
    assert values(warehouse.raw.read().dropna(subset="loaded_at"), "event_id") == ["a"]


def test_delivery_audit_handles_late_data_on_either_stream(spark, tmp_path):
    job = DeliveryAudit(spark, str(tmp_path))
    midnight = at("2026-07-01")

    def process_batch(changes, messages):
        streams = []
        for name, rows, schema in (
            ("c", changes, CHANGE_SCHEMA),
            ("m", messages, MESSAGE_SCHEMA),
        ):
            create_df(spark, rows, schema).write.parquet(
                str(tmp_path / name), mode="append"
            )
            streams.append(read_folder_stream(spark, str(tmp_path / name), schema))
        job.run_available(job.merged(*streams))
        return values(
            job.result(), "event_id", "status", "messages", "first_received_at"
        )

    def build_change(change_id, event_id, op="c"):
        return {
            "change_id": change_id,
            "changed_at": midnight,
            "op": op,
            "event_id": event_id,
        }

    hour_before = midnight - timedelta(hours=1)
    hour_after = midnight + timedelta(hours=1)
    early_message = message(1, event("b"), "2026-06-30 23:00")
    assert process_batch(
        [build_change(1, "a"), build_change(2, "a", "u")], [early_message]
    ) == [("a", "missing", 0, None)]
    late_messages = [
        message(2, event("a"), "2026-07-01 01:00"),
        message(3, event("a"), "2026-07-01 01:00:01"),
    ]
    assert process_batch(
        [build_change(1, "a"), build_change(3, "b")], [early_message, *late_messages]
    ) == [
        ("a", "delivered", 1, hour_after),
        ("b", "delivered", 1, hour_before),
    ]
    malformed_message = message(5, event("b", amount="ten"), "2026-07-01")
    assert process_batch(
        [], [message(4, event("a"), "2026-06-30 23:00"), malformed_message]
    ) == [
        ("a", "repeated", 2, hour_before),
        ("b", "delivered", 1, hour_before),
    ]
