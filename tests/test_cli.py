import json

import pytest

from tallyhouse import cli
from tallyhouse.plans.reports import AuditTrail, FeatureMart, StatementMart
from tallyhouse.plans.stored_staging import StoredStaging
from tallyhouse.plans.warehouse import DailyMart
from tallyhouse.schema import CHANGE_SCHEMA, MESSAGE_SCHEMA
from tallyhouse.streaming.audit import DeliveryAudit
from tallyhouse.streaming.ingest import UploadIngestion
from tallyhouse.streaming.ledger import LiveStaging
from tests.support import (
    format_event_fields,
    at,
    event,
    create_df,
    june,
    values,
    write_csv,
)

JUNE_DATE_ARGS = ["--first", "2026-06-01", "--last", "2026-06-03"]


@pytest.fixture
def run(spark, warehouse):
    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    return lambda *args: cli.main([*args, *warehouse_args], spark)


def test_load_commands_report_row_counts_and_rejections(run, tmp_path, capsys):
    assert (
        run(
            "load-all", "--csv", write_csv(tmp_path / "a.csv", [event("a"), event("b")])
        )
        == 0
    )
    assert capsys.readouterr().out == "loaded 2 rows\n"
    # This record is synthetic and intentionally truncated.
    malformed_csv = write_csv(tmp_path / "b.csv", ["c,2026-06"])
    assert run("load-day", "--csv", malformed_csv, "--day", "2026-06-01") == 1
    assert "refused: 1 malformed" in capsys.readouterr().err
    assert run("salvage", "--csv", malformed_csv, "--name", "b") == 0
    assert json.loads(capsys.readouterr().out) == {"status": "bad_shape", "count": 1}
    assert run("load-files", "--csv", str(tmp_path / "*.csv")) == 1
    count_line, rejection_line = capsys.readouterr().out.splitlines()
    assert (
        count_line == "loaded 2 rows"
        and json.loads(rejection_line)["reason"] == "1 malformed records"
    )


def test_exit_code_reflects_quality_gate_result(run, tmp_path, capsys):
    day_args = [
        "--csv",
        write_csv(tmp_path / "a.csv", [event(signed="20000")]),
        "--day",
        "2026-06-01",
    ]
    assert run("run-day", *day_args) == 1
    assert "transform: skipped" in capsys.readouterr().out
    assert run("gate", "--day", "2026-06-01") == 1
    assert run("run-day", *day_args, "--max-amount", "20000") == 0


def test_backfill_refresh_and_export(run, warehouse, tmp_path):
    assert run("rebuild", "--csv", write_csv(tmp_path / "a.csv", [event("a")])) == 0
    backfill_csv = write_csv(tmp_path / "b.csv", [event("b", "2026-06-02")])
    date_args = ["--first", "2026-06-02", "--last", "2026-06-03"]
    assert run("backfill", "--csv", backfill_csv, *date_args) == 0
    assert [run(command) for command in ("verify", "refresh", "verify")] == [1, 0, 0]
    assert values(warehouse.mart.read(), "running_balance") == [10, 20]
    assert run("close-months", *date_args) == 0

    assert run("export", "--out", str(tmp_path / "out")) == 0
    assert [run("legacy-load", "--csv", str(tmp_path / "out")) for _ in range(2)] == [
        0,
        1,
    ]
    assert run("legacy-upsert") == 0
    legacy_mart = DailyMart(
        warehouse.spark, warehouse.path("legacy/seller_balance_daily")
    )
    assert values(legacy_mart.read(), "running_balance") == [10, 20]


def test_check_reports_on_single_file_or_each_file_in_directory(
    spark, tmp_path, capsys
):
    valid_csv = write_csv(tmp_path / "in box/clean 1+1.csv", [event("a")])
    write_csv(tmp_path / "in box/dirty.csv", [event("a", amount="ten")])
    assert cli.main(["check", "--csv", valid_csv], spark) == 0
    assert capsys.readouterr().out.startswith(
        "DQ report for clean 1+1.csv: 1 rows checked"
    )

    assert cli.main(["check", "--csv", str(tmp_path / "in box"), "--json"], spark) == 1
    reports = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    blocking_by_file = {
        report["group"]["file_name"]: report["blocking"] for report in reports
    }
    assert blocking_by_file == {"clean 1+1.csv": False, "dirty.csv": True}

    assert (
        cli.main(["check", "--csv", write_csv(tmp_path / "bare.csv", [])], spark) == 0
    )
    assert capsys.readouterr().out.startswith("DQ report: 0 rows checked")


def test_stream_commands_process_available_files(spark, tmp_path):
    def run_stream(job_name):
        path_args = [
            "--inbox",
            str(tmp_path / f"{job_name}-in"),
            "--state",
            str(tmp_path / job_name),
        ]
        assert cli.main(["stream", job_name, *path_args], spark) == 0
        return str(tmp_path / job_name)

    write_csv(tmp_path / "uploads-in/good.csv", [event("a")])
    write_csv(tmp_path / "uploads-in/bad.csv", [event("b"), event("c", seller=None)])
    ingestion = UploadIngestion(spark, run_stream("uploads"))
    assert values(ingestion.landing.read(), "event_id") == ["a"]
    assert values(ingestion.quarantine.read(), "event_id") == ["b", "c"]

    create_df(spark, [event("a"), event("a")]).write.parquet(
        str(tmp_path / "staging-in")
    )
    assert values(LiveStaging(spark, run_stream("staging")).result(), "event_id") == [
        "a"
    ]


def test_runs_query_by_name_with_parameters(spark, tmp_path):
    def run_query(name, *params):
        path_args = ["--tables", str(tmp_path), "--out", str(tmp_path / name)]
        assert cli.main(["query", name, *path_args, "--set", *params], spark) == 0
        return spark.read.parquet(str(tmp_path / name))

    events = [event("a", signed="30"), event("b", "2026-06-02")]
    create_df(spark, events).write.parquet(str(tmp_path / "raw_events.parquet"))
    assert values(
        run_query("rolling_seller_features", "window_days=1,2"), "net_2d"
    ) == [30, 40]
    report_df = run_query("gate_raw_day", "day=2026-06-01", "max_amount=29.99")
    assert values(report_df.filter("failed_rows > 0"), "check_name") == [
        "amount_within_range"
    ]
    with pytest.raises(SystemExit, match="no parameter days"):
        run_query("balance_aging", "days=2026-06-01")


def test_reports_are_persisted_in_warehouse(spark, run, warehouse, tmp_path, capsys):
    events = [event("a", "2026-05-31"), event("b", "2026-06-02", signed="20000")]
    warehouse.replace_raw(
        create_df(spark, [*events, event("c", "2026-06-30", signed="-4")])
    )
    assert run("statements", "--first", "2026-05-01", "--last", "2026-05-01") == 0
    assert run("statements", *JUNE_DATE_ARGS) == 0
    statements_df = StatementMart(warehouse).table.read()
    assert values(statements_df, "opening_balance", "closing_balance") == [
        (0, 10),
        (10, 20006),
    ]

    assert run("features", "--windows", "3") == 0
    assert values(FeatureMart(warehouse, [3]).table.read(), "net_3d") == [-4, 10, 20010]
    assert run("guard") == 0
    assert capsys.readouterr().out == "held 1 events\n"
    assert run("active-sellers", *JUNE_DATE_ARGS) == 0
    assert json.loads(capsys.readouterr().out)["sellers_7d"] == 1
    assert run("monitor", *JUNE_DATE_ARGS) == 1
    assert json.loads(capsys.readouterr().out)["check_name"] == "amount_within_range"

    path_args = ["--tables", warehouse.root, "--out", str(tmp_path / "out")]
    assert (
        cli.main(
            ["query", "balances_as_of", *path_args, "--set", "day=2026-06-01"], spark
        )
        == 0
    )
    assert values(spark.read.parquet(path_args[-1]), "balance") == [10]


def test_streamed_messages_and_changes_are_merged_into_stored_staging(
    spark, run, warehouse, tmp_path
):
    input_dir, state_dir, changelog_dir = (
        str(tmp_path / name) for name in ("inbox", "state", "log")
    )
    messages = [
        {
            "message_id": n,
            "received_at": at("2026-06-02"),
            "payload": json.dumps(format_event_fields(row)),
        }
        for n, row in enumerate([event("a"), event("b")])
    ]
    create_df(spark, messages, MESSAGE_SCHEMA).write.parquet(input_dir)
    with pytest.raises(SystemExit, match="no messages"):
        run("load-streamed", "--state", state_dir, *JUNE_DATE_ARGS)
    assert (
        cli.main(
            ["stream", "messages", "--inbox", input_dir, "--state", state_dir], spark
        )
        == 0
    )
    assert run("load-streamed", "--state", state_dir, *JUNE_DATE_ARGS) == 0
    assert values(warehouse.raw.read(), "event_id", "dt") == [
        ("a", june(1)),
        ("b", june(1)),
    ]

    deletion = {
        "change_id": 1,
        "changed_at": at("2026-06-03"),
        "op": "d",
        "event_id": "a",
    }
    create_df(spark, [deletion], CHANGE_SCHEMA).write.parquet(changelog_dir)
    assert run("merge-arrivals") == 0
    assert [
        run(command, "--changes", changelog_dir)
        for command in ("apply-changes", "audit-trail")
    ] == [0, 0]
    assert values(StoredStaging.of(warehouse).read(), "event_id") == ["b"]
    assert values(AuditTrail(warehouse).table.read(), "event_id", "is_deleted") == [
        ("a", True)
    ]

    path_args = [
        "--changes",
        changelog_dir,
        "--messages",
        input_dir,
        "--state",
        str(tmp_path / "audit"),
    ]
    assert cli.main(["audit-deliveries", *path_args], spark) == 0
    assert values(DeliveryAudit(spark, path_args[-1]).messages.read(), "event_id") == [
        "a",
        "b",
    ]


@pytest.mark.parametrize(
    "command", ["score-risk", "forecast", "segment", "score-anomalies"]
)
def test_saved_model_scores_unseen_sellers(spark, run, warehouse, tmp_path, command):
    reviews_dir = str(tmp_path / "reviews")
    spark.sql(
        "SELECT id label_id, 'new' seller_id, DATE'2026-06-09' as_of, 0 in_arrears FROM range(1)"
    ).write.parquet(reviews_dir)
    day_args = ["--day", "2026-06-09"]
    command_args = {
        "score-risk": [*day_args, "--reviews", reviews_dir],
        "forecast": day_args,
    }.get(command, [])

    for seller, train_args in (("old", ["--train"]), ("new", [])):
        warehouse.replace_raw(
            create_df(spark, [event(f"e{n}", seller=seller) for n in range(10)])
        )
        path_args = [
            "--model",
            str(tmp_path / "model"),
            "--out",
            str(tmp_path / seller),
        ]
        assert run(command, *path_args, *command_args, *train_args) == 0
    assert set(values(spark.read.parquet(str(tmp_path / "new")), "seller_id")) == {
        "new"
    }
