import json
import random
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.operators.balances import daily_balances
from tallyhouse.operators.staging import stage_events
from tallyhouse.plans import loads, runs, transforms
from tallyhouse.plans.catch_up import RUN_LOG_SCHEMA, CatchUpRunner
from tallyhouse.plans.monitoring import get_metrics_table
from tallyhouse.plans.stored_staging import StoredStaging
from tallyhouse.plans.task_log import TaskLog
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.inputs import read_raw_events, read_table
from tests.support import (
    assert_same_rows,
    at,
    event,
    create_df,
    june,
    values,
    write_csv,
)


def get_statuses(outcomes):
    return [outcome.status for outcome in outcomes.values()]


def test_blocked_day_does_not_update_mart_until_reloaded(spark, warehouse, tmp_path):
    failures = []

    def run_day(day, *records):
        export_path = write_csv(tmp_path / f"{len(failures)}-{day}.csv", records)
        return runs.run_day(
            warehouse,
            export_path,
            june(day),
            on_failure=lambda *args: failures.append(args[:2]),
        )

    def get_balances():
        return values(spark.table(warehouse.mart_name), "running_balance")

    assert get_statuses(run_day(1, event("a"))) == ["ok"] * 4
    duplicate_event = event("b", "2026-06-02")
    blocked_outcomes = run_day(2, duplicate_event, duplicate_event)
    assert get_statuses(blocked_outcomes) == ["ok", "failed", "skipped", "skipped"]
    assert json.loads(blocked_outcomes["gate"].document)["blocking"]
    assert failures == [("gate", june(2))]
    assert get_balances() == [10]
    assert values(spark.table(warehouse.raw_name), "event_id") == ["a", "b", "b"]
    assert values(get_metrics_table(warehouse).read(), "blocking") == [False, True]

    assert get_statuses(run_day(2, duplicate_event)) == ["ok"] * 4
    assert get_balances() == [10, 20]
    assert values(get_metrics_table(warehouse).read(), "blocking") == [False, False]
    assert values(TaskLog(warehouse).read(), "run_no") == [1] * 4 + [2] * 4 + [3] * 4


def test_unexpected_error_is_logged_and_raised(warehouse, tmp_path):
    with pytest.raises(AnalysisException):
        runs.run_day(warehouse, str(tmp_path / "missing.csv"), june(1))
    assert values(TaskLog(warehouse).read(), "task", "status") == [("load", "failed")]


def test_rebuild_tasks_run_separately_sharing_only_storage(spark, warehouse, tmp_path):
    export_path = write_csv(
        tmp_path / "all.csv", [event("a"), event("b", event_type="gift")]
    )
    outcomes = {}
    for task in runs.REBUILD_TASKS:
        task_warehouse = Warehouse(
            spark, warehouse.root, prefix=f"{warehouse.prefix}{task}_"
        )
        outcomes |= runs.rebuild(task_warehouse, export_path, only=[task])
    assert get_statuses(outcomes) == ["ok", "ok", "failed"]
    assert [outcome.measure for outcome in outcomes.values()] == [2, 1, 1]
    assert "staging.accepted_event_type" in outcomes["test"].message
    assert values(warehouse.mart.read(), "running_balance") == [20]


def test_catalog_tables_reflect_full_load(spark, warehouse, tmp_path):
    runs.rebuild(
        warehouse,
        write_csv(tmp_path / "1.csv", [event("a")]),
        only=["load", "transform"],
    )
    records = [event("b", "2026-07-01"), event("timeless", None)]
    loads.load_all(warehouse, write_csv(tmp_path / "2.csv", records))
    assert values(spark.table(warehouse.raw_name), "event_id") == ["b", "timeless"]
    assert values(spark.table(warehouse.staging_name), "event_id") == ["b"]


def test_two_warehouses_cannot_share_a_prefix(spark, warehouse, tmp_path):
    warehouse.register()
    with pytest.raises(ValueError, match="another warehouse"):
        Warehouse(spark, str(tmp_path / "second"), warehouse.prefix).register()


def test_incremental_refresh_matches_full_rebuild(spark, warehouse):
    rng = random.Random(5)
    days = [
        date(2026, 5, 30) + timedelta(days=offset)
        for offset in (0, 1, 2, 3, 31, 32, 33)
    ]

    def make_events(day, count):
        ids = rng.choices(range(25), k=count)
        return [
            event(f"e{n}", str(day), rng.choice("abc"), rng.randrange(-9, 9))
            for n in ids
        ]

    warehouse.replace_raw(
        create_df(spark, [row for day in days for row in make_events(day, 5)])
    )
    transforms.rebuild_mart(warehouse)
    may_files = {
        path for path in warehouse.mart.read().inputFiles() if "2026-05" in path
    }
    for day, count in [
        (days[5], 6),
        (days[3], 0),
        (days[2], 9),
        (days[6], 0),
        (days[6], 4),
    ]:
        warehouse.replace_raw_days(create_df(spark, make_events(day, count)), [day])
        transforms.refresh_mart(warehouse)
        rebuilt_df = daily_balances(stage_events(warehouse.raw.read()))
        assert_same_rows(
            spark.table(warehouse.mart_name).toArrow(), rebuilt_df.toArrow()
        )
    assert may_files and may_files == {
        path for path in warehouse.mart.read().inputFiles() if "2026-05" in path
    }


def test_refresh_uses_latest_opening_balances_without_reading_older_months(
    spark, warehouse
):
    warehouse.replace_raw(
        create_df(spark, [event("a", "2026-04-30"), event("b", "2026-04-30", "S2")])
    )
    transforms.rebuild_mart(warehouse)
    warehouse.replace_raw_days(create_df(spark, [event("c")]), [june(1)])
    transforms.refresh_mart(warehouse)

    # Add a deliberately corrupt file so any job that reads the April partition fails.
    [april_dir] = Path(warehouse.root.removeprefix("file:")).glob(
        "dwh/*/*/month=2026-04-01"
    )
    (april_dir / "unreadable.parquet").write_bytes(b"not a Parquet file")
    second_day_events = [event("d", "2026-06-02"), event("e", "2026-06-02", "S2")]
    warehouse.replace_raw_days(create_df(spark, second_day_events), [june(2)])
    refreshed_df = transforms.refresh_mart(warehouse).mart
    assert values(refreshed_df, "seller_id", "running_balance") == [
        ("S1", 30),
        ("S2", 20),
    ]


def test_incremental_run_includes_earlier_blocked_day_and_validates_only_new_days(
    spark, warehouse, tmp_path
):
    def run_day(day, *records):
        export_path = write_csv(tmp_path / f"{day}.csv", records)
        return runs.run_day(warehouse, export_path, june(day), incremental=True)

    assert get_statuses(run_day(1, event("a", event_type="gift"))) == [
        "ok",
        "ok",
        "ok",
        "failed",
    ]
    assert warehouse.changed_since() is None
    assert run_day(2, *[event("b", "2026-06-02")] * 2)["gate"].status == "failed"
    assert warehouse.changed_since() == june(2)

    outcomes = run_day(3, event("c", "2026-06-03"), event("a", "2026-06-03"))
    assert get_statuses(outcomes) == ["ok"] * 4 and outcomes["transform"].measure == 2
    assert values(spark.table(warehouse.mart_name), "running_balance") == [10, 20, 30]
    assert transforms.refresh_mart(warehouse).mart.isEmpty()


def test_refresh_detects_full_load_and_interrupted_load(spark, warehouse, monkeypatch):
    warehouse.replace_raw(create_df(spark, [event("a"), event("b", "2026-06-02")]))
    transforms.refresh_mart(warehouse)
    warehouse.replace_raw(
        create_df(spark, [event("c", signed="1"), event("d", "2026-06-02")])
    )
    assert values(transforms.refresh_mart(warehouse).mart, "running_balance") == [1, 11]

    monkeypatch.setattr(
        warehouse.raw, "clear_partitions", lambda days, _: list(days) and 1 / 0
    )
    with pytest.raises(ZeroDivisionError):
        warehouse.replace_raw_days(
            create_df(spark, [event("e", signed="2")]), [june(1), june(2)]
        )
    transforms.refresh_mart(warehouse)
    assert values(warehouse.mart.read(), "running_balance") == [2, 12]


def test_rerunning_month_close_overwrites_only_its_window(spark, warehouse):
    may = date(2026, 5, 1)
    table = transforms.get_monthly_openings_table(warehouse)
    transforms.close_months(
        warehouse, create_df(spark, [event("a", "2026-05-31")]), may, june(1)
    )
    transforms.close_months(
        warehouse, create_df(spark, [event("a", signed="7")]), june(1), june(1)
    )
    assert values(table.read(), "opening_balance") == [7, 10]
    transforms.close_months(warehouse, create_df(spark, []), may, may)
    assert values(table.read(), "window_start") == [date(2026, 7, 1)]


def test_validated_mart_stores_quarantined_events_with_reason(spark, warehouse):
    validated_mart = transforms.ValidatedMart(warehouse)
    validated_mart.rebuild(
        create_df(
            spark, [event("a"), event("b", signed=None), event("c", signed="-10001")]
        )
    )
    assert values(validated_mart.held.read(), "event_id", "reason") == [
        ("b", "missing_amount"),
        ("c", "amount_out_of_range"),
    ]


def test_catch_up_interrupted_after_load_resumes_with_original_row_counts(
    spark, warehouse, tmp_path, monkeypatch
):
    def make_requests(*exports):
        rows = [
            {
                "request_id": n,
                "requested_at": at("2026-06-02"),
                "ds": june(1),
                "export_name": name,
            }
            for n, name in enumerate(exports)
        ]
        return create_df(spark, rows, RUN_LOG_SCHEMA[:4])

    warehouse.replace_raw(create_df(spark, [event("old")]))
    write_csv(tmp_path / "exports/twice/part.csv", [event("a"), event("a")])
    write_csv(tmp_path / "exports/clean.csv", [event("a"), event("b"), event("c")])
    failing_runner = CatchUpRunner(warehouse, str(tmp_path / "exports"))
    monkeypatch.setattr(failing_runner.log, "append", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_runner.serve(make_requests("twice"))

    retry_runner = CatchUpRunner(warehouse, str(tmp_path / "exports"))
    retry_runner.serve(make_requests("twice", "unknown", "clean.csv"))
    raw_files = warehouse.raw.read().inputFiles()
    retry_runner.serve(make_requests("twice", "unknown", "clean.csv"))
    assert warehouse.raw.read().inputFiles() == raw_files
    assert values(warehouse.raw.read(), "event_id") == ["a", "b", "c"]
    assert values(
        retry_runner.log.read(), "request_id", "status", "rows_before", "rows_after"
    ) == [
        (0, "blocked", 1, 2),
        (1, "refused", 2, 2),
        (2, "passed", 2, 3),
    ]


def test_stored_staging_resumes_from_cutoff(spark, awkward_dir, tmp_path):
    raw_df = read_raw_events(spark, awkward_dir)
    changes_df = read_table(spark, awkward_dir, "event_changes")
    for until in (at("1970-01-01"), at("2026-02-01"), at("2026-01-01"), None, None):
        staging = StoredStaging(spark, str(tmp_path))
        staging.merge_arrivals(raw_df, until)
        assert staging.cutoff() >= (until or at("2026-03-01"))
    assert_same_rows(staging.read().toArrow(), stage_events(raw_df).toArrow())

    cutoff = staging.cutoff()
    staging.apply_changes(changes_df)
    first_result = staging.read().toArrow()
    staging.apply_changes(changes_df)
    assert_same_rows(staging.read().toArrow(), first_result)
    assert staging.cutoff() == cutoff
