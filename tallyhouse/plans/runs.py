"""Daily and full-rebuild pipelines. Tasks run sequentially and stop at the first failure.

Scheduling and retries are left to the caller. All tasks are idempotent.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cache, partial

from tallyhouse.operators.data_tests import DataTestsFailed, require_passed
from tallyhouse.operators.quality import Gate
from tallyhouse.plans.loads import load_all, load_day
from tallyhouse.plans.monitoring import validate_day
from tallyhouse.plans.task_log import FAILED, OK, SKIPPED, TaskOutcome, TaskLog
from tallyhouse.plans.transforms import (
    Models,
    rebuild_mart,
    refresh_mart,
    stored_models,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.exports import MalformedExportError

log = logging.getLogger(__name__)

REBUILD_TASKS = ("load", "transform", "test")

FailureHandler = Callable[[str, date | None, TaskOutcome], None]


def log_failure(task: str, day: date | None, outcome: TaskOutcome) -> None:
    log.error("task %s failed for run date %s: %s", task, day, outcome.message)


def run_day(
    warehouse: Warehouse,
    export_path: str,
    day: date,
    gate: Gate = Gate(),
    on_failure: FailureHandler = log_failure,
    multiline: bool = False,
    incremental: bool = False,
) -> dict[str, TaskOutcome]:
    """Reload a day, run the quality gate, then rebuild and test the mart.

    A day that fails the gate stays in the raw table until it is reloaded, and the mart is left
    unchanged. Use ``loads.backfill`` to validate before writing.

    ``incremental`` produces the same mart, but recomputes and tests only from the earliest day
    that has changed since the last build.
    """
    build = cache(partial(refresh_mart if incremental else rebuild_mart, warehouse))
    tasks = {
        "load": lambda: _run_load_task(
            lambda: load_day(warehouse, export_path, day, multiline)
        ),
        "gate": lambda: _run_gate_task(warehouse, day, gate),
        "transform": lambda: TaskOutcome(OK, build().mart.count()),
        "test": lambda: _run_test_task(build()),
    }
    return _run(warehouse, day, tasks, on_failure)


def rebuild(
    warehouse: Warehouse,
    export_path: str | None,
    only: Sequence[str] = REBUILD_TASKS,
    on_failure: FailureHandler = log_failure,
    multiline: bool = False,
) -> dict[str, TaskOutcome]:
    """Build the warehouse from one export, skipping the quality gate. ``only`` selects tasks."""
    build = cache(
        partial(rebuild_mart if "transform" in only else stored_models, warehouse)
    )
    tasks = {
        "load": lambda: _run_load_task(
            lambda: load_all(warehouse, export_path, multiline)
        ),
        "transform": lambda: TaskOutcome(OK, build().mart.count()),
        "test": lambda: _run_test_task(build()),
    }
    if unknown := set(only) - set(tasks):
        raise ValueError(f"unknown tasks: {sorted(unknown)}")
    if "load" in only and export_path is None:
        raise ValueError("the load task needs an export")
    return _run(
        warehouse,
        None,
        {name: tasks[name] for name in tasks if name in only},
        on_failure,
    )


def _run_load_task(load_fn: Callable[[], int]) -> TaskOutcome:
    try:
        return TaskOutcome(OK, load_fn())
    except MalformedExportError as error:
        return TaskOutcome(FAILED, message=str(error))


def _run_gate_task(warehouse: Warehouse, day: date, gate: Gate) -> TaskOutcome:
    report = validate_day(warehouse, day, gate)
    status = FAILED if report.blocking else OK
    return TaskOutcome(
        status, report.error_count, report.summary(), json.dumps(report.document())
    )


def _run_test_task(models: Models) -> TaskOutcome:
    try:
        require_passed(models.test_results())
    except DataTestsFailed as error:
        return TaskOutcome(FAILED, len(error.failures), str(error))
    return TaskOutcome(OK, 0)


def _run(
    warehouse: Warehouse,
    day: date | None,
    tasks: Mapping[str, Callable[[], TaskOutcome]],
    on_failure: FailureHandler,
) -> dict[str, TaskOutcome]:
    """Run tasks in order. Bad data fails the run; other errors are logged and re-raised."""
    task_log = TaskLog(warehouse)
    run_no = task_log.begin_run()
    outcomes: dict[str, TaskOutcome] = {}

    def record_outcome(task: str, outcome: TaskOutcome) -> None:
        outcomes[task] = outcome
        task_log.record(run_no, day, task, outcome)
        if outcome.status == FAILED:
            on_failure(task, day, outcome)

    for task, task_fn in tasks.items():
        has_failed = any(outcome.status == FAILED for outcome in outcomes.values())
        try:
            outcome = TaskOutcome(SKIPPED) if has_failed else task_fn()
        except Exception as error:
            record_outcome(
                task, TaskOutcome(FAILED, message=f"{type(error).__name__}: {error}")
            )
            raise
        record_outcome(task, outcome)
    return outcomes
