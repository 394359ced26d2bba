"""Persistent log of task outcomes for each pipeline run."""

import json
from dataclasses import asdict, dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, TimestampType

from tallyhouse.frames import empty_frame
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schema import build_schema
from tallyhouse.sources import files

OK, FAILED, SKIPPED = "ok", "failed", "skipped"

TASK_LOG_SCHEMA = build_schema(
    run_no=IntegerType(),
    ds=DateType(),
    task=StringType(),
    status=StringType(),
    measure=LongType(),
    message=StringType(),
    document=StringType(),
    finished_at=TimestampType(),
)


@dataclass(frozen=True)
class TaskOutcome:
    """Task result. ``measure`` counts rows loaded, gate errors, rows built or failing tests."""

    status: str
    measure: int | None = None
    message: str | None = None
    document: str | None = None


class TaskLog:
    """Writes one JSON file per run and task as soon as the task finishes.

    Writes need no Spark job, so failures are recorded even if all executors are lost.
    """

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.path = warehouse.path("ops/task_log")

    def begin_run(self) -> int:
        """Allocate and return the next run number."""
        names = files.list_names(self.spark, self.path)
        run_no = 1 + max((int(name) for name in names if name.isdigit()), default=0)
        files.make_folder(self.spark, f"{self.path}/{run_no}")
        return run_no

    def record(
        self, run_no: int, day: date | None, task: str, outcome: TaskOutcome
    ) -> None:
        entry = {
            "run_no": run_no,
            "ds": day and day.isoformat(),
            "task": task,
            **asdict(outcome),
        }
        entry["finished_at"] = datetime.now(timezone.utc).isoformat(
            timespec="milliseconds"
        )
        files.write_note(
            self.spark, f"{self.path}/{run_no}/{task}.json", json.dumps(entry)
        )

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return empty_frame(self.spark, TASK_LOG_SCHEMA)
        reader = self.spark.read.schema(TASK_LOG_SCHEMA)
        return reader.json(self.path, recursiveFileLookup=True, pathGlobFilter="*.json")
