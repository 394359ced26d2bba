"""Data quality gate that validates raw or uploaded events before downstream processing.

All checks share one scan. Rows are first aggregated per event id, which detects duplicates and
collapses them before the shuffle, and then per group, such as a day or a file.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from decimal import Decimal
from typing import Literal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.money import coalesce_zero, share
from tallyhouse.functions.predicates import (
    any_of,
    has_unknown_category,
    is_above_rate,
    is_implausible,
    is_implausible_text,
    lacks_required_field,
)
from tallyhouse.operators.skew import salted_join
from tallyhouse.schema import EVENT_SCHEMA, MAX_AMOUNT, MAX_ERROR_RATE, REQUIRED_COLUMNS
from tallyhouse.sources.scratch import materialize

Severity = Literal["error", "warning"]

# Maps each built-in check's flag or count column to its name in reports.
CHECK_NAMES = {
    "missing_required": "required_fields_not_null",
    "repeated_id": "unique_event_id",
    "bad_amount": "amount_within_range",
    "bad_domain": "categorical_domains",
}
RATE_CHECK = "error_row_rate"
_REPEATED = "repeated_id"


@dataclass(frozen=True)
class RowCheck:
    """A condition that flags invalid rows. Errors block; warnings are only reported."""

    flag: str
    violation: Column
    finding: str
    severity: Severity = "error"

    @property
    def name(self) -> str:
        return CHECK_NAMES.get(self.flag, self.flag)


@dataclass(frozen=True)
class CheckOutcome:
    check_name: str
    severity: Severity
    passed: bool
    failed_rows: int
    details: str


@dataclass(frozen=True)
class QualityReport:
    """Quality check results for one group of rows."""

    group: dict[str, object]
    total_rows: int
    blocking: bool
    checks: list[CheckOutcome]

    @property
    def error_count(self) -> int:
        """Total failures of error-level checks. A row that fails two checks counts twice."""
        return sum(
            check.failed_rows for check in self.checks if check.severity == "error"
        )

    def summary(self) -> str:
        """Return a human-readable summary with a heading and one line per check."""

        def format_check(check: CheckOutcome) -> str:
            status = "[OK]" if check.passed else f"[FAIL ({check.severity})]"
            return f"  {status} {check.check_name}: {check.details}"

        group_label = "".join(f" for {value}" for value in self.group.values())
        heading = f"DQ report{group_label}: {self.total_rows} rows checked"
        return "\n".join([heading, *map(format_check, self.checks)])

    def document(self) -> dict:
        """Return the report as a nested dict of plain values."""
        return asdict(self)


class QualityGateError(RuntimeError):
    """Raised when rows fail an error-level check. The message is the report's summary."""

    def __init__(self, report: QualityReport):
        super().__init__(report.summary())
        self.report = report


@dataclass(frozen=True)
class Gate:
    """Thresholds and checks for event rows, whose columns may be typed or all strings."""

    max_amount: Decimal = MAX_AMOUNT
    max_error_rate: Decimal = MAX_ERROR_RATE
    extra_checks: Sequence[RowCheck] = ()

    def row_checks(self, schema: StructType) -> list[RowCheck]:
        """Return the checks that evaluate each row independently."""
        types = {field.name: field.dataType.simpleString() for field in schema}
        is_invalid_amount = (
            is_implausible_text if types["amount"] == "string" else is_implausible
        )
        return [
            RowCheck(
                "missing_required",
                lacks_required_field(types),
                f"rows lack one of {', '.join(REQUIRED_COLUMNS)}",
            ),
            RowCheck(
                "bad_amount",
                is_invalid_amount("amount", self.max_amount),
                f"rows have an amount that is missing, no number or beyond {self.max_amount}",
            ),
            RowCheck(
                "bad_domain",
                has_unknown_category(),
                "rows have an unknown event_type or direction",
                "warning",
            ),
            *self.extra_checks,
        ]

    def _checks(self, schema: StructType) -> list[RowCheck]:
        """Return all checks in report order. The duplicate check requires a ``copies`` column."""
        required_check, *other_checks = self.row_checks(schema)
        duplicate_check = RowCheck(
            _REPEATED, col("copies") > 1, "rows share their event_id with another"
        )
        return [required_check, duplicate_check, *other_checks]

    def flag_rows(self, df: DataFrame, by: Sequence[str], row_id: str) -> DataFrame:
        """Return each row's check flags and ``has_error``, finding duplicates per ``by`` group."""
        keys = [*by, "event_id"]
        id_counts = df.groupBy(*keys).agg(count("*").alias("copies"))
        duplicate_ids = materialize(id_counts.filter(col("copies") > 1), "repeated-ids")
        checks = self._checks(df.schema)
        flags = {check.flag: coalesce(check.violation, lit(False)) for check in checks}
        return salted_join(df, duplicate_ids, keys, "copies", [row_id], "left").select(
            row_id,
            *by,
            *[flag.alias(name) for name, flag in flags.items()],
            any_of(flags[check.flag] for check in _get_error_checks(checks)).alias(
                "has_error"
            ),
        )

    def counts(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute ``total_rows``, each check's failure count and derived error metrics per group.

        ``error_rows`` counts a row once. ``error_count`` and ``error_rate`` count it once per error
        check it fails. Without ``by`` the result has one row, even for empty input.
        """
        row_checks = self.row_checks(df.schema)
        id_counts = df.groupBy(*by, "event_id").agg(
            count("*").alias("copies"),
            count_if(
                any_of(check.violation for check in _get_error_checks(row_checks))
            ).alias("error_rows"),
            *[count_if(check.violation).alias(check.flag) for check in row_checks],
        )
        duplicate_count = when(col("copies") > 1, col("copies"))
        checks = self._checks(df.schema)
        metrics = {
            "total_rows": col("copies"),
            **{check.flag: col(check.flag) for check in checks},
            _REPEATED: duplicate_count,
            "error_rows": coalesce(duplicate_count, "error_rows"),
        }
        totals = id_counts.groupBy(*by).agg(
            *[
                coalesce_zero(F.sum(metric)).alias(name)
                for name, metric in metrics.items()
            ]
        )
        error_count = sum(col(check.flag) for check in _get_error_checks(checks))
        return totals.withColumns(
            {
                "error_count": error_count,
                "error_rate": coalesce_zero(share(error_count, "total_rows")),
                "blocking": error_count > 0,
            }
        )

    def _verdicts(self, counts: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return ``total_rows``, ``blocking`` and a ``checks`` array of outcomes per group."""

        def build_outcome(
            name: str,
            severity: str,
            passed: Column,
            failed_rows: Column,
            details: Column,
        ):
            return struct(
                lit(name).alias("check_name"),
                lit(severity).alias("severity"),
                passed.alias("passed"),
                failed_rows.cast("long").alias("failed_rows"),
                details.alias("details"),
            )

        def build_row_outcome(check: RowCheck) -> Column:
            failed_rows = col(check.flag)
            details = format_string("%d %s", failed_rows, lit(check.finding))
            return build_outcome(
                check.name, check.severity, failed_rows == 0, failed_rows, details
            )

        exceeds_max_rate = is_above_rate(
            col("error_count"), col("total_rows"), self.max_error_rate
        )
        error_pct = try_divide(
            col("error_count").cast("decimal(20)") * 100, col("total_rows")
        )
        rate_details = format_string(
            "errors amount to %s%% of the rows, against a limit of %s",
            F.round(coalesce_zero(error_pct), 2).cast("string"),
            lit(f"{self.max_error_rate:.2%}"),
        )
        outcomes = array(
            *map(build_row_outcome, self._checks(EVENT_SCHEMA)),
            build_outcome(RATE_CHECK, "error", ~exceeds_max_rate, lit(0), rate_details),
        )
        blocking = (col("blocking") | exceeds_max_rate).alias("blocking")
        return counts.select(*by, "total_rows", blocking, outcomes.alias("checks"))

    def report_rows(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the check results as a flat table with one row per group and check."""
        outcomes = self._verdicts(self.counts(df, by), by).select("*", inline("checks"))
        result_columns = [
            "severity",
            "passed",
            "failed_rows",
            "total_rows",
            "blocking",
            "details",
        ]
        return outcomes.select(*by, "check_name", *result_columns)

    def reports(self, df: DataFrame, by: Sequence[str]) -> Iterator[QualityReport]:
        """Yield one report per group in sorted order, fetching one partition at a time."""
        for result in (
            self._verdicts(self.counts(df, by), by).orderBy(*by).toLocalIterator()
        ):
            yield _build_report(result, by)

    def report(self, df: DataFrame) -> QualityReport:
        return self.report_from(self.counts(df))

    def report_from(self, counts: DataFrame) -> QualityReport:
        """Build a report from the single row of an ungrouped ``counts`` result."""
        return _build_report(self._verdicts(counts, ()).first(), ())

    def enforce(self, df: DataFrame) -> QualityReport:
        """Return the report, or raise ``QualityGateError`` if an error-level check fails."""
        report = self.report(df)
        if report.blocking:
            raise QualityGateError(report)
        return report

    def daily_counts(self, raw: DataFrame) -> DataFrame:
        """Compute ``counts`` per event day ``ds``. Rows with no timestamp get a null ``ds``."""
        return self.counts(raw.withColumn("ds", utc_day("event_ts")), ["ds"])


def _get_error_checks(checks: Sequence[RowCheck]) -> list[RowCheck]:
    return [check for check in checks if check.severity == "error"]


def _build_report(result: Row, by: Sequence[str]) -> QualityReport:
    outcomes = [CheckOutcome(**check.asDict()) for check in result.checks]
    group = {name: result[name] for name in by}
    return QualityReport(group, result.total_rows, result.blocking, outcomes)


def find_incidents(daily_counts: DataFrame) -> DataFrame:
    """Group consecutive days failing the same blocking check into one incident, to alert once."""
    blocking_checks = ["missing_required", _REPEATED, "bad_amount"]
    daily_checks = daily_counts.filter(col("ds").isNotNull()).unpivot(
        "ds",
        [col(flag).alias(CHECK_NAMES[flag]) for flag in blocking_checks],
        "check_name",
        "failed_rows",
    )
    window = Window.partitionBy("check_name")
    failures = daily_checks.withColumn("latest", F.max("ds").over(window)).filter(
        col("failed_rows") > 0
    )
    # Gaps and islands: the date minus its row number is constant across consecutive failing days.
    islands = failures.withColumn(
        "run", unix_date("ds") - row_number().over(window.orderBy("ds"))
    )
    return (
        islands.groupBy("check_name", "run")
        .agg(
            F.min("ds").alias("first_day"),
            F.max("ds").alias("last_day"),
            F.sum("failed_rows").alias("failed_rows"),
            min_by("ds", struct(-col("failed_rows"), "ds")).alias("worst_day"),
            bool_or(col("ds") == col("latest")).alias("still_open"),
        )
        .drop("run")
    )
