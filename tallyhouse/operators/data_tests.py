"""Data quality tests for built models: staging, the mart, or any other DataFrame.

All column-level and row-level tests of a model share one scan. Each row emits its candidate
failures, which are then aggregated together.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count_if,
    explode,
    lag,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.types import LongType, StringType

from tallyhouse.frames import empty_frame, explode_structs, literal_frame, union_all
from tallyhouse.functions.money import coalesce_zero
from tallyhouse.functions.predicates import any_of
from tallyhouse.operators.balances import daily_window
from tallyhouse.operators.profiling import (
    VALUE_COUNT_SCHEMA,
    to_lossless_string,
    value_counts,
)
from tallyhouse.schema import (
    DIRECTIONS,
    EVENT_TYPES,
    RECONCILIATION_TOLERANCE,
    TOTAL_TYPE,
    build_schema,
)
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class DataTest:
    """A test on the rows that match the ``suspect`` predicate.

    Without ``column``, each matching row counts as a failure. With it, each distinct value that
    occurs in more than ``tolerated`` matching rows counts as one failure.
    """

    name: str
    suspect: Column
    column: str | None = None
    tolerated: int = 0


@dataclass(frozen=True)
class QueryTest:
    """A test that spans multiple rows. Each row returned by ``violations`` counts as a failure."""

    name: str
    violations: Callable[[DataFrame], DataFrame]


class DataTestsFailed(RuntimeError):
    def __init__(self, failures: Mapping[str, int]):
        summary = ", ".join(
            f"{name} ({count})" for name, count in sorted(failures.items())
        )
        super().__init__(f"data tests failed: {summary}")
        self.failures = failures


def not_null(column: str) -> DataTest:
    return DataTest(f"not_null_{column}", col(column).isNull())


def unique(column: str) -> DataTest:
    return DataTest(f"unique_{column}", col(column).isNotNull(), column, tolerated=1)


def accepted_values(column: str, values: Sequence[str]) -> DataTest:
    """Test that ``column`` is in ``values``. Nulls pass, unlike at the quality gate; see ``not_null``."""
    is_unexpected = col(column).isNotNull() & ~col(column).isin(*values)
    return DataTest(f"accepted_{column}", is_unexpected, column)


def _reconciliation_difference() -> Column:
    return col("net_change") - (col("inflow") - col("outflow"))


def _exceeds_tolerance(difference: Column) -> Column:
    return F.abs(difference) > lit(RECONCILIATION_TOLERANCE)


def staging_tests() -> list[DataTest]:
    return [
        not_null("event_id"),
        not_null("seller_id"),
        unique("event_id"),
        accepted_values("event_type", EVENT_TYPES),
        accepted_values("direction", DIRECTIONS),
    ]


def mart_tests() -> list[DataTest]:
    return [
        *map(not_null, ("dt", "seller_id", "inflow", "outflow")),
        DataTest(
            "balance_reconciles", _exceeds_tolerance(_reconciliation_difference())
        ),
        DataTest("flows_non_negative", least("inflow", "outflow") < 0),
    ]


def run_tests(model: DataFrame, tests: Sequence[DataTest | QueryTest]) -> DataFrame:
    """Run the tests and return ``test_name``, ``failures`` and ``passed`` for each."""
    schema = build_schema(test_name=StringType(), failures=LongType())
    failure_counts = [
        literal_frame(model.sparkSession, schema, [(test.name, 0) for test in tests])
    ]
    if data_tests := [test for test in tests if isinstance(test, DataTest)]:
        failure_counts.append(_count_failures(model, data_tests))
    for test in tests:
        if isinstance(test, QueryTest):
            count_df = test.violations(model).agg(F.count("*").alias("failures"))
            failure_counts.append(count_df.withColumn("test_name", lit(test.name)))
    results = (
        union_all(failure_counts)
        .groupBy("test_name")
        .agg(F.sum("failures").alias("failures"))
    )
    return results.withColumn("passed", col("failures") == 0)


def _count_failures(model: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    def build_candidate(test: DataTest) -> Column:
        value = (
            to_lossless_string(model, test.column)
            if test.column
            else lit(None).cast("string")
        )
        return when(
            test.suspect,
            struct(
                lit(test.name).alias("test_name"),
                lit(test.tolerated).alias("tolerated"),
                value.alias("value"),
            ),
        )

    # Grouping by a unique column first resolves that column's uniqueness test. If the model is
    # already partitioned by it, as staging is, only actual violations are left to shuffle.
    unique_test = next((test for test in tests if test.column and test.tolerated), None)
    key = col(unique_test.column) if unique_test else lit(None)
    group_columns = ["test_name", "tolerated", "value"]
    exceeds_limit = col("count") > col("tolerated")
    candidates = explode_structs(
        model.withColumn("_key", key), map(build_candidate, tests), keep=["_key"]
    )
    counts = candidates.groupBy("_key", *group_columns).count()
    if unique_test:
        remaining = counts.filter(
            (col("test_name") != unique_test.name) | exceeds_limit
        )
        counts = remaining.groupBy(*group_columns).agg(F.sum("count").alias("count"))

    failures = when(col("value").isNull(), col("count")).otherwise(1)
    return counts.filter(exceeds_limit).select("test_name", failures.alias("failures"))


def run_model_tests(staging: DataFrame, mart: DataFrame) -> DataFrame:
    """Run the standard staging and mart tests, labelling each result with ``model_name``."""
    suites = {"staging": (staging, staging_tests()), "mart": (mart, mart_tests())}
    return union_all(
        run_tests(model, tests).select(lit(name).alias("model_name"), "*")
        for name, (model, tests) in suites.items()
    )


def require_passed(results: DataFrame) -> None:
    """Raise ``DataTestsFailed`` if any result of ``run_model_tests`` is a failure."""
    failed = results.filter(~col("passed")).collect()
    if failed:
        raise DataTestsFailed(
            {f"{r.model_name}.{r.test_name}": r.failures for r in failed}
        )


def mart_violations(mart: DataFrame) -> DataFrame:
    """Return one row per stored mart row and failed test, including a balance continuity test."""
    previous_balance = lag("running_balance", default=0).over(daily_window())
    df = mart.withColumn(
        "jump", col("running_balance") - col("net_change") - previous_balance
    )
    tests = [
        *mart_tests(),
        DataTest("balance_continues", _exceeds_tolerance(col("jump"))),
    ]
    differences = {
        "balance_reconciles": _reconciliation_difference(),
        "balance_continues": col("jump"),
    }

    def build_violation(test: DataTest) -> Column:
        difference = differences.get(test.name, lit(None)).cast(TOTAL_TYPE)
        entry = struct(
            lit(test.name).alias("test_name"), difference.alias("difference")
        )
        return when(test.suspect, entry)

    return explode_structs(df, map(build_violation, tests), keep=["seller_id", "dt"])


def run_declared_tests(rules: DataFrame, models: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``status`` and ``failures`` for each rule in a table of column tests.

    Each tested column is profiled once, however many rules reference it, and the rules are evaluated
    against those statistics. A rule that does not match its model's schema is ``invalid``.
    """
    join_keys = ["model_name", "column_name"]
    rules = rules.withColumn(
        "valid",
        any_of(_is_rule_applicable(name, model) for name, model in models.items()),
    )
    candidate_counts = materialize(
        _count_candidate_values(rules.filter("valid"), models), "tested-values"
    )

    is_null = col("value").isNull()
    column_stats = candidate_counts.groupBy(*join_keys).agg(
        F.sum(when(is_null, col("rows"))).alias("null_rows"),
        count_if(~is_null & (col("rows") > 1)).alias("repeated_values"),
        F.count("value").alias("distinct_values"),
    )
    rule_values = rules.withColumn("value", explode(array_distinct("accepted")))
    accepted_counts = (
        rule_values.join(candidate_counts, [*join_keys, "value"], "left_semi")
        .groupBy("rule_id")
        .count()
    )

    test_kind = col("test_kind")
    failures = (
        when(test_kind == "not_null", col("null_rows"))
        .when(test_kind == "unique", col("repeated_values"))
        .otherwise(col("distinct_values") - coalesce_zero("count"))
    )
    failures = when(col("valid"), coalesce_zero(failures))
    status = when(failures == 0, "pass").when(failures > 0, "fail").otherwise("invalid")
    joined = rules.join(column_stats, join_keys, "left").join(
        accepted_counts, "rule_id", "left"
    )
    return joined.select("rule_id", status.alias("status"), failures.alias("failures"))


def _is_rule_applicable(model_name: str, model: DataFrame) -> Column:
    column = col("column_name")
    test_kind = col("test_kind")
    string_columns = [name for name, dtype in model.dtypes if dtype == "string"]
    is_generic_rule = test_kind.isin("not_null", "unique") & column.isin(model.columns)
    is_string_rule = (test_kind == "accepted_values") & column.isin(string_columns)
    return (col("model_name") == model_name) & (is_generic_rule | is_string_rule)


def _count_candidate_values(
    rules: DataFrame, models: Mapping[str, DataFrame]
) -> DataFrame:
    """Return row counts for the values that could fail one of the valid ``rules``."""
    # Valid rules reference existing columns, so this collects at most one row per model column.
    column_tests = (
        rules.groupBy("model_name", "column_name")
        .agg(collect_set("test_kind"))
        .collect()
    )
    count_dfs = [
        empty_frame(
            rules.sparkSession,
            build_schema(VALUE_COUNT_SCHEMA, model_name=StringType()),
        )
    ]
    for name, model in models.items():
        test_kinds = {
            column: tests
            for model_name, column, tests in column_tests
            if model_name == name
        }
        if not test_kinds:
            continue
        value_test_columns = [
            column for column in test_kinds if test_kinds[column] != ["not_null"]
        ]
        enum_columns = [
            column for column in test_kinds if "accepted_values" in test_kinds[column]
        ]
        is_null, column = col("value").isNull(), col("column_name")
        counts = value_counts(model, list(test_kinds)).filter(
            is_null | column.isin(value_test_columns)
        )
        candidates = counts.filter(
            is_null | (col("rows") > 1) | column.isin(enum_columns)
        )
        count_dfs.append(candidates.withColumn("model_name", lit(name)))
    return union_all(count_dfs)
