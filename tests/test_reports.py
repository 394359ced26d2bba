"""Tests that reruns clear stale report data and failed runs preserve existing reports."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tallyhouse.operators.quality import find_incidents
from tallyhouse.plans.monitoring import get_metrics_table, record_quality_metrics
from tallyhouse.plans.reports import SellerActivitySketches, StatementMart
from tallyhouse.plans.transforms import close_months, get_monthly_openings_table
from tests.support import event, create_df, june, values


@pytest.mark.parametrize("days", [None, [june(2)]])
def test_refreshing_emptied_day_clears_metrics_incident_and_sketch(
    spark, warehouse, days
):
    metrics_table = get_metrics_table(warehouse)
    sketches = SellerActivitySketches(warehouse)

    def refresh_reports(days):
        raw_df = warehouse.raw.read_partitions(days) if days else warehouse.raw.read()
        record_quality_metrics(warehouse, raw_df, days=days)
        sketches.record(raw_df, days)

    warehouse.replace_raw(
        create_df(spark, [event("a"), *[event("b", "2026-06-02")] * 2])
    )
    refresh_reports(None)
    assert values(find_incidents(metrics_table.read()), "still_open") == [True]
    warehouse.replace_raw_days(create_df(spark, []), [june(2)])
    refresh_reports(days)
    assert (
        values(metrics_table.read(), "ds")
        == values(sketches.table.read(), "dt")
        == [june(1)]
    )
    assert find_incidents(metrics_table.read()).isEmpty()


def test_failed_rerun_preserves_statements_and_opening_balances(spark, warehouse):
    raw_df = create_df(spark, [event()]).repartition(1)
    failing_df = raw_df.withColumn(
        "amount", when(col("amount") > 0, raise_error("stop")).otherwise(0)
    )
    statements = StatementMart(warehouse)
    for publish in (statements.issue, lambda *args: close_months(warehouse, *args)):
        publish(raw_df, june(1), june(1))
        with pytest.raises(PySparkException, match="stop"):
            publish(failing_df, june(1), june(1))
    assert values(statements.table.read(), "month_start", "closing_balance") == [
        (june(1), 10)
    ]
    opening_balances_df = get_monthly_openings_table(warehouse).read()
    assert values(opening_balances_df, "window_start", "opening_balance") == [
        (date(2026, 7, 1), 10)
    ]
