import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.predicates import is_implausible_text
from tallyhouse.operators.quality import Gate, QualityGateError, RowCheck
from tallyhouse.schema import EVENT_TEXT_SCHEMA
from tests.support import format_event_fields, event, create_df, values


@pytest.fixture(params=["typed", "text"])
def rows_of(request, spark):
    if request.param == "typed":
        return lambda *rows: create_df(spark, list(rows))
    return lambda *rows: create_df(
        spark, [format_event_fields(row) for row in rows], EVENT_TEXT_SCHEMA
    )


def failures(report):
    return {
        check.check_name: check.failed_rows
        for check in report.checks
        if not check.passed
    }


def test_valid_rows_pass(rows_of):
    report = Gate().enforce(
        rows_of(event("a"), event("b", signed="-1.00", event_type="fee"))
    )
    assert (report.total_rows, report.blocking, failures(report)) == (2, False, {})


def test_empty_input_passes(rows_of):
    report = Gate().enforce(rows_of())
    assert (report.total_rows, len(report.checks), failures(report)) == (0, 5, {})


def test_empty_seller_id_fails_required_fields_check(rows_of):
    report = Gate().report(rows_of(event("a"), event("b", seller="")))
    assert failures(report) == {"required_fields_not_null": 1, "error_row_rate": 0}


def test_all_rows_with_duplicate_id_fail_uniqueness_check(rows_of):
    report = Gate().report(rows_of(event("a"), event("a", seller="S2"), event("b")))
    assert failures(report)["unique_event_id"] == 2


def test_null_ids_fail_two_checks_so_error_rate_can_exceed_100_percent(rows_of):
    report = Gate().report(rows_of(event(None), event(None)))
    assert report.error_count == 4
    assert "200.00%" in report.checks[-1].details


def test_amount_limit_is_inclusive(rows_of):
    amounts = ["10000.00", "10000.01", "-10000.01", "999999.99"]
    rows = [event(text, amount=Decimal(text)) for text in amounts] + [
        event(amount=None)
    ]
    assert failures(Gate().report(rows_of(*rows)))["amount_within_range"] == 4
    lenient_gate = Gate(max_amount=Decimal(10**6))
    assert failures(lenient_gate.report(rows_of(*rows)))["amount_within_range"] == 1


def test_unknown_categories_only_warn(rows_of):
    report = Gate().enforce(
        rows_of(event("a", event_type="chargeback"), event("b", direction=None))
    )
    assert failures(report) == {"categorical_domains": 2}
    assert "[FAIL (warning)] categorical_domains" in report.summary()


def test_enforce_raises_with_report_summary(rows_of):
    with pytest.raises(
        QualityGateError, match=r"\[FAIL \(error\)\] unique_event_id: 4 rows"
    ) as exc_info:
        Gate().enforce(rows_of(*[event()] * 4))
    assert "error_row_rate" in failures(exc_info.value.report)


@pytest.mark.parametrize("rows, passes", [(50, True), (49, False)])
def test_error_rate_limit_is_inclusive(spark, rows, passes):
    events = [event(f"e{n}", seller="S1" if n else None) for n in range(rows)]
    report = Gate().report(create_df(spark, events))
    assert report.checks[-1].passed is passes
    assert report.blocking


def test_report_summarizes_mixed_valid_and_invalid_rows(rows_of):
    valid_rows = [event(f"e{n}") for n in range(670)]
    missing_seller_rows = [event(f"s{n}", seller="") for n in range(3)]
    over_limit_rows = [event(f"h{n}", signed="999999.99") for n in range(5)]
    report = Gate().report(
        rows_of(*valid_rows, *valid_rows[:5], *missing_seller_rows, *over_limit_rows)
    )

    assert [check.failed_rows for check in report.checks] == [3, 10, 5, 0, 0]
    heading, *lines = report.summary().splitlines()
    assert heading == "DQ report: 683 rows checked"
    assert lines[3].startswith("  [OK] categorical_domains")
    assert "2.64%" in lines[4]
    document = json.loads(json.dumps(report.document()))
    assert (document["total_rows"], document["blocking"], len(document["checks"])) == (
        683,
        True,
        5,
    )


def test_extra_checks_are_included_in_report_and_error_rate(spark):
    has_wrong_sign = (col("direction") == "out") & (col("signed_amount") > 0)
    gate = Gate(
        extra_checks=[RowCheck("wrong_sign", has_wrong_sign, "outflows are positive")]
    )
    report = gate.report(create_df(spark, [event("a"), event("b", direction="out")]))
    assert failures(report) == {"wrong_sign": 1, "error_row_rate": 0}


@pytest.mark.parametrize("limit", ["10000", "250.5", "0"])
def test_text_amounts_are_compared_without_rounding(spark, limit):
    epsilon_digits = "0" * 40 + "1"
    texts = [
        "0",
        "-0.0e5",
        "1e-999",
        "250.5",
        f"250.5{epsilon_digits}",
        f"2505{epsilon_digits}e-42",
    ]
    texts += ["250.4" + "9" * 40]
    texts += [
        "10000.004",
        f"-1.{epsilon_digits}E4",
        "0010000.000",
        ".1e5",
        "9" * 400,
        "9999." + "9" * 40,
    ]
    df = create_df(spark, [{"amount": text} for text in texts], EVENT_TEXT_SCHEMA)
    over_limit_amounts = values(
        df.filter(is_implausible_text("amount", Decimal(limit))), "amount"
    )
    assert over_limit_amounts == sorted(
        text for text in texts if Decimal(text).copy_abs() > Decimal(limit)
    )
