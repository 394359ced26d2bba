"""Test queries on small synthetic inputs against results calculated by hand from their rules."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse import queries
from tallyhouse.functions.event_text import CSV_HEADER
from tallyhouse.sources.scratch import scratch_scope
from tests import awkward
from tests.support import at, csv_line, collect_dicts, event, new_session, running_ahead


def make_january_event(day, event_id, signed, **changes):
    """Create an event on the given day of January 2026."""
    return event(event_id, f"2026-01-{day:02}", signed=signed, **changes)


def make_daily_events(*amounts, **changes):
    """Create one event per amount on consecutive days, starting on 1 January."""
    prefix = changes.get("seller_id", "e")
    return [
        make_january_event(day, f"{prefix}{day}", amount, **changes)
        for day, amount in enumerate(amounts, start=1)
    ]


def make_case(columns, expected, raw_events=(), where="true", **tables):
    return {"raw_events": list(raw_events), **tables}, where, columns.split(), expected


def make_daily_summary_row(day, *measures):
    measures = [None if value is None else Decimal(value) for value in measures]
    return {
        "dt": date(2025, 10, day),
        "seller_id": "S1",
        **dict(zip(awkward.MEASURES, measures)),
    }


def export_lines(*rows):
    return [
        {
            "line_id": n,
            "export_name": "nightly",
            "file_name": "f",
            "line_no": n,
            "line_text": text,
        }
        for n, text in enumerate([CSV_HEADER, *map(csv_line, rows)], start=1)
    ]


LATE_ARRIVAL = {"loaded_at": at("2026-02-01")}
KEPT = event("kept", "2026-02-20")
GONE = event("gone", "2026-02-20", signed="3")

CASES = {
    "payout_cycles": make_case(
        "cycle_no event_count earned payout_event_id paid balance_after",
        ["1 3 30 e3 25 5", "2 1 0 e4 8 -3", "3 1 4 - - 1"],
        make_daily_events(10, 20, -25, -8, 4),
    ),
    "audit_sample": make_case(
        "event_id cumulative_amount hits",
        ["e2 25000 1", "e4 85000 2"],
        make_daily_events(24_999, -1, 0, 60_000, 14_999),
    ),
    "event_level_balance": make_case(
        "event_id entry_no balance_after overdraws",
        ["B 1 -1 True", "a 2 -3 False", "c 3 0 False", "d 4 -4 True"],
        [
            make_january_event(1, "a", -2),
            make_january_event(1, "B", -1),
            make_january_event(2, "c", 3),
            make_january_event(3, "d", -4),
        ],
    ),
    "balance_drawdown": make_case(
        "seller_id max_drawdown trough_dt peak_balance recovered_dt",
        ["S1 7 01-02 10 01-03", "down 5 01-01 0 -", "up 0 - - -"],
        make_daily_events(10, -7, 7, -7)
        + make_daily_events(-5, 4, seller_id="down")
        + make_daily_events(1, seller_id="up"),
    ),
    "negative_balance_spells": make_case(
        "start_dt recovered_dt days_negative lowest_balance lowest_dt",
        ["01-01 01-04 3 -3 01-02", "01-05 - 5 -1 01-05"],
        [
            *make_daily_events(-1, -2, 0, 3, -1),
            make_january_event(9, "last", 1, seller_id="S2"),
        ],
    ),
    "balance_restatements": make_case(
        "dt change_kind old_net new_net old_balance new_balance",
        [
            "01-02 flows 2 7 3 8",
            "01-03 carried 3 3 6 11",
            "01-04 added - 9 - 20",
            "01-05 removed 9 - 15 -",
        ],
        [
            *make_daily_events(1, 2, 3),
            make_january_event(2, "late", 5, **LATE_ARRIVAL),
            make_january_event(5, "moved", 9),
            make_january_event(4, "moved", 9, **LATE_ARRIVAL),
        ],
    ),
    "migration_event_diff": make_case(
        "event_id status differing_columns net_difference",
        [
            "moved changed event_ts,currency 0",
            "new only_staged - 10",
            "old only_legacy - -10",
        ],
        [
            *(event(event_id, "2025-11-30") for event_id in ("same", "new")),
            event("moved", "2025-12-01", currency=None),
            event("later", "2025-12-01"),
        ],
        legacy_events=[
            event(event_id, "2025-11-30") for event_id in ("same", "old", "moved")
        ],
    ),
    "layer_control_totals": make_case(
        "ds raw_rows invalid_rows duplicate_rows staged_rows invalid_net duplicate_net staged_net",
        ["- 1 1 0 0 10 0 0", "01-01 3 1 1 1 4 1 1", "01-02 1 0 1 0 0 2 0"],
        [
            *[make_january_event(1, "a", 1)] * 2,
            make_january_event(2, "a", 2),
            make_january_event(1, "b", 4, seller_id=""),
            event("c", None),
        ],
    ),
    "duplicate_conflicts": make_case(
        "event_id copies versions sellers event_days amount_spread differing_columns",
        ["a 3 2 1 2 5 event_ts,signed_amount"],
        [
            make_january_event(1, "a", 5),
            make_january_event(1, "a", 5),
            make_january_event(2, "a", 5, signed_amount=None),
        ]
        + [
            make_january_event(1, "b", 1),
            make_january_event(1, "b", 1, **LATE_ARRIVAL),
        ],
    ),
    "category_drift": make_case(
        "column_name found_value row_count sellers net_amount",
        ["direction - 1 0 2", "event_type Order 2 1 3"],
        [
            make_january_event(1, "a", 1, event_type="Order"),
            make_january_event(
                2, "b", 2, event_type="Order", direction=None, seller_id=""
            ),
            make_january_event(3, "c", 4),
        ],
    ),
    "arrival_lateness": make_case(
        "deliveries early_rows late_rows p50_seconds p95_seconds max_seconds",
        ["4 1 1 0 86401 86401"],
        [
            make_january_event(2, "a", 1, loaded_at=at(f"2026-01-{time}"))
            for time in ("01 23:59:59.5", "02", "03", "03 00:00:01")
        ],
    ),
    "marketplace_liability": make_case(
        "dt payable sellers_in_credit receivable sellers_in_debt",
        ["01-01 5 1 2 1", "01-02 0 0 2 1", "01-03 0 0 3 2", "12-31 0 0 0 0"],
        make_daily_events(5, -5, -1) + make_daily_events(-2, seller_id="idle"),
        where="dt BETWEEN '2025-12-31' AND '2026-01-03'",
    ),
    "flow_cube": make_case(
        "rolled_up event_type event_count sellers inflow outflow",
        ["5 - 1 1 0 3", "5 order 2 2 9 0", "7 - 3 2 9 3"],
        [
            make_january_event(1, "a", 5),
            make_january_event(1, "b", 4, seller_id="S2"),
            make_january_event(2, "c", -3, event_type=None),
        ],
        where="rolled_up IN (5, 7)",
    ),
    "balance_by_currency": make_case(
        "dt currency net_change running_balance",
        ["01-01 USD 1 1", "01-02 - 8 8", "01-02 USD 2 3", "01-02 usd 4 4"],
        [
            *make_daily_events(1, 2),
            make_january_event(2, "a", 4, currency="usd"),
            make_january_event(2, "b", 8, currency=None),
        ],
    ),
    "seller_inflow_ranking": make_case(
        "seller_id inflow inflow_rank inflow_share cumulative_share",
        ["B 1 2 0.25 0.75", "a 1 3 0.25 1", "c 2 1 0.5 0.5"],
        [
            make_january_event(1, event_id, amount, seller_id=event_id[0])
            for event_id, amount in dict(a=1, B=1, c=2, c2=-9, d=-1).items()
        ],
    ),
    "calendar_balances": make_case(
        "dt has_events net_change running_balance",
        [
            "02-25 True 10 10",
            "02-26 False 0 10",
            "02-27 True 10 20",
            "02-28 False 0 20",
        ],
        [event("a", "2026-02-25"), event("b", "2026-02-27"), event("c", "2026-03-01")],
    ),
    "unusual_seller_days": make_case(
        "seller_id dt median_net median_deviation score",
        ["S1 01-14 2 1 11"],
        make_daily_events(*[1, 2, 3] * 4, 12, 13)
        + make_daily_events(*[1, 2, 3] * 4, 99, seller_id="brief"),
    ),
    "quality_incidents": make_case(
        "check_name first_day last_day failed_rows worst_day still_open",
        [
            "amount_within_range 01-01 01-02 2 01-01 False",
            "amount_within_range 01-04 01-04 1 01-04 True",
        ],
        [make_january_event(day, "a", 10_001) for day in (1, 2, 4)],
    ),
    "reload_preview": make_case(
        "ds unchanged_rows added_rows removed_rows net_effect",
        ["02-20 1 2 1 17"],
        [KEPT, GONE],
        where="needs_reload",
        export_lines=export_lines(KEPT, KEPT, KEPT),
    ),
    "stored_mart_violations": make_case(
        "dt test_name difference",
        [
            "10-02 balance_reconciles 0.02",
            "10-03 balance_continues 1",
            "10-03 flows_non_negative -",
            "10-03 not_null_inflow -",
        ],
        legacy_balances=[
            make_daily_summary_row(1, "5", "0", "5.01", "5"),
            make_daily_summary_row(2, "1", "1", "0.02", "5.02"),
            make_daily_summary_row(3, None, "-1", "1", "7.02"),
        ],
    ),
    "column_profile": make_case(
        "column_name total_rows null_rows distinct_values top_value_rows empty_rows max_length",
        ["amount 4 0 1 4 - -", "seller_id 4 1 2 2 1 2"],
        [event(seller=name) for name in ("😀é", "😀é", "", None)],
        where="column_name IN ('seller_id', 'amount')",
    ),
    "derive_signed_amounts": make_case(
        "event_id expected_direction expected_signed_amount direction_agrees amount_agrees",
        ["a out -5 False False", "b in 5 True False", "c - - - -"],
        [
            make_january_event(1, "a", 5, event_type="fee"),
            make_january_event(1, "b", 5, signed_amount=None),
            make_january_event(1, "c", 5, event_type="gift"),
        ],
    ),
    "balance_from_openings": make_case(
        "dt window_start running_balance",
        ["01-01 - 1", "01-02 01-02 102", "01-03 01-02 106", "01-04 01-04 8"],
        make_daily_events(1, 2, 4, 8),
        opening_balances=[
            {
                "seller_id": "S1",
                "window_start": date(2026, 1, day),
                "opening_balance": Decimal(n),
            }
            for day, n in ((2, 100), (4, 0))
        ],
    ),
    "legacy_null_counts": make_case(
        "null_event_id null_event_ts null_seller_id",
        ["2 1 0"],
        [event(None, None), event(None), event("", seller="")],
    ),
    "legacy_duplicate_keys": make_case(
        "event_id copies",
        ["- 2", "a 3"],
        map(event, [None, None, "a", "a", "a", "A", ""]),
    ),
    "legacy_amount_sanity": make_case(
        "event_id",
        ["b", "b"],
        [
            make_january_event(1, "a", 1_000_000),
            *[make_january_event(1, "b", "-1000000.01")] * 2,
            event(amount=-9_000_000),
        ],
    ),
}


def written(value):
    """Format a value to match CASES: null as "-", dates as MM-DD, numbers without zero padding."""
    if isinstance(value, date | datetime):
        return f"{value:%m-%d}"
    if isinstance(value, Decimal | float):
        return f"{float(value):g}"
    return "-" if value is None else str(value)


@pytest.fixture(scope="module")
def results(request, session, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_query(name):
        tables, where, columns, _ = CASES[name]
        spark = new_session(session, {})
        (root / name).mkdir()
        with scratch_scope(spark):
            df = queries.get_queries_by_name()[name](
                spark, awkward.write_tables(root / name, tables)
            )
            return collect_dicts(df.filter(where).select(columns))

    with running_ahead(request, run_query) as get_result:
        yield get_result


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_calculated_result(results, name):
    lines = [" ".join(map(written, row.values())) for row in results(name=name)]
    assert sorted(lines) == CASES[name][-1]
