"""Statements and reports for sellers, finance and auditors."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import DAY, next_month
from tallyhouse.operators import entries, statements
from tallyhouse.operators.balances import daily_balances
from tallyhouse.operators.staging import stage_events
from tallyhouse.plans.reports import StatementMart
from tallyhouse.queries.common import (
    CREDIT,
    DEBIT,
    KNOWN_TYPES,
    SIGNED_AMOUNT,
    WITH_MART,
    WITH_STAGED,
    read_bookings,
    dates_sql,
    create_empty_warehouse,
)
from tallyhouse.sources.inputs import read_raw_days, read_raw_events


def monthly_statements(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 11, 1),
    end_date: date = date(2026, 2, 28),
) -> DataFrame:
    """Store and return monthly seller statements with balances and totals by event type.

    A seller gets a statement for every month since its first event, including inactive months. Each
    opening balance equals the previous closing balance. Unknown types are totalled as ``other``.
    """
    statement_mart = StatementMart(create_empty_warehouse(spark))
    statement_mart.issue(
        read_raw_days(spark, data_dir, None, next_month(end_date) - DAY),
        start_date,
        end_date,
    )
    return statement_mart.table.read()


MONTHLY_STATEMENTS_SQL = f"""{WITH_STAGED}, lines AS (
    SELECT seller_id, day AS month_start, {SIGNED_AMOUNT} AS net,
        CASE WHEN event_ts::DATE < day THEN 'earlier'
        WHEN event_type IN {KNOWN_TYPES} THEN event_type ELSE 'other' END AS kind
    FROM staged JOIN ({dates_sql("2025-11-01", "2026-02-01", "1 MONTH")})
        ON event_ts::DATE <= last_day(day)
)
SELECT seller_id, month_start, sum(if(kind = 'earlier', net, 0)) AS opening_balance,
    sum(if(kind = 'order', net, 0)) AS order_total,
    sum(if(kind = 'payout', net, 0)) AS payout_total,
    sum(if(kind = 'refund', net, 0)) AS refund_total, sum(if(kind = 'fee', net, 0)) AS fee_total,
    sum(if(kind = 'other', net, 0)) AS other_total,
    count(*) FILTER (kind <> 'earlier') AS event_count, sum(net) AS closing_balance
FROM lines GROUP BY ALL
"""


def marketplace_liability(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 11, 1),
    end_date: date = date(2026, 2, 28),
) -> DataFrame:
    """Return the marketplace's daily seller payables and receivables.

    The two are reported separately, as a balance sheet requires, each with its seller count.
    Seller balances are carried forward over inactive days.
    """
    balances_df = daily_balances(read_bookings(spark, data_dir, through=end_date))
    return statements.marketplace_liability(balances_df, start_date, end_date)


MARKETPLACE_LIABILITY_SQL = f"""{WITH_MART}, positions AS (
    SELECT day, seller_id, sum(net_change) AS balance
    FROM ({dates_sql("2025-11-01", "2026-02-28")}) LEFT JOIN mart ON dt <= day GROUP BY ALL
)
SELECT day AS dt,
    sum(if(balance > 0, balance, 0)) AS payable, count(*) FILTER (balance > 0) AS sellers_in_credit,
    sum(if(balance < 0, -balance, 0)) AS receivable,
    count(*) FILTER (balance < 0) AS sellers_in_debt
FROM positions GROUP BY day
"""


def flow_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flows into a cube by month, event type and source system.

    Dashboards can read any aggregation level without scanning events. ``rolled_up`` is a bitmask of
    the aggregated dimensions, which distinguishes a subtotal from a null value. Distinct seller
    counts are exact.
    """
    return statements.flow_cube(stage_events(read_raw_events(spark, data_dir)))


FLOW_CUBE_SQL = f"""{WITH_STAGED}
SELECT grouping(month_start, event_type, source_system)::INT AS rolled_up,
    month_start, event_type, source_system,
    count(*) AS event_count, count(DISTINCT seller_id) AS sellers,
    sum({CREDIT}) AS inflow, sum({DEBIT}) AS outflow, sum({SIGNED_AMOUNT}) AS net_change
FROM (SELECT *, date_trunc('month', event_ts)::DATE AS month_start FROM staged)
GROUP BY CUBE (month_start, event_type, source_system) HAVING count(*) > 0
"""


def seller_inflow_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by monthly inflow to measure concentration.

    Ties are broken by ascending seller ID. ``cumulative_share`` shows how many top sellers account
    for a given share of the month's inflow.
    """
    return statements.rank_sellers_by_inflow(read_bookings(spark, data_dir))


SELLER_INFLOW_RANKING_SQL = f"""{WITH_STAGED}
SELECT *, row_number() OVER ranks AS inflow_rank,
    inflow::DOUBLE / (sum(inflow) OVER whole)::DOUBLE AS inflow_share,
    (sum(inflow) OVER ranks)::DOUBLE / (sum(inflow) OVER whole)::DOUBLE AS cumulative_share
FROM (
    SELECT date_trunc('month', event_ts)::DATE AS month_start, seller_id,
        sum(signed_amount) AS inflow
    FROM staged WHERE signed_amount > 0 GROUP BY ALL
)
WINDOW whole AS (PARTITION BY month_start),
    ranks AS (PARTITION BY month_start ORDER BY inflow DESC, seller_id)
"""


def event_level_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller's running balance after each event.

    Entries are numbered by timestamp, then ID. ``overdraws`` flags an entry that takes the balance
    below zero, which daily balances can hide.
    """
    return entries.entry_balances(read_bookings(spark, data_dir))


EVENT_LEVEL_BALANCE_SQL = f"""{WITH_STAGED}
SELECT event_id, seller_id, event_ts, row_number() OVER account AS entry_no,
    sum({SIGNED_AMOUNT}) OVER account AS balance_after,
    balance_after < 0 AND balance_after - {SIGNED_AMOUNT} >= 0 AS overdraws
FROM staged WINDOW account AS (PARTITION BY seller_id ORDER BY event_ts, event_id)
"""


def payout_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each payout with the seller's earnings since the previous payout.

    Each payout closes a cycle, and events after the last payout form an open cycle. Compare
    ``paid`` with ``earned`` to find overpayments and underpayments.
    """
    return entries.payout_cycles(read_bookings(spark, data_dir))


PAYOUT_CYCLES_SQL = f"""{WITH_STAGED}, numbered AS (
    SELECT *, coalesce(event_type = 'payout', false) AS closes,
        1 + count(*) FILTER (event_type = 'payout') OVER (
            PARTITION BY seller_id ORDER BY event_ts, event_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cycle_no
    FROM staged
)
SELECT seller_id, cycle_no, min(event_ts) AS started_at, count(*) AS event_count,
    sum(if(closes, 0, {SIGNED_AMOUNT})) AS earned, max(event_id) FILTER (closes) AS payout_event_id,
    max(event_ts) FILTER (closes) AS paid_at, sum(-{SIGNED_AMOUNT}) FILTER (closes) AS paid,
    sum(sum({SIGNED_AMOUNT})) OVER (PARTITION BY seller_id ORDER BY cycle_no) AS balance_after
FROM numbered GROUP BY seller_id, cycle_no
"""


def outflow_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each outflow to the inflows that funded it, in FIFO order.

    Each row has the allocated amount and days held for one inflow-outflow pair. Negative
    ``days_held`` means the marketplace advanced the funds. A null inflow means the amount is still
    unfunded.
    """
    return entries.allocate_outflows_fifo(read_bookings(spark, data_dir))


OUTFLOW_FUNDING_SQL = f"""{WITH_STAGED}, stretches AS (
    SELECT seller_id, event_id, event_ts::DATE AS dt, signed_amount > 0 AS is_inflow,
        sum(abs(signed_amount)) OVER (
            PARTITION BY seller_id, is_inflow ORDER BY event_ts, event_id) AS high,
        high - abs(signed_amount) AS low
    FROM staged WHERE signed_amount <> 0
), inflows AS (FROM stretches WHERE is_inflow), outflows AS (FROM stretches WHERE NOT is_inflow)
SELECT o.seller_id, o.event_id AS outflow_event_id, i.event_id AS inflow_event_id,
    least(o.high, i.high) - greatest(o.low, i.low) AS allocated, (o.dt - i.dt)::INT AS days_held
FROM outflows o JOIN inflows i ON o.seller_id = i.seller_id AND i.low < o.high AND o.low < i.high
UNION ALL
SELECT seller_id, event_id, NULL, high - greatest(low, coalesce(funds, 0)), NULL
FROM outflows LEFT JOIN (SELECT seller_id, max(high) AS funds FROM inflows GROUP BY ALL)
USING (seller_id)
WHERE high > coalesce(funds, 0)
"""


def audit_sample(
    spark: SparkSession, data_dir: str, interval: Decimal = Decimal(25_000)
) -> DataFrame:
    """Draw a monetary-unit sample of the ledger, with one hit per ``interval`` of turnover.

    Larger events are more likely to be selected, and any event at least as large as the interval is
    always selected. Sampling is deterministic, so auditors can reproduce it.
    """
    return entries.sample_monetary_units(read_bookings(spark, data_dir), interval)


AUDIT_SAMPLE_SQL = f"""{WITH_STAGED}
SELECT *, ((cumulative_amount * 100)::HUGEINT // 2500000
    - ((cumulative_amount - abs({SIGNED_AMOUNT})) * 100)::HUGEINT // 2500000)::BIGINT AS hits
FROM (
    SELECT event_id, seller_id, event_ts, signed_amount,
        sum(abs({SIGNED_AMOUNT})) OVER (ORDER BY event_ts, event_id) AS cumulative_amount
    FROM staged
) WHERE hits > 0
"""
