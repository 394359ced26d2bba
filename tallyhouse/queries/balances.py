"""The daily balance mart and its variants."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import DAY, next_month
from tallyhouse.operators import balances, statements
from tallyhouse.plans.transforms import (
    ValidatedMart,
    close_months,
    get_monthly_openings_table,
)
from tallyhouse.queries.common import (
    EVENT_COLUMNS_SQL,
    SIGNED_AMOUNT,
    WITH_MART,
    WITH_STAGED,
    read_bookings,
    dates_sql,
    create_empty_warehouse,
    mart_sql,
    staged_sql,
)
from tallyhouse.sources.inputs import read_raw_days, read_raw_events, read_table


def daily_balance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of inflow, outflow, net change and running balance per seller and day.

    Financial reporting reads this table. It is rebuilt from all staged events and replaced
    atomically. Amounts are classified as inflow or outflow by sign and summed across currencies.
    Days without events have no row.
    """
    mart = create_empty_warehouse(spark).mart
    mart.replace(balances.daily_balances(read_bookings(spark, data_dir)))
    return mart.read()


DAILY_BALANCE_MART_SQL = f"{WITH_MART} FROM mart"


def balance_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily balances per seller and currency.

    Unlike the main mart, which sums across currencies, this treats each currency (including null)
    as a separate account. No currency conversion is applied.
    """
    return balances.daily_balances(
        read_bookings(spark, data_dir), account=["seller_id", "currency"]
    )


BALANCE_BY_CURRENCY_SQL = f"{WITH_STAGED} {mart_sql('staged', 'seller_id, currency')}"


def guarded_balance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the balance mart, quarantining events with null or out-of-range amounts.

    A day that fails the quality gate stays in the raw table and reaches the main mart on the next
    run. This mart excludes the invalid amounts and reports the quarantined total per seller and day.
    """
    validated_mart = ValidatedMart(create_empty_warehouse(spark))
    validated_mart.rebuild(read_raw_events(spark, data_dir))
    return validated_mart.mart.read()


GUARDED_BALANCE_MART_SQL = f"""{WITH_STAGED}, judged AS (
    SELECT *, NOT coalesce(abs(amount) <= 10000 AND abs(signed_amount) <= 10000, false) AS held
    FROM staged
), trusted AS (
    SELECT event_ts, seller_id, if(held, 0, signed_amount) AS signed_amount FROM judged
)
FROM ({mart_sql("trusted")}) JOIN (
    SELECT event_ts::DATE AS dt, seller_id, count(*) FILTER (held) AS held_events,
        sum(if(held, {SIGNED_AMOUNT}, 0)) AS held_amount
    FROM judged GROUP BY ALL
) USING (dt, seller_id)
"""


def balance_from_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running balances starting from approved opening balances instead of zero.

    This supports sellers migrated from another ledger. Each opening balance resets the running
    balance, and ``window_start`` identifies the opening balance that applies to each day.
    """
    daily_flows_df = balances.daily_flows(read_bookings(spark, data_dir))
    openings_df = read_table(spark, data_dir, "opening_balances")
    balances_df = balances.balances_from_openings(daily_flows_df, openings_df)
    return balances_df.select(
        "seller_id", "dt", "window_start", "net_change", "running_balance"
    )


BALANCE_FROM_OPENINGS_SQL = f"""{WITH_MART}
SELECT m.seller_id, dt, window_start, net_change, coalesce(opening_balance, 0)
    + sum(net_change) OVER (PARTITION BY m.seller_id, window_start ORDER BY dt) AS running_balance
FROM mart m ASOF LEFT JOIN opening_balances o ON m.seller_id = o.seller_id AND dt >= window_start
"""


def opening_balance_snapshots(
    spark: SparkSession,
    data_dir: str,
    start_month: date = date(2025, 11, 1),
    end_month: date = date(2026, 2, 1),
) -> DataFrame:
    """Close each month in the range and return the resulting opening balance snapshots.

    Each snapshot includes every seller with an earlier event, even inactive ones, so downstream
    jobs can start from a snapshot without scanning the full history.
    """
    warehouse = create_empty_warehouse(spark)
    raw_df = read_raw_days(spark, data_dir, None, next_month(end_month) - DAY)
    close_months(warehouse, raw_df, start_month, end_month)
    return get_monthly_openings_table(warehouse).read()


OPENING_BALANCE_SNAPSHOTS_SQL = f"""{WITH_STAGED}
SELECT day AS window_start, seller_id, sum({SIGNED_AMOUNT}) AS opening_balance, count(*) AS events_before,
    max(event_ts)::DATE AS last_dt
FROM staged JOIN ({dates_sql("2025-12-01", "2026-03-01", "1 MONTH")}) ON event_ts::DATE < day
GROUP BY ALL
"""


def balance_restatements(
    spark: SparkSession, data_dir: str, closed_on: date = date(2026, 2, 1)
) -> DataFrame:
    """Find published daily balances changed by rows that arrived after the period close.

    Each changed seller-day is classified as ``added``, ``removed``, ``flows`` (inflow or outflow
    changed) or ``carried`` (only the running balance changed, due to an earlier day). Finance uses
    these to correct its reports.
    """
    return balances.restatements(read_raw_events(spark, data_dir), closed_on)


BALANCE_RESTATEMENTS_SQL = f"""{WITH_MART},
early AS (SELECT {EVENT_COLUMNS_SQL} FROM raw_events WHERE loaded_at < '2026-02-01'),
early_staged AS ({staged_sql("early")}), published AS ({mart_sql("early_staged")})
SELECT seller_id, dt, CASE
        WHEN o.inflow IS NULL THEN 'added' WHEN n.inflow IS NULL THEN 'removed'
        WHEN o.inflow <> n.inflow OR o.outflow <> n.outflow THEN 'flows'
        WHEN o.running_balance <> n.running_balance THEN 'carried' END AS change_kind,
    o.net_change AS old_net, n.net_change AS new_net,
    o.running_balance AS old_balance, n.running_balance AS new_balance
FROM published o FULL JOIN mart n USING (seller_id, dt)
WHERE dt < '2026-02-01' AND change_kind IS NOT NULL
"""


def balances_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2026, 1, 31)
) -> DataFrame:
    """Return each seller's balance, idle days and last payout as of a reporting date.

    The cutoff uses event time, so late-arriving rows are included. Use
    ``point_in_time_features`` to see only the data available at the time.
    """
    return statements.balances_as_of(read_bookings(spark, data_dir, through=day), day)


BALANCES_AS_OF_SQL = f"""{WITH_STAGED}, events AS (FROM staged WHERE event_ts < '2026-02-01')
FROM (
    SELECT seller_id, sum({SIGNED_AMOUNT}) AS balance, max(event_ts)::DATE AS last_dt,
        (DATE '2026-01-31' - last_dt)::INT AS idle_days
    FROM events GROUP BY seller_id
) LEFT JOIN (
    SELECT seller_id, event_ts AS last_payout_ts, amount AS last_payout_amount
    FROM events WHERE event_type = 'payout'
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY event_ts DESC, event_id DESC) = 1
) USING (seller_id)
"""


def calendar_balances(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 11, 1),
    end_date: date = date(2026, 2, 28),
) -> DataFrame:
    """Return a balance per seller and calendar day, forward-filling days without events.

    Each seller's rows start at its first event. Charts and date joins can use the result without
    looking up the last active day.
    """
    daily_balances_df = balances.daily_balances(
        read_bookings(spark, data_dir, through=end_date)
    )
    return balances.calendar_balances(daily_balances_df, start_date, end_date)


CALENDAR_BALANCES_SQL = f"""{WITH_MART}
SELECT seller_id, day AS dt, bool_or(mart.dt = day) AS has_events,
    sum(if(mart.dt = day, mart.net_change, 0)) AS net_change,
    sum(mart.net_change) AS running_balance
FROM mart JOIN ({dates_sql("2025-11-01", "2026-02-28")}) ON mart.dt <= day
GROUP BY seller_id, day
"""
