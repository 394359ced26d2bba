"""Seller credit risk features and metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import exposure, features
from tallyhouse.operators.balances import daily_balances, daily_flows
from tallyhouse.plans.reports import FeatureMart
from tallyhouse.queries.common import (
    DEDUP_ORDER,
    CREDIT,
    DEBIT,
    IS_VALID,
    SIGNED_AMOUNT,
    WITH_MART,
    WITH_STAGED,
    read_bookings,
    create_empty_warehouse,
)
from tallyhouse.sources.inputs import read_raw_events, read_table


def rolling_seller_features(
    spark: SparkSession, data_dir: str, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Store and return rolling-window features for each seller.

    Each active day has the flows over its trailing calendar-day windows, the refund share and the
    balance. No feature looks ahead, so they are suitable for model training.
    """
    feature_mart = FeatureMart(create_empty_warehouse(spark), window_days)
    feature_mart.rebuild(read_raw_events(spark, data_dir))
    return feature_mart.table.read()


ROLLING_SELLER_FEATURES_SQL = f"""{WITH_MART}
SELECT seller_id, dt,
    sum(inflow) OVER week AS inflow_7d, sum(outflow) OVER week AS outflow_7d,
    sum(net_change) OVER week AS net_7d,
    sum(inflow) OVER month AS inflow_30d, sum(outflow) OVER month AS outflow_30d,
    sum(net_change) OVER month AS net_30d, count(*) OVER month AS active_days_30d,
    sum(refunds) OVER month / sum(events) OVER month AS refund_share_30d, running_balance
FROM mart JOIN (
    SELECT seller_id, event_ts::DATE AS dt, count(*) AS events,
        count(*) FILTER (event_type = 'refund') AS refunds
    FROM staged GROUP BY ALL
) USING (seller_id, dt)
WINDOW week AS (PARTITION BY seller_id ORDER BY dt RANGE INTERVAL 6 DAYS PRECEDING),
    month AS (PARTITION BY seller_id ORDER BY dt RANGE INTERVAL 29 DAYS PRECEDING)
"""


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time seller features for each credit review.

    Only rows loaded before the review date are used, including those later superseded by a
    duplicate. This prevents future data from leaking into model training.
    """
    reviews_df = read_table(spark, data_dir, "risk_labels").select(
        "label_id", "seller_id", "as_of"
    )
    return features.add_point_in_time_features(
        reviews_df, read_raw_events(spark, data_dir)
    )


POINT_IN_TIME_FEATURES_SQL = f"""
WITH known AS (
    SELECT *, as_of - event_ts::DATE AS age
    FROM raw_events JOIN (SELECT DISTINCT as_of FROM risk_labels)
        ON event_ts::DATE < as_of AND loaded_at::DATE < as_of
    WHERE {IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY as_of, event_id ORDER BY {DEDUP_ORDER}) = 1
)
SELECT label_id, seller_id, as_of, sum({SIGNED_AMOUNT}) AS balance,
    count(*) FILTER (age <= 30) AS events_30d,
    count(*) FILTER (age <= 30 AND event_type = 'refund') AS refunds_30d,
    sum(if(age <= 30, {CREDIT}, 0)) AS inflow_30d, sum(if(age <= 30, {DEBIT}, 0)) AS outflow_30d,
    min(age)::INT AS idle_days
FROM risk_labels LEFT JOIN known USING (seller_id, as_of) GROUP BY ALL
"""


def negative_balance_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each seller's negative balance periods, with the lowest balance and recovery date.

    Used for debt collection. Periods include inactive days, and ``recovered_dt`` is null while a
    period is still open.
    """
    return exposure.find_negative_balance_periods(
        daily_balances(read_bookings(spark, data_dir))
    )


NEGATIVE_BALANCE_SPELLS_SQL = f"""{WITH_MART}, days AS (
    SELECT *, min(dt) FILTER (running_balance >= 0) OVER (
        PARTITION BY seller_id ORDER BY dt DESC) AS recovered_dt
    FROM mart
)
SELECT seller_id, min(dt) AS start_dt, recovered_dt,
    (coalesce(recovered_dt, (SELECT max(dt) + 1 FROM mart)) - min(dt))::INT AS days_negative,
    min(running_balance) AS lowest_balance, first(dt ORDER BY running_balance, dt) AS lowest_dt
FROM days WHERE running_balance < 0 GROUP BY seller_id, recovered_dt
"""


def balance_aging(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2026, 2, 28)
) -> DataFrame:
    """Split each seller's balance into aging buckets, settling the oldest amounts first.

    The buckets sum to the balance and share its sign. Aged receivables are candidates for bad debt
    provisions, and aged payables for payout.
    """
    return exposure.compute_balance_aging(
        read_bookings(spark, data_dir, through=as_of_date), as_of_date
    )


BALANCE_AGING_SQL = f"""{WITH_STAGED}, events AS (
    SELECT seller_id, DATE '2026-02-28' - event_ts::DATE AS age, {CREDIT} AS credit,
        {DEBIT} AS debit,
        sum(credit) OVER account AS credits_so_far, sum(debit) OVER account AS debits_so_far,
        sum(credit) OVER seller AS credits, sum(debit) OVER seller AS debits
    FROM staged WHERE age >= 0
    WINDOW seller AS (PARTITION BY seller_id),
        account AS (PARTITION BY seller_id ORDER BY event_ts, event_id)
), remainders AS (
    SELECT *, least(credit, greatest(credits_so_far - debits, 0))
        - least(debit, greatest(debits_so_far - credits, 0)) AS rest
    FROM events
)
SELECT seller_id, sum(credit) - sum(debit) AS balance, sum(if(age <= 7, rest, 0)) AS age_0_7,
    sum(if(age BETWEEN 8 AND 30, rest, 0)) AS age_8_30,
    sum(if(age BETWEEN 31 AND 90, rest, 0)) AS age_31_90, sum(if(age > 90, rest, 0)) AS age_over_90
FROM remainders GROUP BY seller_id
"""


def balance_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's maximum balance drawdown, used to size reserves.

    Drawdowns are measured on daily balances, with the peak floored at zero. The trough, peak and
    recovery columns are null for sellers with no drawdown.
    """
    return exposure.compute_max_drawdowns(
        daily_balances(read_bookings(spark, data_dir))
    )


BALANCE_DRAWDOWN_SQL = f"""{WITH_MART}, falls AS (
    SELECT seller_id, dt,
        greatest(max(running_balance) OVER (PARTITION BY seller_id ORDER BY dt), 0) AS peak,
        peak - running_balance AS fall
    FROM mart
), troughs AS (
    FROM falls QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY fall DESC, dt) = 1
)
SELECT seller_id, fall AS max_drawdown, if(fall > 0, dt, NULL) AS trough_dt,
    if(fall > 0, peak, NULL) AS peak_balance,
    (SELECT min(m.dt) FROM mart m WHERE m.seller_id = t.seller_id AND m.dt > t.dt
        AND m.running_balance >= t.peak AND t.fall > 0) AS recovered_dt
FROM troughs t
"""


def unusual_seller_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose net change is an outlier for that seller.

    A fixed threshold would be too loose for small sellers and too strict for large ones. The
    baseline is the seller's median over at least 14 active days, which is robust to outliers.
    """
    return exposure.find_outlier_days(daily_flows(read_bookings(spark, data_dir)))


UNUSUAL_SELLER_DAYS_SQL = f"""{WITH_MART}, medians AS (
    SELECT seller_id, list_sort(list(net_change))[(count(*) + 1) // 2] AS median_net
    FROM mart GROUP BY seller_id HAVING count(*) >= 14
), spreads AS (
    SELECT seller_id, median_net,
        list_sort(list(abs(net_change - median_net)))[(count(*) + 1) // 2] AS median_deviation
    FROM mart JOIN medians USING (seller_id) GROUP BY seller_id, median_net
)
SELECT seller_id, dt, net_change, median_net, median_deviation,
    (net_change - median_net)::DOUBLE / median_deviation::DOUBLE AS score
FROM mart JOIN spreads USING (seller_id)
WHERE median_deviation > 0 AND abs(net_change - median_net) > 10 * median_deviation
"""
