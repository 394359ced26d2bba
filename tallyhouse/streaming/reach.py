"""Lookback filters that limit a batch's scan of a seller table partitioned by month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyhouse.frames import sql_string_literal
from tallyhouse.sources.tables import MONTH, month_column

# Maximum number of seller ids in an IN filter pushed down to the Parquet scan.
NAMED_SELLERS = 256


def build_lookback_filters(sellers: DataFrame) -> list[Column]:
    """Return disjoint filters that together cover each seller's rows from its ``since`` onward.

    Recent partitions are read in full. Older ones are filtered by id to the sellers with the
    longest lookback, which skips other row groups, so one very late row does not force a full scan.
    """
    start_months = sellers.select("seller_id", month_column(sellers, "since"))
    oldest_rows = start_months.orderBy(MONTH, "seller_id").take(NAMED_SELLERS + 1)
    if not oldest_rows:
        return [lit(False)]
    month = col(MONTH)
    min_month = oldest_rows[0][MONTH]
    cutoff_month = oldest_rows[-1][MONTH] if len(oldest_rows) > NAMED_SELLERS else None
    is_fully_read = month.isNull() | (
        month >= lit(cutoff_month) if cutoff_month else lit(False)
    )
    id_literals = [
        sql_string_literal(row["seller_id"])
        for row in oldest_rows
        if row[MONTH] != cutoff_month
    ]
    if not id_literals:
        return [is_fully_read]
    is_listed_seller = expr(f"seller_id IN ({', '.join(id_literals)})")
    return [
        is_fully_read,
        ~is_fully_read & (month >= lit(min_month)) & is_listed_seller,
    ]
