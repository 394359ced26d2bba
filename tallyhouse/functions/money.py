"""Exact monetary aggregates. An amount's sign sets its flow direction, and null counts as 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, try_divide, when

from tallyhouse.schema import TOTAL_TYPE


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def credit(signed_amount: Column | str = "signed_amount") -> Column:
    """Return the inflow: the amount if it is positive, otherwise 0."""
    return greatest(signed_amount, lit(0))


def debit(signed_amount: Column | str = "signed_amount") -> Column:
    """Return the outflow: the absolute value of the amount if it is negative, otherwise 0."""
    return -least(signed_amount, lit(0))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 if there are none."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce_zero(F.sum(amount if where is None else when(where, amount))).cast(
        TOTAL_TYPE
    )


def flow_totals(signed_amount: Column | str = "signed_amount") -> list[Column]:
    """Return the inflow, outflow and net_change aggregates. Spark computes only two sums."""
    inflow = total(credit(signed_amount))
    outflow = total(debit(signed_amount))
    return [
        inflow.alias("inflow"),
        outflow.alias("outflow"),
        (inflow - outflow).alias("net_change"),
    ]


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0.

    Dividing high-precision decimals directly would keep only six decimal places.
    """
    numerator, denominator = (
        col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
