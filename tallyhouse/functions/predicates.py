"""Row-level event predicates shared by the quality gate, staging layer and streaming jobs."""

from collections.abc import Iterable, Mapping
from decimal import Decimal
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, concat_ws, lit, regexp_replace, when

from tallyhouse.schema import DIRECTIONS, EVENT_TYPES, MAX_AMOUNT, REQUIRED_COLUMNS

_DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def is_bookable() -> Column:
    """Check that a row has the seller id and timestamp required to update a balance."""
    seller_id = col("seller_id")
    return col("event_ts").isNotNull() & seller_id.isNotNull() & (seller_id != "")


def is_stageable() -> Column:
    """Check that a row is valid for staging. Unlike the quality gate, allow an empty event id."""
    return col("event_id").isNotNull() & is_bookable()


def is_type(event_type: str) -> Column:
    return col("event_type").eqNullSafe(event_type)


def is_not_in(column: str, allowed: Iterable[str]) -> Column:
    """Check whether a value is null or not in ``allowed``."""
    return col(column).isNull() | ~col(column).isin(*allowed)


def has_unknown_category() -> Column:
    return is_not_in("event_type", EVENT_TYPES) | is_not_in("direction", DIRECTIONS)


def lacks_required_field(dtypes: Mapping[str, str]) -> Column:
    """Check whether any required field is null or empty, given the DataFrame's ``dtypes``."""
    return any_of(
        (
            col(name).isNull() | (col(name) == "")
            if dtypes[name] == "string"
            else col(name).isNull()
        )
        for name in REQUIRED_COLUMNS
    )


def is_implausible(amount: str, limit: Decimal = MAX_AMOUNT) -> Column:
    """Check whether a numeric amount is null or its absolute value exceeds ``limit``."""
    return col(amount).isNull() | (F.abs(amount) > lit(limit))


def is_implausible_text(amount: str, limit: Decimal = MAX_AMOUNT) -> Column:
    """Check whether a string is not a valid decimal or its absolute value exceeds ``limit``.

    Supports any number of digits. Comparing as a double is sufficient unless the value rounds to
    the limit itself. In that case, it exceeds the limit if the limit's significant digits are a
    proper prefix of its own.
    """
    magnitude = F.abs(col(amount).try_cast("double"))
    digits = btrim(regexp_replace(amount, r"[eE].*|[^0-9]", ""), lit("0"))
    limit_digits = "".join(map(str, Decimal(limit).as_tuple().digits)).strip("0")
    has_extra_digits = digits.startswith(limit_digits) & (digits != limit_digits)
    exceeds_limit = (magnitude > float(limit)) | (
        (magnitude == float(limit)) & has_extra_digits
    )
    return when(col(amount).rlike(_DECIMAL_NUMBER), exceeds_limit).otherwise(True)


def is_above_rate(error_count: Column, row_count: Column, rate: Decimal) -> Column:
    """Check whether the error rate exceeds ``rate``, using exact arithmetic."""
    return error_count > row_count * lit(rate)
