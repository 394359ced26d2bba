"""Ledger table schemas and business constants shared by all layers."""

from decimal import Decimal

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Supported event types and the direction in which each moves a seller's balance.
DIRECTION_BY_EVENT_TYPE = {
    "order": "in",
    "payout": "out",
    "refund": "out",
    "fee": "out",
}
EVENT_TYPES = tuple(DIRECTION_BY_EVENT_TYPE)
DIRECTIONS = ("in", "out")

# Data quality rules: required columns, maximum plausible amount, maximum error rate, rounding
# tolerance for reconciliation, and the legacy warehouse's higher amount limit.
REQUIRED_COLUMNS = ("event_id", "event_ts", "seller_id")
MAX_AMOUNT = Decimal("10000")
MAX_ERROR_RATE = Decimal("0.02")
RECONCILIATION_TOLERANCE = Decimal("0.01")
LEGACY_MAX_AMOUNT = Decimal("1000000")

AMOUNT_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(38, 2)


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by ``columns``."""
    base_fields = [field for part in parts for field in part.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


EVENT_BODY_SCHEMA = build_schema(
    event_ts=TimestampType(),
    seller_id=StringType(),
    event_type=StringType(),
    currency=StringType(),
    amount=AMOUNT_TYPE,
    signed_amount=AMOUNT_TYPE,
    direction=StringType(),
    source_system=StringType(),
)
EVENT_SCHEMA = build_schema(build_schema(event_id=StringType()), EVENT_BODY_SCHEMA)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)
EVENT_BODY_COLUMNS = tuple(EVENT_BODY_SCHEMA.names)
# Columns that a CSV file may omit.
OPTIONAL_COLUMNS = ("currency", "source_system")
EVENT_TEXT_SCHEMA = build_schema(**dict.fromkeys(EVENT_COLUMNS, StringType()))

RAW_SCHEMA = build_schema(EVENT_SCHEMA, loaded_at=TimestampType())

MART_SCHEMA = build_schema(
    dt=DateType(),
    seller_id=StringType(),
    inflow=TOTAL_TYPE,
    outflow=TOTAL_TYPE,
    net_change=TOTAL_TYPE,
    running_balance=TOTAL_TYPE,
)
MART_COLUMNS = tuple(MART_SCHEMA.names)
MART_KEY = ("seller_id", "dt")

MESSAGE_SCHEMA = build_schema(
    message_id=LongType(), received_at=TimestampType(), payload=StringType()
)

CHANGE_SCHEMA = build_schema(
    change_id=LongType(),
    changed_at=TimestampType(),
    op=StringType(),
    event_id=StringType(),
    old_row=EVENT_BODY_SCHEMA,
    new_row=EVENT_BODY_SCHEMA,
)
