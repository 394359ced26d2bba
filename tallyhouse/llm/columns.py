"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, make_valid_utf8, transform

from tallyhouse.frames import prevent_inlining


def text_or_empty(text_col: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text_col), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any with the same names."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, prevent_inlining(struct_col))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
