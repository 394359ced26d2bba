"""Parse and format events in CSV exports and JSON messages.

Spark's built-in parsers are permissive: they accept stray quotes, trailing text after a JSON
document, and amounts that need rounding. These expressions validate the text before parsing it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    expr,
    from_json,
    get,
    get_json_object,
    left,
    length,
    lit,
    map_concat,
    map_contains_key,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    timestamp_add,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from tallyhouse.functions.dates import SECOND, time_bucket
from tallyhouse.functions.predicates import any_of
from tallyhouse.schema import (
    AMOUNT_TYPE,
    EVENT_COLUMNS,
    EVENT_TEXT_SCHEMA,
    build_schema,
)

CSV_HEADER = ",".join(EVENT_COLUMNS)

# Quotes in quoted cells are escaped by doubling, backslashes are literal, and whitespace is kept.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(?:\.[0-9]{1,2})?\z"

# Possessive quantifiers avoid stack growth and backtracking on long cells.
_CSV_CELL = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_RECORD = rf"\A{_CSV_CELL}(?:,{_CSV_CELL})*+\z"

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*+[,}])"
_UP_TO_NEXT_NUMBER = (
    rf'\G((?:[^":]++|{_JSON_STRING}|:(?!\s*+{_JSON_NUMBER}))*+:\s*+)({_JSON_NUMBER})'
)
# Matches a key with its colon, any other string, a bracket, or the text between those tokens.
_JSON_TOKEN = rf'{_JSON_STRING}(?:\s*+:)?|[{{}}\[\]]|[^"{{}}\[\]]++'
_ENVELOPE_SCHEMA = build_schema(
    objects=ArrayType(EVENT_TEXT_SCHEMA), damage=StringType()
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def empty_as_null(text: Column) -> Column:
    return when(text != "", text)


def parse_time(text: Column) -> Column:
    """Parse a UTC timestamp, returning null unless it is a valid time in the event format."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def parse_amount(text: Column) -> Column:
    """Parse an amount, returning null unless it matches the event format."""
    return when(text.rlike(_AMOUNT_PATTERN), text.try_cast(AMOUNT_TYPE))


def format_time(ts: Column | str) -> Column:
    """Format a timestamp in UTC, truncated to whole seconds.

    ``date_format`` would use the session time zone and shift times that fall in its DST gap.
    """
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", time_bucket(ts, SECOND), epoch).cast("string")


def format_cell(name: str) -> Column:
    """Format an event column as cell text. Empty strings become indistinguishable from null."""
    return (
        format_time(name)
        if name == "event_ts"
        else empty_as_null(col(name).cast("string"))
    )


_PARSERS = {
    "event_ts": parse_time,
    "amount": parse_amount,
    "signed_amount": parse_amount,
}


def parse_event_cells(cells: Column) -> Column:
    """Parse a struct of string cells into a typed event. Empty or unparseable cells become null."""
    return struct(
        *[
            _PARSERS.get(name, empty_as_null)(cells[name]).alias(name)
            for name in EVENT_COLUMNS
        ]
    )


def is_unparseable(cells: Column, event: Column, name: str) -> Column:
    """Check whether a cell is non-empty but ``parse_event_cells`` failed to parse it."""
    return empty_as_null(cells[name]).isNotNull() & event[name].isNull()


def split_record(record: Column) -> Column:
    """Split a CSV record into an array of cells, returning null if its quoting is malformed."""

    def unquote(cell: Column) -> Column:
        inner = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"'), inner).otherwise(cell)

    cells = regexp_extract_all(concat(record, lit(",")), lit(f"({_CSV_CELL}),"))
    fast_path = when(~record.contains('"'), split(record, ","))
    return fast_path.when(record.rlike(_CSV_RECORD), transform(cells, unquote))


def csv_cells(line: Column) -> Column:
    """Parse a CSV line into a struct of strings, or null unless it has exactly nine well-formed cells."""

    def to_struct(cells: Column) -> Column:
        fields = [cells[index].alias(name) for index, name in enumerate(EVENT_COLUMNS)]
        return when(size(cells) == len(EVENT_COLUMNS), struct(*fields))

    return transform(array(split_record(line)), to_struct)[0]


def _nested_values(payload: Column) -> Column:
    """Map each object- or array-valued event field of a valid JSON object to its raw text."""

    def consume_token(state: Column, token: Column) -> Column:
        is_open = token.isin("{", "[")
        is_close = token.isin("}", "]")
        depth, position, start, name = (
            state[key] for key in ("depth", "at", "start", "name")
        )
        key_json = concat(lit("["), left(token, length(token) - 1), lit("]"))
        is_top_level_key = (depth == 1) & token.endswith(":")
        is_new_field = name.isin(*EVENT_COLUMNS) & ~map_contains_key(
            state["found"], name
        )
        raw_value = payload.substr(start, position - start + 1)
        updated_values = map_concat(state["found"], create_map(name, raw_value))
        next_state = {
            "depth": depth + is_open.cast("int") - is_close.cast("int"),
            "at": position + length(token),
            "start": when(depth == 1, position).otherwise(start),
            "name": when(is_top_level_key, get_json_object(key_json, "$[0]")).otherwise(
                name
            ),
            "found": when(
                is_close & (depth == 2) & is_new_field, updated_values
            ).otherwise(state["found"]),
        }
        return struct(*[value.alias(key) for key, value in next_state.items()])

    initial_state = expr(
        "named_struct('depth', 0, 'at', 1, 'start', 1, 'name', '',"
        " 'found', cast(map() AS map<string, string>))"
    )
    return aggregate(
        regexp_extract_all(payload, lit(_JSON_TOKEN), 0), initial_state, consume_token
    )["found"]


def json_cells(payload: Column) -> Column:
    """Return the nine event fields as strings, or null unless the payload is a single JSON object.

    Unquoted values are preserved verbatim. Numbers are quoted before parsing, since Spark would
    otherwise convert them to doubles, and objects and arrays are sliced from the raw payload.

    Spark ignores trailing content after a document, so the payload is parsed in an array between
    two sentinels. They contain the payload's own hash, so it cannot forge them. Only a single
    object leaves both sentinels in their expected positions.
    """
    quoted_payload = regexp_replace(payload, _UP_TO_NEXT_NUMBER, '$1"$2"')
    digest = xxhash64(payload).cast("string")
    sentinel = concat(lit('{"event_id":"'), digest, lit('"}'))
    envelope_json = concat(
        lit('{"objects":['),
        concat_ws(",", sentinel, quoted_payload, sentinel),
        lit("]}"),
    )
    parsed = from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)

    def restore_nested_values(fields: Column) -> Column:
        def merge_raw_values(raw_values: Column) -> Column:
            return struct(
                *[coalesce(raw_values[n], fields[n]).alias(n) for n in EVENT_COLUMNS]
            )

        looks_nested = any_of(
            fields[name].substr(1, 1).isin("{", "[") for name in EVENT_COLUMNS
        )
        restored_fields = transform(array(_nested_values(payload)), merge_raw_values)[0]
        return when(looks_nested, restored_fields).otherwise(fields)

    def unwrap_envelope(envelope: Column) -> Column:
        first, fields, last = (get(envelope["objects"], index) for index in range(3))
        sentinels_match = (first["event_id"] == digest) & (last["event_id"] == digest)
        # Spark keeps parsing after a field error and reports it only in the corrupt record column.
        is_well_formed = envelope["damage"].isNull() & (size(envelope["objects"]) == 3)
        return when(
            sentinels_match & is_well_formed & fields.isNotNull(),
            restore_nested_values(fields),
        )

    return transform(array(parsed), unwrap_envelope)[0]
