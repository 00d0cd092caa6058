"""Parsing of raw transaction text into typed silver fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardflow.schemas import RAW_TRANSACTION_SCHEMA, SILVER_RENAMES, TRANSACTION_FIELDS

FRAUD_LABEL = "Yes"
SAFE_LABEL = "No"


def decode_body(body: Column) -> Column:
    """Message bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(body.cast("string"))


def parse_transaction(text: Column) -> Column:
    """The 15 raw fields as a struct of strings.

    Keys are matched case-sensitively; a missing key, a JSON null or text that
    is not a JSON object gives NULL fields and the row is kept.
    """
    return F.from_json(text, RAW_TRANSACTION_SCHEMA)


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object.

    The first check refuses other values, the next two text after the object,
    the last single quotes and other leniencies.
    """
    listed = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    wrapped = F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}")))
    return F.coalesce(F.json_object_keys(text).isNotNull() & (F.size(wrapped) == 1) & (listed == 1)
                      & F.try_parse_json(text).isNotNull(), F.lit(False))


def json_key_types(text: Column) -> Column:
    """The distinct top-level keys of one complete JSON object with the type of
    their values, as sorted (key_name, value_type) structs; NULL for other text.

    A key sent twice with values of two types gives two entries.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    entries = F.map_entries(F.from_json(text, "map<string,variant>", strict))
    alone = (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & (
        F.size(F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}")))) == 1)

    # The first letters of the type names that schema_of_variant gives.
    kinds = {"ST": "string", "BI": "number", "DE": "number", "DO": "number", "BO": "boolean", "VO": "null", "OB": "object", "AR": "array"}
    named = F.create_map(*(F.lit(part) for pair in kinds.items() for part in pair))

    def kind(value: Column) -> Column:
        return F.coalesce(F.try_element_at(named, F.substring(F.schema_of_variant(value), 1, 2)), F.lit("null"))

    pairs = F.transform(entries, lambda e: F.struct(e["key"].alias("key_name"), kind(e["value"]).alias("value_type")))
    return F.when(alone, F.sort_array(F.array_distinct(pairs)))


def parse_amount(amount: Column) -> Column:
    """`$12.34` to 12.34: every `$` is removed and the rest cast to double.
    Signs survive; thousands separators and other text give NULL."""
    return F.replace(amount, F.lit("$"), F.lit("")).try_cast("double")


def raw_field(name: str) -> Column:
    """A raw text field after the parsed struct has been expanded to columns."""
    return F.col(f"`{name}`")


def typed_fields(parsed: Column | None = None) -> list[Column]:
    """Silver columns in silver order, Amount last as Amount_USD, from the
    parsed struct or, without one, from raw fields already expanded."""
    field = (lambda n: parsed.getField(n)) if parsed is not None else raw_field
    cols = []
    for name, kind in TRANSACTION_FIELDS:
        raw = field(name)
        if name == "Amount":
            continue
        value = raw if kind == "string" else raw.try_cast(kind)
        cols.append(value.alias(SILVER_RENAMES.get(name, name)))
    cols.append(parse_amount(field("Amount")).alias("Amount_USD"))
    return cols


def route_of(is_fraud: Column) -> Column:
    """'fraud' for exactly 'Yes', 'safe' for exactly 'No', else NULL."""
    return F.when(is_fraud == FRAUD_LABEL, F.lit("fraud")).when(
        is_fraud == SAFE_LABEL, F.lit("safe")
    )


# Time of day as the producer writes it: one or two digits, a colon, one or two
# digits, nothing else.
_TIME_PATTERN = r"^[0-9]{1,2}:[0-9]{1,2}\z"


def _time_parts(time: Column) -> tuple[Column, Column, Column]:
    ok = time.rlike(_TIME_PATTERN)
    parts = F.split(time, ":")
    hour = F.try_element_at(parts, F.lit(1)).try_cast("int")
    minute = F.try_element_at(parts, F.lit(2)).try_cast("int")
    valid = ok & hour.between(0, 23) & minute.between(0, 59)
    return valid, hour, minute


def event_time(year: Column, month: Column, day: Column, time: Column) -> Column:
    """Transaction date-time without zone; NULL for any invalid part."""
    valid, hour, minute = _time_parts(time)
    ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    return F.when(valid & year.between(1, 9999), ts)


def event_time_utc(year: Column, month: Column, day: Column, time: Column) -> Column:
    """The same wall-clock time read as UTC, as a TIMESTAMP."""
    valid, hour, minute = _time_parts(time)
    ts = F.try_make_timestamp(year, month, day, hour, minute, F.lit(0), F.lit("UTC"))
    return F.when(valid & year.between(1, 9999), ts)


def utc_floor(ts: Column, seconds: int) -> Column:
    """Truncate a TIMESTAMP to a multiple of ``seconds`` since the epoch,
    independent of the session time zone."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step) * step)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def ntz_floor_hour(ts: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to its clock hour, keeping it zone-free."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.second(ts))
