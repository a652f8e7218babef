"""Encode, parse and validate messages whose ``value`` holds one event as a UTF-8 JSON object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    explode_outer,
    from_json,
    is_valid_utf8,
    isnull,
    json_array_length,
    lit,
    map_entries,
    map_keys,
    octet_length,
    posexplode,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    try_element_at,
    when,
)

from millwatch.functions.limits import any_of
from millwatch.functions.text import null_if_infinite, parse_event_time
from millwatch.schemas import (
    EVENT_SCHEMA,
    MEASURES,
    MESSAGE_KEY,
    SENSORS,
    WIRE_EVENT_SCHEMA,
    to_ddl,
)

_JSON_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'",
}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

_IS_OBJECT_COL = "_is_object"
_TYPE_MISMATCH_COL = "_has_misfit"
_CORRUPT_RECORD_COL = "_complaint"


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event as single-line JSON, keeping null fields and microsecond precision."""
    return events.select(
        to_json(struct(*EVENT_SCHEMA), _JSON_WRITE_OPTIONS).alias("value")
    )


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Add the raw event fields from each payload, leaving the timestamp as a string.

    A missing or mistyped field nulls only that field; a malformed message nulls all of them.
    """
    return _decode_json(messages).drop(_IS_OBJECT_COL, _TYPE_MISMATCH_COL)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the typed event fields to every message. Malformed payloads never raise an error."""
    return _cast_event_fields(decode_payloads(messages))


def to_deliveries(messages: DataFrame) -> DataFrame:
    """Return one typed row per message, with its position and broker time (``ingested_at``)."""
    ingested_at = col("broker_time").alias("ingested_at")
    return parse_messages(messages).select(*EVENT_SCHEMA, ingested_at, *MESSAGE_KEY)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse messages and add ``reason``: the first failed check, or null for a valid message."""
    has_overflow = any_of(F.abs(sensor) == float("inf") for sensor in SENSORS)
    # String fields accept any value, so only measures can be mistyped in a well-formed object.
    decoded = _decode_json(messages).withColumn(
        _TYPE_MISMATCH_COL, col(_TYPE_MISMATCH_COL) | has_overflow
    )
    reason = (
        when(value_bytes() == 0, "empty")
        .when(~is_valid_utf8(_value_as_string()), "not_utf8")
        .when(~col(_IS_OBJECT_COL), "not_json_object")
        .when(isnull("machine_id"), "no_machine_id")
        .when(isnull("timestamp"), "bad_timestamp")
        .when(col(_TYPE_MISMATCH_COL) & _has_invalid_measure(), "bad_measure")
    )
    return (
        _cast_event_fields(decoded)
        .withColumn("reason", reason)
        .drop(_IS_OBJECT_COL, _TYPE_MISMATCH_COL)
    )


def value_bytes() -> Column:
    """Return the length of a message's value in bytes, or 0 if it is null."""
    return coalesce(octet_length("value"), lit(0))


def payload_field_census(messages: DataFrame) -> DataFrame:
    """Profile top-level fields, their JSON types and when they were seen, to spot schema drift."""
    tagged_fields = _parse_tagged_fields(when(_is_json_object(), _value_as_string()))
    payloads = messages.select(
        "broker_time", explode(array(tagged_fields)).alias("sent")
    )
    fields = payloads.select(
        "broker_time",
        reverse(map_keys("sent")).alias("last_first"),
        "sent",
    ).select(
        "broker_time", "last_first", posexplode("sent").alias("index", "name", "text")
    )
    last_index = size("last_first") - array_position("last_first", col("name"))
    return (
        fields.filter(col("index") == last_index)
        .groupBy(
            substr("name", lit(2)).alias("field_name"),
            _infer_json_type(col("text")).alias("json_type"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn("in_schema", col("field_name").isin(*EVENT_SCHEMA))
    )


def _parse_tagged_fields(json_text: Column) -> Column:
    """Parse an object into a string map, prefixing every JSON string with "s" to tell "1" from 1."""
    tagged_json = regexp_replace(json_text, _JSON_STRING_PATTERN, '"s$1"')
    return from_json(tagged_json, "map<string, string>", _JSON_READ_OPTIONS)


def _has_invalid_measure() -> Column:
    """Check whether any measure's last occurrence is neither null nor a number of its type."""

    def is_invalid(fields: Column, measure: str) -> Column:
        matches = F.filter(fields, lambda field: field["key"] == f"s{measure}")
        text = try_element_at(matches, lit(-1))["value"]
        return (
            text.isNotNull()
            & null_if_infinite(text.try_cast(EVENT_SCHEMA[measure])).isNull()
        )

    parsed_once = array(map_entries(_parse_tagged_fields(_value_as_string())))
    return exists(
        parsed_once, lambda fields: any_of(is_invalid(fields, x) for x in MEASURES)
    )


def _decode_json(messages: DataFrame) -> DataFrame:
    """Add the wire schema fields, plus flags for a valid JSON object and for type mismatches."""
    payload = col("_sent")
    matches_schema = payload.isNotNull() & payload[_CORRUPT_RECORD_COL].isNull()
    return (
        messages.withColumn(
            "_sent", _evaluate_once(_parse_json_struct(WIRE_EVENT_SCHEMA))
        )
        .withColumn(
            _IS_OBJECT_COL,
            _evaluate_once(_is_json_object(known_to_parse=matches_schema)),
        )
        .withColumns(
            {
                name: when(col(_IS_OBJECT_COL), payload[name])
                for name in WIRE_EVENT_SCHEMA
            }
        )
        .withColumn(_TYPE_MISMATCH_COL, ~matches_schema)
        .drop("_sent")
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not recompute it for filters."""
    return explode_outer(array(expr))


def _cast_event_fields(decoded: DataFrame) -> DataFrame:
    sensors = {sensor: null_if_infinite(col(sensor)) for sensor in SENSORS}
    return decoded.withColumns(
        {"timestamp": parse_event_time(col("timestamp")), **sensors}
    )


def _value_as_string() -> Column:
    return col("value").cast("string")


def _parse_json_struct(fields: dict[str, str]) -> Column:
    """Parse the value into a struct of ``fields`` plus a corrupt record column; null if blank."""
    options = {**_JSON_READ_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL}
    return from_json(
        _value_as_string(), to_ddl({**fields, _CORRUPT_RECORD_COL: "string"}), options
    )


def _is_json_object(known_to_parse: Column | bool = False) -> Column:
    """Check that the value is a valid UTF-8 JSON object with no trailing content; never null."""
    is_parseable = lit(known_to_parse) | (
        _parse_json_struct({}) == struct(lit(None).alias(_CORRUPT_RECORD_COL))
    )
    return any_of(
        [is_valid_utf8(_value_as_string()) & is_parseable & _has_no_trailing_content()]
    )


def _has_no_trailing_content() -> Column:
    """Check that nothing follows the first object, where ``from_json`` stops reading.

    Nearly all messages end at their first closing brace. The rest are parsed as the first element
    of a two-element array, then as a single-element array in case the payload closes it early.
    """
    text = _value_as_string()

    def count_elements(suffix: str) -> Column:
        return json_array_length(concat(lit("["), text, lit(suffix)))

    is_flat = octet_length(substring_index(text, "}", 1)) == value_bytes() - 1
    return is_flat | ((count_elements(",0]") == 2) & (count_elements("]") == 1))


def _infer_json_type(tagged_value: Column) -> Column:
    return (
        when(tagged_value.isNull(), "null")
        .when(tagged_value.startswith("s"), "string")
        .when(tagged_value.startswith("{"), "object")
        .when(tagged_value.startswith("["), "array")
        .when(tagged_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
