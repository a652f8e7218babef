"""Tests for the message wire format. All malformed messages here are synthetic."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from millwatch.operators import messages
from millwatch.queries.ingest import publish_events
from millwatch.schemas import EVENT_SCHEMA
from millwatch.sources.datasets import Dataset
from tests.comparing import assert_same_table
from tests.rows import (
    MIDNIGHT,
    make_event,
    make_events_df,
    collect_sorted,
    make_messages_df,
)

VALID_PAYLOAD = {
    "event_id": "evt-1",
    "machine_id": "A",
    "timestamp": "2026-01-01T00:00:00.000000+00:00",
    "temperature": 60.0,
    "vibration": 2.0,
    "energy_kw": 4.0,
    "status": "OK",
    "production_count": 1,
}
PARSED_EVENT = VALID_PAYLOAD | {"timestamp": MIDNIGHT}


def make_message(**overrides) -> str:
    return json.dumps(VALID_PAYLOAD | overrides)


MALFORMED_MESSAGES = [
    make_message()[:-1],
    make_message()[:60],
    make_message() + "x",
    make_message() + "}",
    make_message() + make_message(),
    make_message() + "," + make_message(),
    make_message() + ",0]",
    f"[{make_message()}]",
    make_message().replace('"', "'"),
    make_message().replace("60.0", "NaN"),
    make_message().replace("60.0", "060"),
    make_message().replace("}", ",}"),
    make_message().replace("OK", "O\nK"),
    make_message().replace("OK", r"O\qK"),
    make_message().replace("}", ', "note": "a\nb"}'),
    '{"machine_id": "A", "status": "OK\n}',
    "null",
    "42",
    '"text"',
    " ",
    "}",
]
INVALID_UTF8_MESSAGE = make_message().encode().replace(b"OK", b"O\xff")


def parse_and_collect(spark, payloads) -> list[dict]:
    parsed_df = messages.parse_messages(make_messages_df(spark, payloads)).orderBy(
        "topic_offset"
    )
    return [row.asDict() for row in parsed_df.select(*EVENT_SCHEMA).collect()]


def test_malformed_messages_parse_to_all_nulls(spark):
    payloads = [*MALFORMED_MESSAGES, INVALID_UTF8_MESSAGE, b"", None]
    assert parse_and_collect(spark, payloads) == [dict.fromkeys(EVENT_SCHEMA)] * len(
        payloads
    )


def test_parsing_ignores_formatting_and_extra_fields(spark):
    payloads = [
        make_message(),
        f" \n{json.dumps(VALID_PAYLOAD, indent=2)}\r\n",
        json.dumps(dict(reversed(VALID_PAYLOAD.items()))),
        make_message(
            meta={"status": "FAILURE", "note": "}"}, Temperature=1, blob="x" * 70_000
        ),
        make_message(_complaint="none", _sent=1),
    ]
    assert parse_and_collect(spark, payloads) == [PARSED_EVENT] * len(payloads)


def test_measure_type_mismatch_nulls_only_that_field(spark):
    mismatches = [
        ("temperature", value) for value in ("60.5", "NaN", "", True, [60], {"c": 60})
    ]
    mismatches += [("production_count", value) for value in ("1", 1.0, 2**31, 10**30)]
    payloads = [make_message(**{name: value}) for name, value in mismatches]
    assert parse_and_collect(spark, payloads) == [
        PARSED_EVENT | {name: None} for name, _ in mismatches
    ]


def test_non_string_value_in_string_field_becomes_json_text(spark):
    [row] = parse_and_collect(
        spark,
        [make_message(event_id=17, machine_id=True, status=["OK"], temperature=60)],
    )
    assert row == PARSED_EVENT | {
        "event_id": "17",
        "machine_id": "true",
        "status": '["OK"]',
    }


def test_validation_reports_first_matching_rejection_reason(spark):
    expected = [
        (None, "empty"),
        (b"", "empty"),
        (INVALID_UTF8_MESSAGE, "not_utf8"),
        *((value, "not_json_object") for value in MALFORMED_MESSAGES),
        ("{}", "no_machine_id"),
        (
            make_message(machine_id=None, timestamp="x", temperature="x"),
            "no_machine_id",
        ),
        (make_message().replace("machine_id", "Machine_ID"), "no_machine_id"),
        (make_message(timestamp=1767225600, temperature="x"), "bad_timestamp"),
        (make_message(temperature="60"), "bad_measure"),
        (make_message(vibration={"x": 1}), "bad_measure"),
        (make_message(production_count=2**31), "bad_measure"),
        (
            make_message(
                machine_id="", temperature=None, status={"code": 1}, extra=[1]
            ),
            None,
        ),
        (make_message(_complaint="none"), None),
        ('{"temperature": "overridden", ' + make_message()[1:], None),
        (
            '{"temperature": "overridden", ' + make_message(production_count=None)[1:],
            None,
        ),
        (
            make_message()[:-1] + ', "temperature": "the last one counts"}',
            "bad_measure",
        ),
        (make_message(production_count=2.0), "bad_measure"),
        (make_message(energy_kw=True), "bad_measure"),
    ]
    validated_df = messages.validate_messages(
        make_messages_df(spark, (value for value, _ in expected))
    )
    reasons = [
        reason for _, reason in collect_sorted(validated_df, "topic_offset", "reason")
    ]
    assert reasons == [reason for _, reason in expected]


def parse_json_strict(payload: bytes) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(payload.decode(), parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def test_parsing_fuzzed_messages_matches_strict_json_parser(spark):
    rng, payloads = random.Random(2), []
    tokens = [
        b"",
        b"null",
        b"\xff",
        *(char.encode() for char in "{}[]\",:\\' \n\t\0\ufeff0e-./"),
    ]
    for _ in range(30_000):
        payload = bytearray(
            rng.choice([make_message(), make_message(meta={"a": [1, "}"]})]).encode()
        )
        for _ in range(rng.randint(1, 3)):
            position = rng.choice(
                [0, len(payload), *rng.choices(range(len(payload)), k=20)]
            )
            payload[position : position + rng.randrange(3)] = rng.choice(tokens)
        payloads.append(bytes(payload))

    actual = messages.validate_messages(make_messages_df(spark, payloads)).collect()
    assert len(actual) == len(payloads)
    for row in actual:
        reference = parse_json_strict(row.value)
        assert (reference is None) == (
            row.reason in ("not_utf8", "not_json_object")
        ), row.value
        expected = dict.fromkeys(EVENT_SCHEMA) | (reference or {})
        assert (row.machine_id, row.status) == (
            expected["machine_id"],
            expected["status"],
        )
        for name, types in (("temperature", (int, float)), ("production_count", int)):
            expected_value = (
                expected[name] if isinstance(expected[name], types) else None
            )
            assert row[name] == expected_value, row.value


def test_field_census_counts_top_level_fields_by_type_of_last_value(spark):
    payloads = [
        r'{"a": 1, "a": "1", "b": {"c": null}, "": [], "q\"": true}',
        '{"a": "true", "b": null}',
        '{"a": "{"}',
        *MALFORMED_MESSAGES,
    ]
    field_counts_df = messages.payload_field_census(make_messages_df(spark, payloads))
    assert collect_sorted(field_counts_df, "field_name", "json_type", "messages") == [
        ("", "array", 1),
        ("a", "string", 3),
        ("b", "null", 1),
        ("b", "object", 1),
        ('q"', "boolean", 1),
    ]


def test_encoded_event_has_all_fields_in_order_and_microsecond_precision(spark):
    events_df = make_events_df(
        spark, make_event("evt-1", 0), dict.fromkeys(EVENT_SCHEMA)
    )
    complete, all_null = (
        json.loads(row.value) for row in messages.encode_events(events_df).collect()
    )
    assert list(complete.items()) == list(VALID_PAYLOAD.items())
    assert all_null == dict.fromkeys(EVENT_SCHEMA)


STRATEGIES_BY_TYPE = {
    "string": st.text(),
    "timestamp_ntz": st.datetimes(),
    "double": st.floats(allow_nan=False, allow_infinity=False),
    "int": st.integers(-(2**31), 2**31 - 1),
}
EVENT_STRATEGY = st.fixed_dictionaries(
    {
        name: st.none() | STRATEGIES_BY_TYPE[dtype]
        for name, dtype in EVENT_SCHEMA.items()
    }
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(EVENT_STRATEGY, min_size=10, max_size=30))
def test_encode_parse_round_trip_is_lossless(spark, rows):
    payloads = [
        row.value
        for row in messages.encode_events(make_events_df(spark, *rows)).collect()
    ]
    assert not any("\n" in payload or "\r" in payload for payload in payloads)
    assert parse_and_collect(spark, payloads) == rows


def test_published_messages_parse_to_original_deliveries(spark, awkward):
    ingested_df = messages.parse_messages(
        publish_events(spark, awkward).select("value")
    )
    assert_same_table(
        ingested_df.select(*EVENT_SCHEMA),
        Dataset(spark, awkward).deliveries().select(*EVENT_SCHEMA),
    )


def test_number_in_string_field_keeps_value_but_not_formatting(spark):
    messages_df = make_messages_df(
        spark, ['{"event_id": 1.50, "machine_id": 1e2, "status": 17}']
    )
    parsed = collect_sorted(
        messages.parse_messages(messages_df), "event_id", "machine_id", "status"
    )
    assert parsed == [("1.5", "100.0", "17")]
