"""Which payloads are events. All payloads, the corrupted ones too, are made up for the tests."""

import json
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from minutetally import schemas
from minutetally.functions.payloads import extract_array_objects
from minutetally.functions.timestamps import ParseMode
from minutetally.operators import events, quality
from tests.rows import utc_time, make_df, collect_tuples

TIME = "2024-01-01T12:00:10"
TIMESTAMP_FIELD = f'"timestamp":"{TIME}"'

# (payload, expected event type if valid, expected rejection reason if invalid)
CASES = [
    (f'{{"id":"a",{TIMESTAMP_FIELD},"type":"Green","x":1}}', "Green", None),
    (f' \r\n\t{{"id":"a",{TIMESTAMP_FIELD},"type":"Green"}} junk "', "Green", None),
    (f'{{"id":"",{TIMESTAMP_FIELD},"type":""}}', "", None),
    (f'{{"id":1,{TIMESTAMP_FIELD},"type":{"9" * 30}}}', "9" * 30, None),
    (f'{{"id":"false",{TIMESTAMP_FIELD},"type":"true"}}', "true", None),
    (f'{{"id":"a",{TIMESTAMP_FIELD},"type":"{{\\"x\\":1}}"}}', '{"x":1}', None),
    (
        f'{{"id":"a",{TIMESTAMP_FIELD},"\\u0074ype":"\\u005b\\ud83d\\udfe3"}}',
        "[🟣",
        None,
    ),
    (f'{{"id":"a",{TIMESTAMP_FIELD},"type":true,"type":"[last]"}}', "[last]", None),
    (f'{{"id":"a",{TIMESTAMP_FIELD},"type":"x","unparsed":"y"}}', "x", None),
    (
        f'{{"id":"a",{TIMESTAMP_FIELD},"type":"[x]","trace":{json.dumps("q\\" * 50_000)}}}',
        "[x]",
        None,
    ),
    (f'{{"id":"a",{TIMESTAMP_FIELD},"type":"first","type":null}}', None, "bad_type"),
    (f'{{"id":"a",{TIMESTAMP_FIELD},"type":true}}', None, "bad_type"),
    (f'{{"id":"a",{TIMESTAMP_FIELD},"type":{{"x":1,"x":2}}}}', None, "bad_type"),
    (
        f'{{"id":"a",{TIMESTAMP_FIELD},"Type":"Green","x":{{"type":"Green"}}}}',
        None,
        "bad_type",
    ),
    ('{"id":"a","timestamp":1704110410}', None, "bad_timestamp"),
    (f'{{"id":["a"],{TIMESTAMP_FIELD},"type":"Green"}}', None, "bad_id"),
    ("{}", None, "bad_id"),
    (f'{{"id":"a",{TIMESTAMP_FIELD},"type":"Green"', None, "not_object"),
    (f'{{"id":"a",{TIMESTAMP_FIELD},"type":"Green",}}', None, "not_object"),
    (f'{{"id":"a",{TIMESTAMP_FIELD},"type":"Green","x":NaN}}', None, "not_object"),
    (f'{{"id":"a",{TIMESTAMP_FIELD},"type":"Green","x":"\t"}}', None, "not_object"),
    (
        f'{{"id":"a",{TIMESTAMP_FIELD},"type":"Green"}}'.replace('"', "'"),
        None,
        "not_object",
    ),
    (f'[{{"id":"a",{TIMESTAMP_FIELD},"type":"Green"}}]', None, "not_object"),
    (f'{{"id":["a"-],"id":"a",{TIMESTAMP_FIELD},"type":"Green"}}', None, "not_object"),
    ("null", None, "not_object"),
    (" \n", None, "empty"),
    (None, None, "empty"),
]


def make_messages_df(spark, payloads):
    rows = [
        (message_id, None, payload, utc_time("12:00"))
        for message_id, payload in enumerate(payloads)
    ]
    return make_df(spark, rows, schemas.MESSAGES)


@pytest.mark.parametrize(
    ("reading", "minute"), [(ParseMode.ISO, "12:54"), (ParseMode.COMPAT, "12:55")]
)
def test_buckets_valid_message_and_drops_invalid_timestamp(spark, reading, minute):
    timestamps = ["2015-06-05T12:54:43.064528", "not-a-valid-timestamp"]
    payloads = [
        json.dumps({"timestamp": ts, "type": "Green", "id": "a"}) for ts in timestamps
    ]
    bucketed_df = events.bucket_events(make_messages_df(spark, payloads), reading)
    assert collect_tuples(bucketed_df) == [(f"2015-06-05T{minute}:00.000", "Green")]


def test_accepts_valid_messages_and_reports_rejection_reasons(spark):
    raw_df = make_messages_df(spark, [payload for payload, _, _ in CASES])
    types_by_id = dict(
        collect_tuples(events.parse_events(raw_df).select("message_id", "event_type"))
    )
    reasons_df = events.parse_messages(raw_df).withColumn(
        "reason", quality.rejection_reason()
    )
    actual = [
        (types_by_id.get(message_id), reason)
        for message_id, reason in collect_tuples(reasons_df["message_id", "reason"])
    ]
    assert actual == [(event_type, reason) for _, event_type, reason in CASES]


def test_ignored_fields_can_exceed_default_parser_limits(spark):
    long_name = "n\\u00e9" * 26_000
    valid_fields = [
        f'"x":{"[" * 1100}{"]" * 1100}',
        f'"x":{"7" * 1100}',
        f'"x":{{"{long_name}" :1}}',
    ]
    invalid_fields = [f'"{long_name}\\q":1', f'"{long_name}\t":1']
    payloads = [
        f'{{{field},"id":1.50,{TIMESTAMP_FIELD},"type":"{long_name}"}}'
        for field in valid_fields + invalid_fields
    ]
    parsed_df = events.parse_events(make_messages_df(spark, payloads))[
        "message_id", "event_id", "event_type"
    ]
    assert collect_tuples(parsed_df) == [
        (i, "1.50", "né" * 26_000) for i in range(len(valid_fields))
    ]


def test_preserves_numeric_literals_verbatim(spark):
    numbers = "1.50 1e2 12345678.5 0.12345678901234567890 1e400 -0.0 -1E-400 7".split()
    payloads = [
        f'{{"x":"1.0\\"","id":{number},{TIMESTAMP_FIELD},"type": {number} }} 1.'
        for number in numbers
    ]
    parsed_df = events.parse_events(make_messages_df(spark, payloads))[
        "event_id", "event_type"
    ]
    assert collect_tuples(parsed_df) == sorted(zip(numbers, numbers))

    array_payloads = [f"[{payload.removesuffix(' 1.')}]" for payload in payloads]
    space_separator_payloads = [payload.replace("T12", " 12") for payload in payloads]
    recovered_df = quality.recover_counts(
        make_messages_df(spark, array_payloads + space_separator_payloads)
    )
    assert collect_tuples(recovered_df.drop("bucket")) == sorted(
        (number, 2) for number in numbers
    )


def parse_strict_json(text, expected_type):
    def reject_constant(name):
        raise ValueError(name)

    try:
        value, _ = json.JSONDecoder(parse_constant=reject_constant).raw_decode(
            text.lstrip(" \t\r\n")
        )
    except ValueError:
        return expected_type()
    return value if isinstance(value, expected_type) else expected_type()


def generate_mutated_payloads(count, shape="{}"):
    rng = random.Random(7)
    seed_payloads = [
        payload
        for payload, _, _ in CASES
        if payload and len(payload) < 200 and "ud83d" not in payload
    ]
    for payload in map(shape.format, rng.choices(seed_payloads, k=count)):
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(payload) + 1)
            token = rng.choice(
                [*"{}[]\":,\\ '0-x\n", "", "", "true", "null", '"id":[],']
            )
            payload = (
                payload[:position] + token + payload[position + rng.randint(0, 1) :]
            )
        yield payload


def test_mutated_payload_parsing_matches_strict_parser(spark):
    payloads = list(generate_mutated_payloads(6000))
    objects = [parse_strict_json(payload, dict) for payload in payloads]
    expected = [
        (
            message_id,
            *(str(value) if type(value) in (str, int) else None for value in values),
        )
        for message_id, values in enumerate(
            (obj.get("id"), obj.get("type")) for obj in objects
        )
    ]
    raw_df = make_messages_df(spark, payloads)
    assert (
        collect_tuples(
            events.extract_payload_fields(raw_df)[
                "message_id", "event_id", "event_type"
            ]
        )
        == expected
    )

    json_types = {
        str: "string",
        int: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    expected_profile = Counter(
        (name, json_types.get(type(value), "null"))
        for obj in objects
        for name, value in obj.items()
    )
    assert {
        row[:2]: row[2]
        for row in collect_tuples(quality.profile_payload_fields(raw_df))
    } == expected_profile


def test_mutated_array_extraction_matches_strict_parser(spark):
    payloads = list(generate_mutated_payloads(3000, shape='[{0}, "{{", {{}}]'))
    extracted_rows = (
        make_messages_df(spark, payloads)
        .select(extract_array_objects(F.col("payload")))
        .collect()
    )
    object_counts = [len(objects or []) for (objects,) in extracted_rows]
    arrays = (parse_strict_json(payload, list) for payload in payloads)
    assert object_counts == [
        sum(isinstance(item, dict) for item in items) for items in arrays
    ]


def test_recovers_only_top_level_array_objects(spark):
    event = f'{{"id":"a",{TIMESTAMP_FIELD},"type":"Green"}}'
    space_separator_event = event.replace("T12", " 12")
    mixed_array = (
        f"[{event},{space_separator_event},[{event}],{json.dumps(event)},null]"
    )
    payloads = [event, space_separator_event, mixed_array, f"[{event}"]
    recovered_df = quality.recover_counts(make_messages_df(spark, payloads))
    assert collect_tuples(recovered_df) == [("2024-01-01T12:00:00.000", "Green", 3)]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.text(),
            st.datetimes(timezones=st.just(utc_time("00:00").tzinfo)),
            st.text(),
        ),
        min_size=20,
    )
)
def test_events_round_trip_through_encode_and_parse(spark, rows):
    payloads_df = events.encode_events(make_df(spark, rows, schemas.EVENTS))
    assert collect_tuples(events.parse_events(payloads_df)) == sorted(rows)
