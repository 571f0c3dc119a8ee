"""Small edge-case tables with ties, nulls, duplicates and boundary values.

All data is synthetic, including the malformed payloads and cells.
"""

import random
from datetime import timedelta

from tests.rows import utc_time, bucket, make_count_row, minutes, make_payload

TYPES = [
    "Red",
    "Red",
    "Red",
    "red",
    " Red ",
    "Blue",
    "",
    "a:b",
    "Écru",
    "écru",
    "🟣",
    "Ｒ",
    "x\ny",
]
MIDNIGHT = utc_time("00:00", "2024-03-10")
TICK = timedelta(microseconds=1)
DELAYS_MINUTES = [-60, -1, -0.5, 0, 0, 0, 0.5, 1, 5, 10, 11, 15, 60, 61, 1440]
TIMESTAMP_FIELD = '"timestamp": "2024-03-09T23:59:59.5"'
MALFORMED_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "\f",
    "42",
    "{}",
    "[]",
    f'{{"id": "a", {TIMESTAMP_FIELD}, "type": "Red"',
    f'{{"id": "a", {TIMESTAMP_FIELD}, "type": "Red"}} trailing }}',
    f'{{"id": 7, {TIMESTAMP_FIELD}, "type": -12, "extra": {{"type": [null]}}}}',
    f'{{"id": true, {TIMESTAMP_FIELD}, "type": "Red"}}',
    f'{{"id": "true", {TIMESTAMP_FIELD}, "type": "[1]"}}',
    f'{{"id": "a", {TIMESTAMP_FIELD}, "type": [1]}}',
    f'{{"id": "a", {TIMESTAMP_FIELD}, "Type": "Red", "": 1.5}}',
    f'[{{"id": "a", {TIMESTAMP_FIELD}, "type": "Red"}}, 3, "{{}}", [{{"id": "a", {TIMESTAMP_FIELD}, "type": "x"}}]]',
    '{"id": "a", "timestamp": 1710028800, "type": "Red"}',
    '{"id": "a", "timestamp": "1710028800", "type": "Red"}',
    '{"id": "a", "timestamp": "2024-03-09 23:59:59", "type": "Red"}',
    '{"id": "a", "timestamp": "2024-03-10T05:29:59+05:30", "type": "Red"}',
    '{"id": "a", "timestamp": "2024-2-30T25:61:61.5 local", "type": "Red"}',
]


def _generate_traffic(rng: random.Random) -> tuple[list, list]:
    messages, sent_events = [], []
    for message_id in range(900):
        arrival_ts = MIDNIGHT + minutes(
            rng.randrange(-12, 12) / 2 + rng.choice([0, 0, 36, 150])
        )
        event_ts = (
            arrival_ts
            - minutes(rng.choice(DELAYS_MINUTES))
            + rng.choice([-1, 0, 0, 0, 1]) * TICK
        )
        event_id = rng.choice(["", "0", "0", f"e{message_id}"])
        event_type = rng.choice(TYPES)
        if rng.random() < 1 / 3:
            event_ts = MIDNIGHT - minutes(6)
            event_type = "Red"
        elif rng.random() < 0.02:
            event_ts = utc_time(
                "00:00", rng.choice(["1969-12-31", "1970-01-01", "2036-02-07"])
            )
        payload = make_payload(event_ts, event_type, event_id)
        if rng.random() < 0.15:
            payload = rng.choice(MALFORMED_PAYLOADS)
        publisher = rng.choice([None, 1, 1, rng.randrange(40)])
        messages += [(message_id, publisher, payload, arrival_ts)] * rng.choice(
            [1, 1, 1, 2]
        )
        event = (event_id, event_ts, event_type)
        logged_event = tuple(None if rng.random() < 0.03 else value for value in event)
        sent_events += [logged_event] * rng.choice([0, 1, 2])
    return messages, sent_events


def _random_keys(rng: random.Random, count: int) -> list[tuple]:
    days = [
        "1970-01-01",
        "2036-02-07",
        *(f"2024-03-{day:02}" for day in (2, 3, 5, 8, 9, 10, 10)),
    ]
    offsets = [*range(-6, 6), -66, -65, -61, -60, -59, 59, 60, 65, 66, 125, 150]
    return [
        (
            utc_time("00:00", rng.choice(days)) + minutes(rng.choice(offsets)),
            rng.choice(TYPES),
        )
        for _ in range(count)
    ]


def _random_write_time(rng: random.Random):
    return utc_time("09:00", "2024-03-10") + timedelta(seconds=rng.randrange(-4, 4) / 2)


def _cells(rng: random.Random, keys: list[tuple]) -> list[tuple]:
    audit_timestamps = ["2024-03-10T02:30:00.120Z"] * 9 + [
        "2024-03-09T00:00:00.000Z"
    ] * 3
    audit_timestamps += [None, "2024-02-30T00:00:00.000Z", "2024-03-09T00:00:00.000Z\n"]
    values_by_qualifier = {
        "Count": [
            "1",
            "2",
            "3",
            "20",
            "+007",
            "-4",
            "0",
            None,
            " 5",
            "5\n",
            "1.0",
            "1" * 19,
        ],
        "CreatedAt": audit_timestamps,
        "UpdatedAt": audit_timestamps,
        "count": ["9"],
    }
    row_keys = [f"{bucket(ts)}:{event_type}" for ts, event_type in keys]
    row_keys += [
        "",
        "2024-02-30T00:00:00.000:Red",
        "2024-03-10T00:00:01.000:Red",
        bucket(MIDNIGHT),
    ]
    versions = {
        (
            key,
            rng.choice(["cf1"] * 6 + ["CF1"]),
            qualifier,
            _random_write_time(rng),
        ): value
        for key in row_keys
        for qualifier, choices in values_by_qualifier.items()
        for value in rng.choices(choices, k=rng.choice([0, 1, 2, 2, 5]))
    }
    cells = [
        (*cell_key[:3], value, cell_key[3]) for cell_key, value in versions.items()
    ]
    return cells + cells[::9]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table in a data directory, keyed by table name."""
    rng = random.Random(seed)
    messages, sent_events = _generate_traffic(rng)
    stored_counts = [
        make_count_row(
            *key, rng.choice([1, 2, 3, 19, 20, 240, 3000, 2**31 - 1]), *write_times
        )
        for key in sorted(set(_random_keys(rng, 1500)))
        for write_times in [(_random_write_time(rng), _random_write_time(rng))]
    ]
    hot_keys = _random_keys(rng, 150)
    deltas = [
        (
            rng.randrange(6),
            bucket(ts),
            event_type,
            rng.randint(1, 3),
            _random_write_time(rng),
        )
        for ts, event_type in rng.choices(hot_keys[:40], k=400) + hot_keys[:1] * 200
    ]
    lookup_keys = [
        (bucket(ts), event_type) for ts, event_type in rng.choices(hot_keys, k=200)
    ]
    lookup_keys += [
        (None, "Red"),
        (bucket(MIDNIGHT), None),
        (f"{bucket(MIDNIGHT)}:a", "b"),
        ("", ""),
    ]
    bounds = [
        row[0][:length]
        for row in rng.choices(stored_counts, k=12)
        for length in (10, 23, 99)
    ]
    bounds += [None] * 8 + ["", "~", "é"]
    return {
        "topic_messages": messages,
        "sent_events": sent_events,
        "events": [(i % 50, row[1], row[2]) for i, row in enumerate(sent_events)],
        "stored_counts": stored_counts,
        "count_deltas": deltas + deltas[::7],
        "count_cells": _cells(rng, hot_keys),
        "key_lookups": [
            (i, *key, _random_write_time(rng)) for i, key in enumerate(lookup_keys)
        ],
        "range_scans": [
            (i, *rng.choices(bounds, k=2), rng.choice([None] * 9 + TYPES + ["unknown"]))
            for i in range(300)
        ],
        "reviewed_hours": [
            (
                i,
                event_type,
                ts.replace(minute=0),
                rng.choice([True, False, False, None]),
            )
            for i, (ts, event_type) in enumerate([*hot_keys, (MIDNIGHT, "unknown")])
        ],
    }
