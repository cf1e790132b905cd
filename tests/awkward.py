"""Small synthetic test tables with a high density of edge cases.

Timestamps fall exactly on, and a microsecond either side of, the jobs' time boundaries. One skewed
session has a third of all events, some rows are heavily duplicated, and ids include empty and
non-ASCII strings. Malformed lines and values are intentional.
"""

import json
import random
from datetime import datetime, timedelta

from shoptrail.schema import EVENT_TYPES, RAW_FIELDS

# The last two ids sort differently by code point than by UTF-16 code unit.
PRODUCTS = [None, "", "base", "p_1", "p_10", "p_2", "P_3", "～", "\U0001f381"]
USERS = ["", "u_1000000", *(f"u_{index}" for index in range(9)), "～", "\U0001f381"]
CATEGORIES = [None, "", "bath", "Bath", "\tbath", "garden"]
EVENT_TYPE_CHOICES = [
    *EVENT_TYPES * 4,
    "page_view",
    "page_view",
    "",
    "purchase\t",
    "wishlist_add",
]
SEARCH_QUERIES = [
    None,
    "",
    "  ",
    "rake",
    " RAKE ",
    "cool  box",
    "cool box",
    "cool\tbox",
    "Größe\nnew",
]
BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 30),
    datetime(2025, 11, 28, 18, 30),
    datetime(2025, 12, 2, 6, 15),
    datetime(2025, 12, 22, 23, 30),
    datetime(2025, 12, 28),
    datetime(2025, 12, 29),
]
STEPS_IN_SECONDS = [0, 0, 1, 59, 60, 120, 300, 600, 1800, 1860, 3600]

RAW_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2025",
    "2025-11-31T08:00:00+00:00",
    "0001-01-01T00:00:00Z",
    "9999-12-31T23:59:59Z",
    "1970-01-01T00:04:55.797208+00:00",
    "2025-12-29T00:00:00Z",
    "2025-12-29T05:30:00+05:30",
    "2025-12-30 12:00:00",
    "2025-12-30T23:59:59.999999",
    "2025-12-30T20:30:00.5-03:30",
    "2025-12-31T05:00:00.000001+00:00",
    "2026-01-01T08:59:59+09:00",
]
RAW_VALUES = {
    "timestamp": RAW_TIMESTAMPS,
    "user_id": [None, "", "u_1", "u_1", "u_2", "u_new"],
    "session_id": [None, "", "s_1", "s_1", "s_2", 'say "hi"\n'],
    "event_type": [
        None,
        "  ",
        " Purchase ",
        "purchase",
        "purchase\t",
        "PAGE_VIEW",
        "search",
    ],
    "product_id": PRODUCTS,
    "quantity": [
        None,
        "",
        "0",
        "2",
        " 3 ",
        "2.7",
        "-0.4",
        "-1",
        "two",
        "30000000000",
        "1d",
    ],
    "price": [
        None,
        "",
        "0",
        "12.5",
        " 7 ",
        "-19.5",
        "12,99",
        "$24.50",
        "NaN",
        "Infinity",
    ],
    "category": [*CATEGORIES, " bath  ", "   "],
    "search_query": [*SEARCH_QUERIES, "back\\slash\r"],
}
ARRIVAL_TIMES = [
    datetime(2025, 12, 30, 12),
    datetime(2025, 12, 30, 12, 4, 59),
    datetime(2025, 12, 30, 23, 55),
    datetime(2025, 12, 31),
    datetime(2025, 12, 31, 6),
    datetime(2026, 1, 1, 0, 10),
]
MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "503",
    '"text"',
    "{oops",
    '{"user_id": "cut',
    "{'a': 1}",
    "{}",
]
SCHEMA_DRIFT_OVERRIDES = [
    {},
    {"quantity": 3, "price": 35},
    {"quantity": 3.0, "price": 12.5},
    {"quantity": 2147483648},
    {"session_id": 16000009},
    {"user_id": False},
    {"userId": "u_1", "User_Id": "u_2"},
    {
        "device": {"user_id": "nested"},
        "tags": ["a"],
        "is_test": True,
        "": None,
        'a"b': "{",
    },
]


def _generate_event(rng: random.Random, user_id: str, session_id: str) -> dict:
    offset = timedelta(
        seconds=rng.choice(STEPS_IN_SECONDS), microseconds=rng.choice([0, 0, 1, -1])
    )
    return {
        "event_ts": (
            rng.choice(BASE_TIMESTAMPS) + offset if rng.random() > 0.04 else None
        ),
        "user_id": user_id,
        "session_id": session_id,
        "event_type": rng.choice(EVENT_TYPE_CHOICES),
        "product_id": rng.choice(PRODUCTS),
        "quantity": rng.choice([None, 0, 1, 2, 5]),
        "price": rng.choice([None, 0.0, 0.125, 10.0, 10.0, 10.0, 30.0, 99.99]),
        "category": rng.choice(CATEGORIES),
        "search_query": rng.choice(SEARCH_QUERIES),
    }


def _generate_history(rng: random.Random) -> list[dict]:
    events = [_generate_event(rng, "u_1", "s_1") for _ in range(900)]
    for index, user_id in enumerate(USERS):
        session_ids = ["", f"s_{index}", f"s_{index + (index % 4 > 0)}"]
        events += [
            _generate_event(rng, user_id, rng.choice(session_ids))
            for _ in range(15 * index + 3)
        ]
    events += [
        _generate_event(rng, "u_2", f"brief_{rng.randrange(60)}") for _ in range(120)
    ]
    for day in range(1, 13):
        purchase = {
            "event_ts": datetime(2025, 12, day, 9),
            "event_type": "purchase",
            "quantity": 1,
        }
        events.append(
            _generate_event(rng, "u_3", "daily")
            | purchase
            | {"price": 500.0 if day == 11 else day}
        )
    for event_type in EVENT_TYPES:
        overrides = {
            "event_ts": BASE_TIMESTAMPS[3],
            "event_type": event_type,
            "product_id": "p_1",
        }
        events += [
            _generate_event(rng, "u_4", "s_4") | overrides | {"search_query": "rake"}
        ] * 60
    events += rng.sample(events, 80)
    rng.shuffle(events)
    return events


def _generate_feed(rng: random.Random, history: list[dict]) -> list[dict]:
    records = [
        {name: rng.choice(RAW_VALUES[name]) for name in RAW_FIELDS} for _ in range(400)
    ]
    for event in history[:30]:
        raw_record = {
            name: None if value is None else str(value) for name, value in event.items()
        }
        records.append(raw_record | {"timestamp": raw_record["event_ts"] or "unknown"})
    records += rng.sample(records, 60) + records[-1:] * 200
    return [
        record
        | {"event_time": record["timestamp"], "landed_at": rng.choice(ARRIVAL_TIMES)}
        for record in records
    ]


def _generate_json_line(rng: random.Random) -> str:
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_LINES)
    fields = rng.sample(RAW_FIELDS, rng.choice([8, 9, 9]))
    record = {name: rng.choice(RAW_VALUES[name]) for name in fields} | rng.choice(
        SCHEMA_DRIFT_OVERRIDES
    )
    return json.dumps(record, ensure_ascii=rng.random() < 0.5)


def _generate_line_records(rng: random.Random) -> list[dict]:
    short_file = [_generate_json_line(rng) for _ in range(12)]
    files = [
        [_generate_json_line(rng) for _ in range(num_lines)]
        for num_lines in (200, 60, 60, 60, 60)
    ]
    files += [
        short_file,
        short_file,
        short_file[::-1],
        short_file[:-1],
        [""],
        [" "],
        short_file,
        short_file,
        ["{}"],
    ]
    return [
        {
            "file_id": file_id,
            "line_no": 1 + position * (70_000 if file_id == 11 else 1),
            "landed_at": ARRIVAL_TIMES[file_id % len(ARRIVAL_TIMES)],
            "raw_line": line,
        }
        for file_id, lines in enumerate(files)
        for position, line in enumerate(lines)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all five input tables, keyed by table name."""
    rng = random.Random(seed)
    history = _generate_history(rng)
    product_categories = {"": "bath", "p_1": "bath", "p_2": "garden", "p_9": "x"}
    reported_counts = {0: 500, 1: 1, 2: None, 9: 0, 10: 4, 13: 1, 98: 0, 99: 7}
    return {
        "event_history": history,
        "bronze_events": _generate_feed(rng, history),
        "bronze_lines": _generate_line_records(rng),
        "upload_receipts": [
            dict(
                file_id=file_id,
                object_key=f"{file_id}.gz",
                landed_at=ARRIVAL_TIMES[0],
                event_count=count,
            )
            for file_id, count in reported_counts.items()
        ],
        "product_catalog": [
            {"product_id": product_id, "category": category}
            for product_id, category in product_categories.items()
        ],
    }
