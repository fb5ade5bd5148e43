"""Small input tables of edge-case rows. All data, including the corrupt JSON, is synthetic."""

import json
from datetime import timedelta
from random import Random

from tests.rows import (
    MONDAY,
    THURSDAY,
    TUESDAY,
    make_timestamp,
    bronze_file,
    make_page_responses,
    make_listing,
    make_record,
    make_response,
    snapshot,
    make_task_attempt,
)

# Run dates with gaps, spanning week and month boundaries.
DATES = [MONDAY + timedelta(days=n) for n in (0, 1, 3, 4, 6, 7, 8, 11, 12, 13)]

IDS = [None, "", " ", "0", "1", "01", "1.0", "a", "A", "é", "～", "😀", *"bcdefgh"]
NAMES = [
    None,
    "",
    " ",
    "ab",
    "Old Mill Ales",
    "OLD MILL ALES",
    "Old Mill Ale",
    'a"b\\c\nd',
    "🍺🍺🍺",
]
TYPES = [None, "", "false", "micro", "micro", "nano"]
LOCATIONS = [None, "", " ", "Unknown", "01", "a/b: c=%41", "Île", "île "]
LONGITUDES = [
    None,
    "",
    "NaN",
    "12,5",
    "1d",
    "180",
    "-179.99",
    " 179.98 ",
    "1.7999e2",
    "1e999",
]
LATITUDES = ["n/a", "0", ".01", "+0.", "-1e-2", "0.01\n", "٣", "90.1"]
PHONES = [None, None, None, "", "555", "555-0100", "(555) 0100", "555 0101", "555 0102"]
WEBSITES = [
    None,
    None,
    None,
    "",
    " ",
    "a.example",
    " A.example",
    "b.example",
    "5550100",
]

# Payloads that are not valid JSON arrays of objects, though some resemble one.
EDGE_CASE_BODIES = [
    "",
    " \n",
    "[ ]",
    "{ }",
    '""',
    "0",
    "0.0",
    "false",
    "null",
    "true",
    '"[]"',
    "<html>",
    '{"id": "1"}',
    '[{"id": "1"}',
    '[{"id": "1"}]]',
    '[{"id": "1"}] x',
    '[{"id": "1"}],[{"id": "2"}]',
    "[{'id': '1'}]",
    "[null]",
    '[{"id": "1"}, 7, [], ""]',
    json.dumps([make_listing("1"), json.dumps(make_listing("2"))]),
]

EDGE_CASE_LISTINGS = [
    make_listing(
        0, name=" ", brewery_type=False, state=2, latitude=0.0005, longitude=12.0
    ),
    make_listing("0", state_province=""),
    make_listing(
        "7", ID="other", owner={"id": "inner", "name": "Ü"}, tags=[1, "a"], state="01"
    ),
    make_listing(
        7, name='a"b\\c\nd 😀', state_province="a/b: c=%41", **{"a.b c": None, "": 1}
    ),
]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Return edge-case rows for each input table, keyed by table name."""
    rng = Random(7)
    return {
        "api_pages": _generate_responses(),
        "bronze_files": _files(),
        "raw_breweries": _generate_records(rng),
        "silver_breweries": _generate_snapshots(rng),
        "task_runs": _generate_task_attempts(rng),
        "layer_thresholds": [
            {"rule_id": n, "layer": layer, "severity": "warning", "min_rows": 5 * n}
            for n, layer in enumerate(["bronze", "silver", "gold", "gold", "Gold"])
        ],
    }


def _sample_fields(rng: Random, choices: dict[str, list]) -> dict:
    return {field: rng.choice(values) for field, values in choices.items()}


def _generate_listing_fields(rng: Random) -> dict:
    choices = {
        "name": NAMES,
        "brewery_type": TYPES,
        "address_2": [None, None, "x" * 20_000],
        "city": [None, "", "Vale", "Vale", "Vale"],
        "state_province": LOCATIONS,
        "state": [None, "", "01"],
        "longitude": LONGITUDES,
        "latitude": LATITUDES,
        "phone": PHONES,
        "website_url": WEBSITES,
    }
    return _sample_fields(rng, choices)


def _generate_records(rng: Random) -> list[dict]:
    rows = []
    for _ in range(120):
        day = rng.choice(DATES[:3])
        fetched_at = make_timestamp(day, minutes=rng.choice([0, 59, 60, 1439]))
        delay = timedelta(minutes=rng.choice([0, 0, 1, 60, 61, 3000]))
        timestamps = {"fetched_at": fetched_at, "landed_at": fetched_at + delay}
        source = {"feed_id": rng.randint(1, 3), "page": rng.randint(1, 3)}
        record_id = rng.randrange(-(2**63), 2**63)
        rows.append(
            make_record(record_id, rng.choice(IDS), day)
            | timestamps
            | source
            | _generate_listing_fields(rng)
        )
    rows.append(rows[0] | {"record_id": 0})
    for day, n_rows in zip(DATES[3:], (30, 14, 7, 50, 1, 2, 9)):
        rows += (make_record(len(rows), str(n // 2), day) for n in range(n_rows))
    rows.append(make_record(len(rows), None, DATES[-1] + timedelta(days=1), feed_id=2))
    return rows


def _generate_snapshots(rng: Random) -> list[dict]:
    rows = []
    for brewery_id in IDS:
        fields = _generate_listing_fields(rng)
        for day in DATES[:5]:
            if rng.random() < 0.3:
                fields = _generate_listing_fields(rng)
            if rng.random() < 0.7:
                rows.append(snapshot(brewery_id, day, **fields))
    return rows


def _generate_responses() -> list[dict]:
    valid_page = [make_listing("1", state="Norland"), make_listing("2")]
    other_page = [make_listing("3")]
    rows = [
        *make_page_responses(valid_page, other_page, [], valid_page),
        *make_page_responses(other_page, [make_listing("4", name="")], [], attempt=2),
        *make_page_responses(EDGE_CASE_LISTINGS, valid_page, [], feed_id=2),
        *make_page_responses(valid_page, [], feed_id=3),
        *make_page_responses(other_page, "{}", feed_id=3, attempt=2),
        *make_page_responses(valid_page, other_page, feed_id=4),
        *make_page_responses(
            [{"ID": "1", "name": "x", "brewery_type": None}, {}], [], feed_id=5
        ),
        *(
            make_response(page, valid_page, feed_id=6)
            for page in (-1, 0, 1, 3, 2**31 - 1)
        ),
        *(make_response(page, [], feed_id=7) for page in (0, 2)),
        make_response(1, [], feed_id=8, http_status=400),
        make_response(1, valid_page, feed_id=9, http_status=429),
        make_response(1, None, feed_id=10, http_status=None, elapsed_ms=None),
        make_response(1, None, feed_id=11),
        *make_page_responses([], day=THURSDAY),
    ]
    for feed_id, body in enumerate(EDGE_CASE_BODIES):
        rows += make_page_responses(valid_page, body, [], day=TUESDAY, feed_id=feed_id)
    return rows + rows[::3]


def _files() -> list[dict]:
    listings = [
        make_listing("1", state="Norland"),
        make_listing("1"),
        make_listing(None),
        {"name": "No id"},
    ]
    writes_by_date = {
        DATES[0]: [
            (1, [make_listing("9", state="Gone")]),
            (2, EDGE_CASE_LISTINGS),
            (1, listings),
            (3, ""),
        ],
        DATES[1]: [(1, listings), (1, "[]")],
        DATES[2]: [
            (1, '[{"id"'),
            (2, listings),
            (1, [make_listing("2", latitude="3")]),
        ],
        DATES[3]: [(1, listings), (2, listings), (2, "{}")],
        DATES[4]: [(1, [{}])],
        DATES[5]: [(-1, listings), *enumerate(EDGE_CASE_BODIES)],
    }
    writes = [
        (day, *write)
        for day, day_writes in writes_by_date.items()
        for write in day_writes
    ]
    return [
        bronze_file(file_id, content, day, feed_id)
        for file_id, (day, feed_id, content) in enumerate(writes, 8)
    ]


def _generate_task_attempts(rng: Random) -> list[dict]:
    choices = {
        "status": [
            "success",
            "success",
            "success",
            "failed",
            "upstream_failed",
            "Success",
        ],
        "seconds": [-1, 0, 0.000001, 5, 5, 90.5],
        "worker_pool": [None, "", "standard"],
        "rows_in": [None, -1, 0, 100, 2**50],
        "error_text": [
            None,
            "",
            "\nsecond line",
            "HTTP 503\n  at 1",
            "HTTP 429",
            "lost\r\n",
        ],
    }
    rows = [
        make_task_attempt(
            feed_id, task, day, try_number=n, **_sample_fields(rng, choices)
        )
        for feed_id in (1, 2, 3)
        for day in DATES
        for task in ("extract", "silver", "gold")
        for n in (1, 2)
        if rng.random() < 0.6
    ]
    for row in rng.sample(rows, 20):
        row[rng.choice(["started_at", "ended_at"])] = None
    return [
        *rows,
        *rows[::4],
        make_task_attempt(4, "cleanup", DATES[-1], worker_pool="new"),
    ]
