"""A small test dataset dense with edge cases. All data, including malformed rows, is synthetic.

Timestamps lie on a five-minute grid, so ties and exact boundaries are common. The data is skewed:
one machine sends a third of the events. Machines at the same location tend to fail together.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from millwatch import schemas
from tests.rows import at, make_event, machine

SCHEMAS = {
    "machine_events": schemas.DELIVERED_EVENT_SCHEMA,
    "event_updates": {**schemas.EVENT_SCHEMA, "humidity": "double"},
    "machine_messages": schemas.MESSAGE_SCHEMA,
    "logger_readings": schemas.LOGGER_READING_SCHEMA,
    "machines": schemas.MACHINE_SCHEMA,
    "catalogue_lines": schemas.CATALOGUE_LINE_SCHEMA,
    "revision_dates": schemas.REVISION_DATE_SCHEMA,
    "planned_shifts": schemas.PLANNED_SHIFT_SCHEMA,
    "quality_rejects": schemas.QUALITY_REJECT_SCHEMA,
    "work_orders": schemas.WORK_ORDER_SCHEMA,
}

BUSY_MACHINE = "MCH-0001"

MACHINES = [
    machine(BUSY_MACHINE, manufacturer="Acme", install_date=date(2025, 1, 1)),
    machine(
        "MCH-0002",
        manufacturer="ACME ",
        install_date=date(2021, 6, 1),
        model=' a,"b"\\\r\n',
    ),
    machine(
        "MCH-0003", install_date=date(2026, 1, 1), model="", max_temperature=100 / 1.01
    ),
    machine(
        "MCH-0004",
        type="press",
        location="yard",
        manufacturer="Müller",
        max_vibration=0.0,
    ),
    machine("MCH-0005", type="press", location="yard", max_temperature=None),
    machine("MCH-0006", type=None, location=None),
    machine("MCH-0007", type="oven", location="", max_energy_kw=-1.0),
    machine("MCH-0008", type="never reports", location="attic"),
]

_SENDER_IDS = [*(entry["machine_id"] for entry in MACHINES[:-1]), "mch-0001", ""]
_EVENT_MINUTES = [*range(-360, 125, 5), *range(650, 730, 5), *range(1250, 1470, 5)]
# Effective time of each catalogue line, including out-of-order, tied and missing values.
_REVISION_MINUTES = {
    1: 0,
    2: None,
    4: -60,
    5: 0,
    7: -120,
    14: 60,
    15: 60,
    16: 700,
    17: 1300,
    18: 0,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_EDGE_CASE_OVERRIDES = [
    *({name: None} for name in schemas.EVENT_SCHEMA),
    *(
        {"status": status}
        for status in ("ok", "FAILURE ", "", "ALERT", "ALERT", "ALERT")
    ),
    *({"temperature": value} for value in (0.0, -99.9, 90.0, 100.0, 2.675, 99999.0)),
    *(
        {"event_id": duplicate_id}
        for duplicate_id in ("", "evt-1", "evt-1", "evt-2\n", "évt-3")
    ),
    *({"production_count": count} for count in (-1, 255)),
    {"vibration": 0.0},
    {"energy_kw": -99.9},
    {"timestamp": datetime(2000, 1, 1)},
]
_MALFORMED_MESSAGES = [
    None,
    b"",
    b"\xff\xfe",
    b"[1]",
    b'{"event_id": "evt-1"',
    b"null",
    b"{} {}",
]
_NUMERIC_STRINGS = [
    " 7",
    "+1e2",
    "-.5",
    "3.",
    "2.665",
    "95",
    "1,5",
    "9F",
    "NaN",
    "",
    "1e999",
    None,
]


def write_table(
    directory: Path, table_name: str, rows: list[dict], file: str | None = None
) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table_name].items()]
    )
    directory.mkdir(parents=True, exist_ok=True)
    # A running stream skips hidden files, so it never reads a partially written file.
    temp_path = directory / "_unfinished"
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
    temp_path.rename(directory / f"{file or table_name}.parquet")


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the dataset's rows, keyed by table name."""
    rng = random.Random(seed)
    deliveries = _make_deliveries(rng)
    return {
        "machine_events": deliveries,
        "event_updates": [
            _make_correction(rng, row) for row in rng.choices(deliveries, k=150)
        ],
        "machine_messages": [
            _make_message(rng, *entry) for entry in enumerate(deliveries)
        ],
        "logger_readings": [_make_logger_reading(rng, row) for row in deliveries[:200]],
        "machines": MACHINES,
        "catalogue_lines": _make_catalogue_lines(),
        "revision_dates": [
            {"line_no": line_no, "valid_from": None if minute is None else at(minute)}
            for line_no, minute in _REVISION_MINUTES.items()
        ],
        "planned_shifts": [_make_shift(rng, shift_no) for shift_no in range(80)],
        "quality_rejects": [_make_reject(rng, reject_no) for reject_no in range(300)],
        "work_orders": [_make_work_order(rng, order_no) for order_no in range(250)],
    }


def _make_period(rng: random.Random, durations: list[int]) -> dict:
    start = rng.choice(_EVENT_MINUTES)
    period = {
        "machine_id": rng.choice([*_SENDER_IDS, *[BUSY_MACHINE] * 3, "MCH-0008"]),
        "starts_at": at(start),
        "ends_at": at(start + rng.choice(durations)),
    }
    return period | {rng.choice(list(period)): None} if rng.random() < 0.1 else period


def _make_shift(rng: random.Random, shift_no: int) -> dict:
    cycle_seconds = rng.choice([60.0, 90.5, 600.0, 0.0, -1.0, None])
    return {"shift_no": shift_no, "ideal_cycle_seconds": cycle_seconds} | _make_period(
        rng, [0, 5, 60, 480, 1800]
    )


def _make_work_order(rng: random.Random, order_no: int) -> dict:
    kind = rng.choice(["PLANNED", "REPAIR", "REPAIR", "INSPECTION", "repair ", None])
    return {"order_no": order_no, "kind": kind} | _make_period(
        rng, [-5, 0, 5, 30, 30, 120]
    )


def _make_reject(rng: random.Random, reject_no: int) -> dict:
    period = _make_period(rng, [0, 0, 30, 35])
    units = rng.choice([1, 2, 5, 900, 0, -1, None])
    return period | {
        "reject_no": reject_no,
        "made_at": period["ends_at"],
        "rejected_units": units,
    }


def _make_deliveries(rng: random.Random) -> list[dict]:
    rows = []
    for machine_id in _SENDER_IDS:
        for minute in _EVENT_MINUTES:
            for _ in range(3 if machine_id == BUSY_MACHINE else rng.random() < 0.7):
                rows.append(_make_reading(rng, f"evt-{len(rows)}", machine_id, minute))
    rows += rng.choices(rows, k=120)
    rows = [
        row | rng.choice(_EDGE_CASE_OVERRIDES) if rng.random() < 0.2 else row
        for row in rows
    ]
    rng.shuffle(rows)
    return rows


def _make_reading(
    rng: random.Random, event_id: str, machine_id: str, minute: int
) -> dict:
    is_failing = minute % 180 >= 140 and rng.random() < 0.8
    load = 1.05 if is_failing else rng.choice([0.5, 0.6, 0.6, 0.7, 0.92])
    status = "FAILURE" if is_failing else "ALERT" if load > 0.9 else "OK"
    is_sensor_stuck = machine_id == "MCH-0003" and minute < 0
    return make_event(
        event_id,
        minute + rng.choice([0, 0, 0, 0, 1 / 60_000_000, rng.random()]),
        machine_id,
        temperature=round(100 * rng.gauss(load, 0.04), 2),
        vibration=2.2 if is_sensor_stuck else round(4 * rng.gauss(load, 0.04), 2),
        energy_kw=round(8 * rng.gauss(load, 0.1), 2),
        status=status,
        production_count=rng.randint(1, 5) if status == "OK" else 0,
        ingested_at=at(minute + rng.choice([0, 0, 0, 0.5, 1, 5, 60, 60.5, 120, -30])),
    )


def _make_correction(rng: random.Random, row: dict) -> dict:
    changes = [
        {},
        {"timestamp": at(rng.choice(_EVENT_MINUTES))},
        {"machine_id": "MCH-0002"},
    ]
    changes += [
        {"event_id": f"evt-new-{rng.randrange(20)}"},
        rng.choice(_EDGE_CASE_OVERRIDES),
    ]
    return row | rng.choice(changes) | {"humidity": rng.choice([None, 40.0, 55.5])}


def _make_timestamp_string(
    rng: random.Random, timestamp: datetime | None
) -> str | None:
    if timestamp is None:
        return rng.choice([None, "2026-02-30T00:00:00", "2026-01-01", "soon"])
    tz = timezone(timedelta(minutes=rng.choice([0, 330, -210])))
    with_offset = timestamp.replace(tzinfo=timezone.utc).astimezone(tz).isoformat()
    return rng.choice(
        [with_offset, with_offset, f"{timestamp.isoformat()}Z", str(timestamp)]
    )


def _make_message(rng: random.Random, index: int, row: dict) -> dict:
    fields = {name: row[name] for name in schemas.EVENT_SCHEMA}
    fields["timestamp"] = _make_timestamp_string(rng, row["timestamp"])
    schema_mismatches = [
        {"temperature": "61.5"},
        {"production_count": 2.0},
        {"vibration": [1]},
    ]
    schema_mismatches += [{"meta": {"status": "}"}}, {"Status": True}, {"event_id": 17}]
    if rng.random() < 0.1:
        fields |= rng.choice(schema_mismatches)
    value = json.dumps(fields, indent=rng.choice([None, None, 1])).encode()
    return {
        "topic_partition": index % 3,
        "topic_offset": index // 3 + index // 100,
        "broker_time": row["ingested_at"],
        "value": rng.choice(_MALFORMED_MESSAGES) if rng.random() < 0.05 else value,
    }


def _make_logger_reading(rng: random.Random, row: dict) -> dict:
    return {
        "reading_no": rng.choice([0, -5, 42, 2**40]),
        "machine_no": rng.choice([1, 1, 4, 5, 7, -7, 15000, None]),
        "timestamp": _make_timestamp_string(rng, row["timestamp"]),
        **{sensor: rng.choice(_NUMERIC_STRINGS) for sensor in schemas.SENSORS},
        "status": rng.choice([row["status"], None]),
        "production_count": rng.choice(["3", " +4 ", "3.0", "2147483648", "-", None]),
    }


def _make_catalogue_lines() -> list[dict]:
    header = ",".join(schemas.MACHINE_SCHEMA)
    files = {
        "first.csv": [
            header,
            'MCH-0001,lathe,"a, ""b""",Acme,hall,2025-01-01,100,4,8',
            "MCH-0004,press,,Müller,yard,,100.0,0,8e0",
            "",
            "MCH-0100, oven ,back\\slash,,,,,,",
            "MCH-0002,lathe,,,hall,2025-02-30,100,4,8",
        ],
        "second.csv": [
            header,
            'MCH-0001,"",,,,,,,',
            'MCH-0003,"lathe,,,hall,,100,4,8',
            'MCH-0003,lathe,,,hall,,"100,5",4,8',
            "MCH-0005,press",
            "MCH-0005,press,,,yard,,100,4,8,9",
            ",press,,,yard,,100,4,8",
        ],
        "third.csv": [
            header,
            *(f"MCH-0005,press,,,yard,,{limit},4,8" for limit in (50, 70, 70, "")),
            "mch-0001,,,,,,0,-1,",
        ],
    }
    lines = [(name, text) for name, texts in files.items() for text in texts]
    return [
        {"line_no": line_no, "file_name": name, "line_text": text}
        for line_no, (name, text) in enumerate(lines)
    ]
