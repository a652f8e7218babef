"""Twelve sample messages around midnight, few enough to verify every layer's output by hand."""

import json

FIELDS = ("temperature", "vibration", "energy_kw", "status", "production_count")


def make_message(event_id, machine_id, time, *values):
    base_fields = {"event_id": event_id, "machine_id": machine_id, "timestamp": time}
    return json.dumps(base_fields | dict(zip(FIELDS, values, strict=False)))


# The data quality issues in these messages are synthetic.
MESSAGES = [
    make_message("first", "A", "2025-12-31T23:00:00+00:00", 70, 2, 4, "OK", 3),
    make_message("first", "A", "2025-12-31T23:00:00+00:00", 70, 2, 4, "OK", 3),
    make_message("offset", "A", "2026-01-01T00:20:00+01:00", 95, 3, 5, "ALERT", 0),
    make_message("failure", "A", "2025-12-31T23:40:00+00:00", 105, 4, 6, "FAILURE", 0),
    make_message("last", "A", "2025-12-31T23:58:00.123456+00:00", 80, 3, 5, "OK", 5),
    make_message("mistyped", "B", "2025-12-31T23:30:00+00:00", "hot", 1, 3),
    make_message("midnight", "B", "2026-01-01T00:00:00+00:00", 60, 1, 3, "OK", 2),
    make_message("future", "B", "2026-01-01T00:30:00+00:00", 72, 1, 3, "OK", 4),
    make_message("too late", "B", "2025-12-31T22:59:59+00:00", 50, 1, 3, "OK", 1),
    make_message("no machine", None, "2025-12-31T23:10:00+00:00"),
    make_message("no time", "A", "junk"),
    "{oops",
]
