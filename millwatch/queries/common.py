"""Default report times and DuckDB SQL fragments shared by the queries."""

from datetime import datetime

FIRST_DAY = datetime(2025, 12, 31)
SECOND_DAY = datetime(2026, 1, 1)
END_OF_RECORDING = datetime(2026, 1, 2)
REBUILD_TIME = datetime(2026, 1, 3)

EVENT_FIELDS = "event_id, machine_id, timestamp, temperature, vibration, energy_kw, status, production_count"

IS_COMPLETE = "machine_id IS NOT NULL AND timestamp IS NOT NULL"

IS_FAILURE = "(status IS NOT DISTINCT FROM 'FAILURE')"

STATUS_CLASS = (
    "CASE WHEN status IN ('OK', 'ALERT', 'FAILURE') THEN status ELSE 'OTHER' END"
)

MACHINE_EVENT_WINDOW = (
    "(PARTITION BY machine_id ORDER BY timestamp, event_id NULLS FIRST)"
)

HOUR_PARTS = """
    year(timestamp)::INT AS year, month(timestamp)::INT AS month,
    day(timestamp)::INT AS day, hour(timestamp)::INT AS hour"""

KPIS = """
    avg(temperature) AS avg_temperature, avg(vibration) AS avg_vibration,
    avg(energy_kw) AS avg_energy_kw, sum(production_count)::BIGINT AS total_production_count,
    count(*) FILTER (status = 'FAILURE') AS failures, count(*) FILTER (status = 'ALERT') AS alerts,
    count(*) FILTER (status = 'OK') AS ok_events,
    sum(production_count) / (count(*) FILTER (status IN ('FAILURE', 'ALERT')) + 1) AS efficiency"""

DERIVED_STATUS = """
    CASE WHEN temperature > max_temperature OR vibration > max_vibration THEN 'FAILURE'
         WHEN temperature + max_temperature + vibration + max_vibration IS NULL THEN NULL
         WHEN temperature > 0.9::DOUBLE * max_temperature
           OR vibration > 0.9::DOUBLE * max_vibration THEN 'ALERT'
         ELSE 'OK' END"""

SENSOR_LIMIT = """
    CASE sensor WHEN 'temperature' THEN max_temperature WHEN 'vibration' THEN max_vibration
                ELSE max_energy_kw END"""


def latest_per_key_sql(
    relation: str, key: str = "event_id", last_tie: str = "event_id"
) -> str:
    """Build a subquery that selects the latest complete row for each key."""
    return f"""(
    SELECT * FROM {relation} WHERE {IS_COMPLETE}
    QUALIFY row_number() OVER (
        PARTITION BY {key}
        ORDER BY timestamp DESC, event_id DESC, machine_id DESC, temperature DESC, vibration DESC,
                 energy_kw DESC, status DESC, production_count DESC, {last_tie} DESC) = 1)"""


def hourly_kpis_sql(events: str) -> str:
    """Build a query that aggregates events into gold KPIs by machine and hour."""
    return f"SELECT machine_id, {HOUR_PARTS}, {KPIS} FROM {events} GROUP BY ALL"


def event_time_sql(text: str) -> str:
    """Build an expression that parses an ISO-8601 string into a UTC timestamp."""
    iso = r"^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?)"
    iso += r"(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?$"
    local, sign, hours, minutes = (
        f"regexp_extract({text}, '{iso}', {n})" for n in (1, 2, 3, 4)
    )
    offset = (
        f"({sign} || '1')::INT * (('0' || {hours})::INT * 60 + ('0' || {minutes})::INT)"
    )
    return f"TRY_CAST({local} AS TIMESTAMP) - to_minutes({offset})"


def _json_number_sql(field: str) -> str:
    return f"""CASE WHEN json_type(body, '{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                     AND isfinite(TRY_CAST(body ->> '{field}' AS DOUBLE))
                    THEN TRY_CAST(body ->> '{field}' AS DOUBLE) END AS {field}"""


CLEAN_EVENTS = latest_per_key_sql("machine_events", last_tie="ingested_at")

# Clean events with the end of their validity interval as ``held_until``.
EVENT_SPANS = f"""(
    SELECT *, least(lead(timestamp, 1, timestamp) OVER {MACHINE_EVENT_WINDOW},
                    timestamp + INTERVAL 30 MINUTE) AS held_until
    FROM {CLEAN_EVENTS})"""

# One row per clean event and sensor, including null readings.
SENSOR_READINGS = f"""(
    FROM {CLEAN_EVENTS}
    UNPIVOT INCLUDE NULLS (reading FOR sensor IN (temperature, vibration, energy_kw)))"""

# Messages with event fields parsed from ``body``, which is the value if it is a JSON object.
PARSED_MESSAGES = f"""(
    SELECT *, body ->> 'event_id' AS event_id, body ->> 'machine_id' AS machine_id,
           {event_time_sql("(body ->> 'timestamp')")} AS timestamp,
           {_json_number_sql("temperature")},
           {_json_number_sql("vibration")},
           {_json_number_sql("energy_kw")},
           body ->> 'status' AS status,
           CASE WHEN json_type(body, 'production_count') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(body ->> 'production_count' AS INT) END AS production_count
    FROM (SELECT *, decode(value, 'ignore') AS text, encode(text) = value AS is_utf8,
                 if(is_utf8 AND try(json_type(text)) = 'OBJECT', text, NULL) AS body
          FROM machine_messages))"""
