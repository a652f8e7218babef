"""Column names, status values and table schemas. All times are UTC, stored as TIMESTAMP_NTZ."""

# Machine statuses: running normally (OK), near a limit (ALERT) and over a limit (FAILURE).
OK = "OK"
ALERT = "ALERT"
FAILURE = "FAILURE"
STATUSES = (OK, ALERT, FAILURE)

# Inclusive range of units that a machine with status OK produces between two readings.
UNITS_PER_READING = (1, 5)

SENSORS = ("temperature", "vibration", "energy_kw")
STATUS_SENSORS = ("temperature", "vibration")
MEASURES = (*SENSORS, "production_count")
HOUR_COLUMNS = ("year", "month", "day", "hour")

EVENT_KEY = ("event_id",)
READING_KEY = ("event_id", "machine_id", "timestamp")
MESSAGE_KEY = ("topic_partition", "topic_offset")
KPI_KEY = ("machine_id", *HOUR_COLUMNS)

# Event fields, in wire format order.
EVENT_SCHEMA = {
    "event_id": "string",
    "machine_id": "string",
    "timestamp": "timestamp_ntz",
    "temperature": "double",
    "vibration": "double",
    "energy_kw": "double",
    "status": "string",
    "production_count": "int",
}
WIRE_EVENT_SCHEMA = {**EVENT_SCHEMA, "timestamp": "string"}
DELIVERED_EVENT_SCHEMA = {**EVENT_SCHEMA, "ingested_at": "timestamp_ntz"}

MESSAGE_SCHEMA = {
    "topic_partition": "bigint",
    "topic_offset": "bigint",
    "broker_time": "timestamp_ntz",
    "value": "binary",
}

LOGGER_READING_SCHEMA = {
    "reading_no": "bigint",
    "machine_no": "bigint",
    "timestamp": "string",
    "temperature": "string",
    "vibration": "string",
    "energy_kw": "string",
    "status": "string",
    "production_count": "string",
}

# Machine catalogue columns, in CSV column order.
MACHINE_SCHEMA = {
    "machine_id": "string",
    "type": "string",
    "model": "string",
    "manufacturer": "string",
    "location": "string",
    "install_date": "date",
    "max_temperature": "double",
    "max_vibration": "double",
    "max_energy_kw": "double",
}

CATALOGUE_LINE_SCHEMA = {
    "line_no": "bigint",
    "file_name": "string",
    "line_text": "string",
}
REVISION_DATE_SCHEMA = {"line_no": "bigint", "valid_from": "timestamp_ntz"}

# Relevant work order types: scheduled downtime and unscheduled repairs.
PLANNED = "PLANNED"
REPAIR = "REPAIR"

_PERIOD_FIELDS = {
    "machine_id": "string",
    "starts_at": "timestamp_ntz",
    "ends_at": "timestamp_ntz",
}
PLANNED_SHIFT_SCHEMA = {
    "shift_no": "bigint",
    **_PERIOD_FIELDS,
    "ideal_cycle_seconds": "double",
}
WORK_ORDER_SCHEMA = {"order_no": "bigint", **_PERIOD_FIELDS, "kind": "string"}
QUALITY_REJECT_SCHEMA = {
    "reject_no": "bigint",
    "machine_id": "string",
    "made_at": "timestamp_ntz",
    "rejected_units": "int",
}

# Logs from other plant systems. The first column of each schema is its primary key.
PLANT_LOG_SCHEMAS = {
    "shifts": PLANNED_SHIFT_SCHEMA,
    "orders": WORK_ORDER_SCHEMA,
    "rejects": QUALITY_REJECT_SCHEMA,
}


def to_ddl(schema: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
