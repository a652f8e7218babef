"""Row-level transformations applied to raw events and logger readings."""

from pyspark.sql import DataFrame, SparkSession

from millwatch.operators import readings
from millwatch.queries.common import (
    DERIVED_STATUS,
    EVENT_FIELDS,
    IS_COMPLETE,
    event_time_sql,
)
from millwatch.schemas import (
    EVENT_SCHEMA,
    MACHINE_SCHEMA,
    READING_KEY,
    SENSORS,
    STATUS_SENSORS,
)
from millwatch.sources.datasets import Dataset

_ENRICHED = "machine_events LEFT JOIN machines USING (machine_id)"

_CLAMPED_SENSORS = ", ".join(
    f"if({name} IS NULL, NULL, greatest(0, least({name}, 1.3::DOUBLE * max_{name}))) AS {name}"
    for name in SENSORS
)

# Cast via VARCHAR so the decimal matches the double's string representation. Ties after an even
# digit are truncated to implement half-even rounding.
_ROUNDED_SENSORS = ", ".join(
    f"""if(abs({name}::VARCHAR::DECIMAL(38, 20)) % 0.02 = 0.005,
           trunc({name}::VARCHAR::DECIMAL(38, 20), 2),
           round({name}::VARCHAR::DECIMAL(38, 20), 2))::VARCHAR::DOUBLE AS {name}"""
    for name in SENSORS
)

_TYPED_SENSORS = ", ".join(
    rf"""if(regexp_full_match({name}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST({name} AS DOUBLE)), TRY_CAST({name} AS DOUBLE), NULL) AS {name}"""
    for name in SENSORS
)

_TEXT_IDS = (
    "'evt-' || reading_no AS event_id, printf('MCH-%04d', machine_no) AS machine_id"
)

_FIELDS_PRESENT = " + ".join(
    f"({name} IS NOT NULL)::INT" for name in ("timestamp", *SENSORS, "production_count")
)


def _load_enriched_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return readings.enrich_with_machines(dataset.deliveries(), dataset.machines())


def enrich_with_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each raw event with its machine's metadata and sensor limits."""
    return _load_enriched_deliveries(spark, data_dir).select(
        *(EVENT_SCHEMA | MACHINE_SCHEMA), "known_machine"
    )


ENRICH_WITH_MACHINES_SQL = f"""
SELECT {EVENT_FIELDS}, machines.* EXCLUDE (machine_id),
       machines.machine_id IS NOT NULL AS known_machine
FROM {_ENRICHED}"""


def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw event's reported status and the status derived from its machine's limits."""
    classified_df = readings.classify_status(_load_enriched_deliveries(spark, data_dir))
    return classified_df.select(
        *READING_KEY, *STATUS_SENSORS, "status", "derived_status"
    )


CLASSIFY_STATUS_SQL = f"""
SELECT event_id, machine_id, timestamp, temperature, vibration, status,
       {DERIVED_STATUS} AS derived_status
FROM {_ENRICHED}"""


def gate_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw event's production count and credited count (zero unless status is OK)."""
    credited_df = readings.zero_non_ok_production(Dataset(spark, data_dir).deliveries())
    return credited_df.select(
        *READING_KEY, "status", "production_count", "credited_count"
    )


GATE_PRODUCTION_SQL = """
SELECT event_id, machine_id, timestamp, status, production_count,
       if(status = 'OK', production_count, 0) AS credited_count
FROM machine_events"""


def clamp_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each raw event's sensor values to their plausible range."""
    clamped_df = readings.clamp_sensors(_load_enriched_deliveries(spark, data_dir))
    return clamped_df.select(*READING_KEY, *SENSORS, "clamped")


CLAMP_SENSORS_SQL = f"""
SELECT * EXCLUDE (sent), sent IS DISTINCT FROM [temperature, vibration, energy_kw] AS clamped
FROM (SELECT event_id, machine_id, timestamp, [temperature, vibration, energy_kw] AS sent,
             {_CLAMPED_SENSORS}
      FROM {_ENRICHED})"""


def round_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each raw event's sensor values to the precision of the wire format."""
    rounded_df = readings.round_sensors(Dataset(spark, data_dir).deliveries())
    return rounded_df.select(*READING_KEY, *SENSORS)


ROUND_SENSORS_SQL = f"""
SELECT event_id, machine_id, timestamp, {_ROUNDED_SENSORS} FROM machine_events"""


def format_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logger reading's numeric IDs and its formatted event and machine IDs."""
    formatted_df = readings.with_formatted_ids(
        Dataset(spark, data_dir).logger_readings()
    )
    return formatted_df.select("reading_no", "machine_no", "event_id", "machine_id")


FORMAT_ID_SQL = f"SELECT reading_no, machine_no, {_TEXT_IDS} FROM logger_readings"


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each logger reading's fields to their target types and count parse failures."""
    return readings.cast_measures(Dataset(spark, data_dir).logger_readings())


CAST_MEASURES_SQL = rf"""
SELECT * EXCLUDE (sent), sent - ({_FIELDS_PRESENT}) AS unreadable_fields
FROM (SELECT {_FIELDS_PRESENT} AS sent, reading_no, machine_no,
             {event_time_sql("trim(timestamp, ' ')")} AS timestamp, {_TYPED_SENSORS}, status,
             if(regexp_full_match(production_count, ' *[+-]?\d+ *'),
                TRY_CAST(production_count AS INT), NULL) AS production_count
      FROM logger_readings)"""


def logger_readings_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logger readings to the event schema, dropping those missing a machine or timestamp."""
    dataset = Dataset(spark, data_dir)
    return readings.logger_readings_to_events(
        dataset.logger_readings(), dataset.machines()
    )


LOGGER_READINGS_TO_EVENTS_SQL = f"""
WITH typed AS (SELECT *, {_TEXT_IDS} FROM ({CAST_MEASURES_SQL})),
clamped AS (SELECT * REPLACE ({_CLAMPED_SENSORS}) FROM typed LEFT JOIN machines USING (machine_id)),
classified AS (SELECT * REPLACE (coalesce(status, {DERIVED_STATUS}) AS status) FROM clamped)
SELECT event_id, machine_id, timestamp, {_ROUNDED_SENSORS}, status,
       if(status = 'OK', production_count, 0) AS production_count
FROM classified WHERE {IS_COMPLETE}"""
