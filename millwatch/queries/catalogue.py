"""Queries that load, export and update the machine catalogue and compare it with telemetry."""

from pyspark.sql import DataFrame, SparkSession

from millwatch.operators import fleet, history
from millwatch.plans.intake import (
    apply_catalogue_revisions,
    validate_and_route_catalogue_lines,
)
from millwatch.plans.lake import Lake
from millwatch.queries.common import DERIVED_STATUS
from millwatch.schemas import MACHINE_SCHEMA
from millwatch.session import new_scratch_path
from millwatch.sources import catalogue
from millwatch.sources.datasets import Dataset

_NINE_FIELDS = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(MACHINE_SCHEMA))

_ACCEPTED_LINES = rf"""(
    WITH split AS (
        SELECT line_no, file_name,
               unnest(regexp_extract(line_text, '^{_NINE_FIELDS}$', {list(MACHINE_SCHEMA)}))
        FROM (FROM catalogue_lines QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name))),
    unquoted AS (
        SELECT line_no, file_name, nullif(replace(
                   regexp_replace(COLUMNS({list(MACHINE_SCHEMA)}), '^"(.*)"$', '\1'), '""', '"'), '')
        FROM split)
    SELECT * REPLACE (
        TRY_CAST(install_date AS DATE) AS install_date,
        TRY_CAST(max_temperature AS DOUBLE) AS max_temperature,
        TRY_CAST(max_vibration AS DOUBLE) AS max_vibration,
        TRY_CAST(max_energy_kw AS DOUBLE) AS max_energy_kw)
    FROM unquoted
    WHERE machine_id IS NOT NULL
      AND install_date IS NOT DISTINCT FROM strftime(TRY_CAST(install_date AS DATE), '%Y-%m-%d')
      AND regexp_full_match(
          coalesce(COLUMNS('^max_'), '0'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))"""


def read_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid catalogue CSV lines into typed rows and quarantine the invalid lines."""
    lake = Lake.in_scratch_space(spark)
    lines = Dataset(spark, data_dir).catalogue_lines()
    return validate_and_route_catalogue_lines(lines, lake.rejected_lines).drop(
        "line_no"
    )


READ_MACHINES_SQL = f"SELECT * EXCLUDE (line_no) FROM {_ACCEPTED_LINES}"


def write_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalogue as CSV and read it back."""
    path = new_scratch_path(spark, "machines")
    catalogue.write_machines(Dataset(spark, data_dir).machines(), path)
    return catalogue.read_machines(spark, path)


WRITE_MACHINES_SQL = """
SELECT * REPLACE (
    nullif(machine_id, '') AS machine_id, nullif(type, '') AS type, nullif(model, '') AS model,
    nullif(manufacturer, '') AS manufacturer, nullif(location, '') AS location)
FROM machines"""


def catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revisions into the catalogue and return it with the outcome for each machine."""
    data = Dataset(spark, data_dir)
    lake = Lake.in_scratch_space(spark)
    lake.catalogue.overwrite(data.machines())
    revisions = validate_and_route_catalogue_lines(
        data.catalogue_lines(), lake.rejected_lines
    )
    return apply_catalogue_revisions(revisions, lake.catalogue)


CATALOGUE_UPSERT_SQL = f"""
WITH revised AS (
    SELECT * EXCLUDE (line_no, file_name) FROM {_ACCEPTED_LINES}
    QUALIFY line_no = max(line_no) OVER (PARTITION BY machine_id)),
changed AS (FROM revised EXCEPT FROM machines)
SELECT *, if(machine_id IN (SELECT machine_id FROM machines), 'updated', 'inserted') AS outcome
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM machines ANTI JOIN changed USING (machine_id)"""


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each machine as reporting, silent (no events) or unregistered (not catalogued)."""
    data = Dataset(spark, data_dir)
    return fleet.catalogue_coverage(data.deliveries(), data.machines())


CATALOGUE_COVERAGE_SQL = """
SELECT machine_id,
       CASE WHEN count(m.machine_id) = 0 THEN 'unregistered'
            WHEN count(e.machine_id) = 0 THEN 'silent' ELSE 'reporting' END AS coverage,
       location, count(e.machine_id) AS deliveries,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM machine_events e FULL JOIN machines m USING (machine_id)
WHERE machine_id IS NOT NULL GROUP BY machine_id, location"""


def _load_dated_revisions(data: Dataset, lake: Lake) -> DataFrame:
    accepted = validate_and_route_catalogue_lines(
        data.catalogue_lines(), lake.rejected_lines
    )
    return history.get_dated_revisions(accepted, data.revision_dates())


_DATED_REVISIONS = f"""(
    SELECT * EXCLUDE (file_name) FROM {_ACCEPTED_LINES} JOIN revision_dates USING (line_no)
    WHERE valid_from IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY machine_id, valid_from))"""


def catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the catalogue's SCD Type 2 history, with each version's validity period."""
    data = Dataset(spark, data_dir)
    lake = Lake.in_scratch_space(spark)
    versions = history.build_catalogue_history(
        data.machines(), _load_dated_revisions(data, lake)
    )
    lake.catalogue_history.overwrite(versions)
    return lake.catalogue_history.read()


_ATTRIBUTES = ", ".join(list(MACHINE_SCHEMA)[1:])

CATALOGUE_HISTORY_SQL = f"""
SELECT machine_id, (row_number() OVER in_order)::INT AS version_no, valid_from,
       lead(valid_from) OVER in_order AS valid_to, {_ATTRIBUTES}
FROM (FROM (FROM machines UNION ALL BY NAME FROM {_DATED_REVISIONS})
      QUALIFY ({_ATTRIBUTES}) IS DISTINCT FROM lag(({_ATTRIBUTES})) OVER (
          PARTITION BY machine_id ORDER BY valid_from NULLS FIRST))
WINDOW in_order AS (PARTITION BY machine_id ORDER BY valid_from NULLS FIRST)"""


def limits_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delivery to its machine's limits as of event time and derive the status."""
    data = Dataset(spark, data_dir)
    cols = "event_id", "machine_id", "timestamp", "temperature", "vibration", "status"
    revisions = _load_dated_revisions(data, Lake.in_scratch_space(spark))
    return history.join_limits_as_of(
        data.deliveries().select(*cols), data.machines(), revisions
    )


LIMITS_AS_OF_SQL = f"""
SELECT *, {DERIVED_STATUS} AS derived_status
FROM (SELECT event_id, e.machine_id, timestamp, temperature, vibration, status, line_no,
             if(line_no IS NULL, m.max_temperature, r.max_temperature) AS max_temperature,
             if(line_no IS NULL, m.max_vibration, r.max_vibration) AS max_vibration
      FROM machine_events e
      ASOF LEFT JOIN {_DATED_REVISIONS} r ON r.machine_id = e.machine_id AND timestamp >= valid_from
      LEFT JOIN machines m ON m.machine_id = e.machine_id AND timestamp IS NOT NULL)"""
