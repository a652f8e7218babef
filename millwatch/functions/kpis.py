"""KPI definitions, split into two steps so that all reports can share them.

Events are first aggregated into *totals*: additive sums and counts that can be rolled up across
machines or hours. :func:`kpis` derives the published metrics from these totals, so averages are
always computed over events and never as an average of averages.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from millwatch.functions.limits import has_status
from millwatch.schemas import ALERT, FAILURE, OK, SENSORS

STATUS_COUNTS = {"failures": FAILURE, "alerts": ALERT, "ok_events": OK}

TOTALS = (
    "readings",
    *(f"{sensor}_{stat}" for stat in ("sum", "count") for sensor in SENSORS),
    "total_production_count",
    *STATUS_COUNTS,
)


def production_total() -> Column:
    """Sum the units produced, returning null rather than 0 if no event has a count."""
    return F.sum("production_count").alias("total_production_count")


def status_counts() -> list[Column]:
    """Count events per known status, ignoring null and unknown statuses."""
    return [
        count_if(has_status(status)).alias(name)
        for name, status in STATUS_COUNTS.items()
    ]


def event_totals() -> list[Column]:
    """Return the aggregate expressions that compute the ``TOTALS`` columns from events."""
    return [
        count("*").alias("readings"),
        *(F.sum(sensor).alias(f"{sensor}_sum") for sensor in SENSORS),
        *(count(sensor).alias(f"{sensor}_count") for sensor in SENSORS),
        production_total(),
        *status_counts(),
    ]


def sensor_average(sensor: str) -> Column:
    """Compute a sensor's average from its totals, or null if it has no readings."""
    return try_divide(f"{sensor}_sum", f"{sensor}_count").alias(f"avg_{sensor}")


def efficiency() -> Column:
    """Compute units produced / (failures + alerts + 1); the 1 avoids division by zero."""
    fault_count = col("failures") + col("alerts")
    return (col("total_production_count") / (fault_count + 1)).alias("efficiency")


def kpis() -> list[Column]:
    """Derive the published KPIs from the ``TOTALS`` columns."""
    return [
        *(sensor_average(sensor) for sensor in SENSORS),
        *(col(name) for name in ("total_production_count", *STATUS_COUNTS)),
        efficiency(),
    ]
