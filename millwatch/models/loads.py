"""Load features: sensor values scaled by machine limits, comparable across machine sizes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor

from millwatch.functions.limits import PLAUSIBLE_RATIO, load
from millwatch.operators.readings import join_catalogue
from millwatch.schemas import SENSORS

LOADS = ("temperature_load", "vibration_load", "energy_load")


def with_plausible_loads(events: DataFrame, machines: DataFrame) -> DataFrame:
    """Add catalogue and load columns, keeping events whose loads are all non-null and plausible."""
    loads = {name: load(sensor) for name, sensor in zip(LOADS, SENSORS, strict=True)}
    enriched = join_catalogue(events, machines).withColumns(loads)
    for name in LOADS:
        enriched = enriched.filter(col(name).between(0, PLAUSIBLE_RATIO))
    return enriched


def grid_cell(step: float) -> list[Column]:
    """Return the columns that bin an event's loads into grid cells of width ``step``.

    Plausible loads fall into a bounded number of cells regardless of the event count. A model
    fitted to the cells' weighted means therefore scans the events once, not once per iteration.
    """
    return [floor(col(name) / step).alias(f"{name}_cell") for name in LOADS]
