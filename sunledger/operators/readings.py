"""Readings: each clean power reading joined to its plant's weather at the
same instant and labelled ok, down or suspect.

Weather grows with the fleet and the period, so it is joined by shuffle on
(plant_id, reading_time) unless adaptive execution sees at run time that it
is small enough to broadcast. ``readings_from_lines`` deduplicates the
generation lines inside the partitioning that this join needs, so the
largest relation is shuffled only once on its way from raw lines to
readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.config import DEFAULT, FleetConfig
from sunledger.functions.columns import reading_status
from sunledger.operators.cleaning import first_in_file_order


def generation_by_plant(generation_lines: DataFrame, inverters: DataFrame) -> DataFrame:
    """Clean generation rows tagged with their plant, partitioned for the weather join.

    ``generation_lines`` are normalized lines with file positions. Tagging
    before deduplicating gives the same rows as deduplicating first: every
    line of a key meets every plant of its inverter, so each (key, plant)
    pair keeps the same first line.
    """
    tagged = generation_lines.join(inverters.select("inverter_id", "plant_id"), "inverter_id")
    return first_in_file_order(
        tagged.repartition("plant_id", "reading_time"), ["plant_id", "reading_time", "inverter_id"]
    ).select("reading_time", "plant_id", "inverter_id", "dc_power", "ac_power", "daily_yield", "total_yield")


def _label(joined: DataFrame, cfg: FleetConfig) -> DataFrame:
    return joined.select(
        "reading_time",
        "plant_id",
        "inverter_id",
        "dc_power",
        "ac_power",
        "daily_yield",
        "ambient_temp",
        "module_temp",
        "irradiation",
        reading_status(F.col("irradiation"), F.col("ac_power"), cfg).alias("status"),
    )


def readings_from_lines(
    generation_lines: DataFrame, inverters: DataFrame, weather: DataFrame, cfg: FleetConfig = DEFAULT
) -> DataFrame:
    """Readings straight from normalized generation lines and clean weather."""
    return _label(generation_by_plant(generation_lines, inverters).join(weather, ["plant_id", "reading_time"]), cfg)


def readings(generation: DataFrame, inverters: DataFrame, weather: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Readings from stored clean tables: exact-instant inner joins, no interpolation."""
    tagged = generation.join(inverters.select("inverter_id", "plant_id"), "inverter_id")
    return _label(tagged.join(weather, ["plant_id", "reading_time"]), cfg)


def daylight_sample(readings_df: DataFrame, n: int = 5) -> DataFrame:
    """A join smoke check: ``n`` readings with the sun up (lowest keys first)."""
    return (
        readings_df.where(F.col("irradiation") > 0)
        .select("reading_time", "inverter_id", "ac_power", "irradiation")
        .orderBy("reading_time", "inverter_id")
        .limit(n)
    )
