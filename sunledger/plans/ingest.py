"""Full refresh of the base tables from raw logs.

Reads both inverter layouts and the weather log by column name, repairs DC
per plant before deduplication, parses times, keeps the first line per key
and stores plants, inverters, generation and weather together. The schema's
rules are checked on the lines' keys before anything is written: key or
required-column violations stop the load and leave the current tables as
they were; orphan references are only reported.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.config import DEFAULT, FleetConfig
from sunledger.operators import profile, quality
from sunledger.operators.partitions import partition_by_rows
from sunledger.operators.readings import daylight_sample, readings
from sunledger.plans.fleet import Fleet
from sunledger.plans.store import TableStore

log = logging.getLogger(__name__)

BASE_TABLES = ("plants", "inverters", "generation", "weather")


class LoadRejected(RuntimeError):
    """The load broke a key or required-column rule; nothing was stored."""


def _distinct_keys(lines: DataFrame, rows: int, *key: str) -> DataFrame:
    return partition_by_rows(lines.select(*key), rows, *key).distinct()


def constraint_report(fleet: Fleet) -> DataFrame:
    """check_constraints of the fleet's base tables, from the keys of the raw lines alone.

    A clean table has each key once, so the distinct keys of the lines are its
    rows: no measurement is read or repaired, and nothing needs to be stored.
    """
    generation = _distinct_keys(fleet.energy_lines, fleet.raw_generation.count(), "reading_time", "inverter_id")
    weather = _distinct_keys(fleet.weather_lines, fleet.raw_weather.count(), "reading_time", "plant_id")
    return quality.check_constraints(fleet.plants, fleet.inverters, generation, weather)


def validate(report: DataFrame) -> None:
    """Raise on violated keys or required columns; orphan references are only logged."""
    rules = report.collect()  # twelve rows, one per rule
    blocking = [r for r in rules if r["violations"] > 0 and not r["rule"].startswith("fk")]
    if blocking:
        details = ", ".join(f"{r['table_name']}.{r['rule']}={r['violations']}" for r in blocking)
        raise LoadRejected(f"load rejected, nothing stored: {details}")
    for r in rules:
        if r["violations"] > 0:
            log.warning("orphan references in %s (%s): %d rows", r["table_name"], r["rule"], r["violations"])


def load_tables(fleet: Fleet, store: TableStore) -> DataFrame:
    """Validate, then store the four base tables together; returns the load report.

    A rejected load writes nothing. Generation and weather are stored by day.
    """
    validate(constraint_report(fleet))
    tables = {"plants": fleet.plants, "inverters": fleet.inverters, "generation": fleet.generation, "weather": fleet.weather}
    store.replace(tables, daily=("generation", "weather"))
    stored = {name: store.read(name) for name in BASE_TABLES}
    sample = daylight_sample(readings(stored["generation"], stored["inverters"], stored["weather"]))
    sample.show(truncate=False)
    return profile.table_row_counts(stored)


def ingest_telemetry(
    spark: SparkSession, root: str, store_root: str | None = None, cfg: FleetConfig = DEFAULT
) -> DataFrame:
    """Load the raw logs under ``root`` into the table store and report row counts."""
    fleet = Fleet.from_folder(spark, root, cfg)
    return load_tables(fleet, TableStore(spark, store_root)).orderBy(F.col("table_name"))
