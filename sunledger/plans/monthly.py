"""Closed months: expected power and plant reports by month, in which a run
writes only the months whose lines have changed.

Each month is calibrated by its own readings. What a run stores of a month
depends on that month's lines alone, so a month with the same lines as at its
last run is left as it is, files included.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.config import DEFAULT, FleetConfig
from sunledger.operators import cleaning, metrics, model
from sunledger.operators.lookup import lookup_table
from sunledger.operators.readings import readings_from_lines
from sunledger.plans.fleet import Fleet
from sunledger.plans.store import TableStore
from sunledger.session import shared_dir

CLOSED, EXPECTED, PLANTS = "closed_months", "expected_power_by_month", "plants_by_month"
_SCHEMAS = {
    EXPECTED: "reading_time timestamp_ntz, inverter_id string, expected_ac double",
    PLANTS: "plant_id bigint, actual_kwh double, expected_kwh double, performance_ratio double, lost_kwh double, "
    "lost_to_downtime_kwh double, availability_pct double",
}


def _month() -> Column:
    return F.trunc(F.to_date("reading_time"), "month").alias("month")


def month_marks(lines: list[DataFrame], cfg: FleetConfig) -> dict:
    """Per month, a mark that changes with any of its lines or with the settings: one value a month."""
    hashed = reduce(DataFrame.unionByName, (df.select(_month(), F.xxhash64(*df.columns).alias("line")) for df in lines))
    rows = hashed.groupBy("month").agg(F.count("*").alias("n"), F.bit_xor("line").alias("all")).collect()
    settings = hashlib.sha1(repr(cfg).encode()).hexdigest()[:8]
    return {r["month"]: f"{r['n']}:{r['all']}:{settings}" for r in rows}


def read_months(store: TableStore, name: str, versions: dict) -> DataFrame:
    """A table by month, each month in the version it was last written in; other versions are not read."""
    partitions = f"{_SCHEMAS[name]}, version string, month date"
    if not versions:
        return store.spark.createDataFrame([], partitions).drop("version")
    folders = [store.path(name, version) for version in sorted(set(versions.values()))]
    rows = store.spark.read.schema(partitions).option("basePath", f"{store.root}/{name}").parquet(*folders)
    current = (
        (F.col("version") == version) & F.col("month").isin([m for m, v in versions.items() if v == version])
        for version in sorted(set(versions.values()))
    )
    return rows.where(reduce(Column.__or__, current)).drop("version")


def close_months(fleet: Fleet, store: TableStore) -> dict:
    """Write every month that is new or has changed; returns the version that holds each month of the fleet."""
    spark, cfg = store.spark, fleet.cfg
    marks = month_marks([fleet.energy_lines, fleet.weather_lines], cfg)
    closed = {r["month"]: (r["mark"], r["version"]) for r in store.read(CLOSED).collect()} if store.has(CLOSED) else {}
    changed = [month for month, mark in marks.items() if closed.get(month, ("", ""))[0] != mark]
    if changed:
        in_changed = F.trunc(F.to_date("reading_time"), "month").isin(changed)
        weather = cleaning.clean_weather(fleet.weather_lines.where(in_changed))
        columns = ("reading_time", "plant_id", "inverter_id", "ac_power", "module_temp", "irradiation", "status")
        readings = readings_from_lines(fleet.energy_lines.where(in_changed), fleet.inverters, weather, cfg)
        readings = model.daylight(readings).select(*columns).checkpoint()
        modeled = model.modeled_by_month(readings, lookup_table(model.plant_capacity_by_month(readings, cfg)), cfg)
        expected = modeled.select("month", "reading_time", "inverter_id", "expected_ac").hint("rebalance", F.col("month"))
        version = store.stage({EXPECTED: expected, PLANTS: metrics.plant_months(modeled, cfg)}, by="month")
        closed |= {month: (marks[month], version) for month in changed}
        rows = [(month, *found) for month, found in closed.items()]
        store.replace({CLOSED: spark.createDataFrame(rows, "month date, mark string, version string").coalesce(1)})
    return {month: closed[month][1] for month in marks}


def monthly_plant_report(spark: SparkSession, root: str, store_root: str | None = None, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Close the months of the logs under ``root``; return energy, losses and availability by month and plant.

    Months are stored under ``store_root``, by default a folder of their own
    for each log folder. Months that are no longer in the logs stay stored, but
    are not returned.
    """
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    store = TableStore(spark, store_root or f"{shared_dir(spark)}/sunledger_months/{digest}")
    versions = close_months(Fleet.from_folder(spark, root, cfg), store)
    found = read_months(store, PLANTS, versions)
    return found.select("month", *(c for c in found.columns if c != "month"))
