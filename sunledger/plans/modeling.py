"""Model run: calibrate plant capacity, store expected power for every
daylight reading and report plant ratios and the weakest inverters.

The stored performance table is replaced as a whole, so no expected value
from an earlier calibration survives a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.config import DEFAULT, FleetConfig
from sunledger.functions.columns import round_half_up
from sunledger.operators import metrics, reports
from sunledger.plans.fleet import Fleet
from sunledger.plans.store import TableStore


def run_model(fleet: Fleet, store: TableStore, *, show_reports: bool = True) -> DataFrame:
    """Store the performance table of ``fleet`` and return it as stored.

    The reports are views of their names, with all rows; what is printed is their first rows.
    """
    store.replace({"performance": fleet.expected_power})
    capacity = fleet.capacity.select("plant_id", round_half_up(F.col("capacity_kw")).alias("capacity_kw"))
    found = {
        "plant_capacity": capacity.orderBy("plant_id"),
        "plant_performance": metrics.plant_performance(fleet.modeled, fleet.cfg).orderBy("plant_id"),
        "lowest_inverters": reports.lowest_inverters(metrics.inverter_performance(fleet.modeled, fleet.cfg)),
    }
    for name, report in found.items():
        report.createOrReplaceTempView(name)
        if show_reports:
            report.show()
    return store.read("performance")


def model_expected_power(
    spark: SparkSession, root: str, store_root: str | None = None, cfg: FleetConfig = DEFAULT
) -> DataFrame:
    """Calibrate, store and return expected power for the raw logs under ``root``."""
    store = TableStore(spark, store_root)
    return run_model(Fleet.from_folder(spark, root, cfg), store)


def expected_power(spark: SparkSession, root: str, store_root: str | None = None, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Replace the stored performance table and return its rows."""
    store = TableStore(spark, store_root)
    return run_model(Fleet.from_folder(spark, root, cfg), store, show_reports=False)
