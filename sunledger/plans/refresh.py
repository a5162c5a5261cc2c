"""Fleet refresh: the whole chain from raw logs to the per-inverter summary.

Runs the load, the quality checks, the model and the loss analysis in that
order on one input, storing every intermediate table. A rejected load stops
the run before anything is stored. Every later step reads the tables the
load stored, and the analysis uses the expected power of the same
calibration that the stored performance table holds. The quality and loss
reports are views of their names, with all rows; their first rows are printed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.config import DEFAULT, FleetConfig
from sunledger.plans.analysis import attribute_losses
from sunledger.plans.fleet import Fleet, StoredFleet
from sunledger.plans.ingest import load_tables
from sunledger.plans.modeling import run_model
from sunledger.plans.store import TableStore


def fleet_refresh(spark: SparkSession, root: str, store_root: str | None = None, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Refresh every stored table from the raw logs under ``root``; return the inverter summary."""
    store = TableStore(spark, store_root)
    load_tables(Fleet.from_folder(spark, root, cfg), store).show()
    loaded = StoredFleet(store, cfg=cfg)
    loaded.quality_report.createOrReplaceTempView("quality_checks")
    spark.table("quality_checks").show(truncate=False)
    run_model(loaded, store)
    store.replace(
        {"daily_performance": loaded.daily, "flagged_days": loaded.flagged, "inverter_summary": loaded.summary}
    )
    attribute_losses(store.read("daily_performance"), store.read("flagged_days"), store.read("inverter_summary"))
    return store.read("inverter_summary")
