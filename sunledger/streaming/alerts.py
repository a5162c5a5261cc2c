"""Outage alerts from streamed lines: one alert per inverter day with at
least an hour of zero output in sun.

A line that comes earlier in its file but arrives later can replace a stored
reading, so a day's count may also fall. Every touched inverter day is
therefore stored with its present count, and an alert stands while its latest
count does; one raised on a line that was replaced is withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.config import DEFAULT, FleetConfig
from sunledger.functions.columns import STATUS_DOWN
from sunledger.plans.deliveries import DeliveryStore
from sunledger.streaming.energy import touched_readings
from sunledger.streaming.logstream import FILES_PER_BATCH, run_to_completion

ALERTS = "day date, plant_id bigint, inverter_id string, down_readings bigint, first_down timestamp_ntz, last_down timestamp_ntz"


def down_readings_updates(view: DeliveryStore, cfg: FleetConfig = DEFAULT) -> dict[str, DataFrame]:
    down = F.when(F.col("status") == F.lit(STATUS_DOWN), F.col("reading_time"))
    days = touched_readings(view, cfg).groupBy("day", "plant_id", "inverter_id")
    return {"down_readings": days.agg(F.count(down).alias("down_readings"), F.min(down).alias("first_down"), F.max(down).alias("last_down"))}


def stream_outage_alerts(
    spark: SparkSession, root: str, folder: str | None = None, cfg: FleetConfig = DEFAULT, files: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the logs under ``root``; return every outage alert with its latest counts."""
    store = run_to_completion(
        spark, root, "outage_alerts", derive=lambda view: down_readings_updates(view, cfg), folder=folder, cfg=cfg, files=files
    )
    least = int(round(cfg.downtime_hours * cfg.readings_per_hour))
    return store.derived("down_readings", ALERTS, ["day", "inverter_id"]).where(F.col("down_readings") >= least)
