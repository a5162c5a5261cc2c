"""Running daylight energy per inverter and day from streamed power and
weather lines, late lines included.

After each micro-batch the plant days touched by newly stored power or
weather rows are recomputed from the store and stored with the batch; the
result is the latest row per inverter day. A power row whose weather comes
later is counted when that weather row arrives, since the weather row marks
its plant day as touched. An earlier line may replace a stored one and leave an
inverter day without daylight, so days without any are stored too and left
out of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.config import DEFAULT, FleetConfig
from sunledger.functions.columns import energy_kwh, reading_status, round_half_up
from sunledger.operators.lookup import lookup_table
from sunledger.plans.deliveries import DeliveryStore
from sunledger.streaming.logstream import FILES_PER_BATCH, run_to_completion

ENERGY = "day date, plant_id bigint, inverter_id string, actual_kwh double, n_readings bigint"


def touched_readings(view: DeliveryStore, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Stored readings of every plant day that the pending batch touched."""
    # One short row per plant day. Left to size estimates, all power rows may move to meet them.
    touched = lookup_table(
        view.batch_rows("generation")
        .select("plant_id", F.to_date("reading_time").alias("day"))
        .unionByName(view.batch_rows("weather").select("plant_id", F.to_date("reading_time").alias("day")))
        .distinct()
    )
    days = sorted({r["day"] for r in touched.select("day").distinct().collect()})
    power = view.stored("generation", days).select("reading_time", "inverter_id", "plant_id", "ac_power", F.to_date("reading_time").alias("day"))
    weather = view.stored("weather", days).select("plant_id", "reading_time", "irradiation")
    return (
        power.join(touched, ["plant_id", "day"], "left_semi")
        .join(weather, ["plant_id", "reading_time"])
        .withColumn("status", reading_status(F.col("irradiation"), F.col("ac_power"), cfg))
    )


def daily_energy_updates(view: DeliveryStore, cfg: FleetConfig = DEFAULT) -> dict[str, DataFrame]:
    daylight = F.col("irradiation") > 0
    updates = touched_readings(view, cfg).groupBy("day", "plant_id", "inverter_id").agg(
        round_half_up(energy_kwh(F.sum(F.when(daylight, F.col("ac_power"))), cfg)).alias("actual_kwh"),
        F.count_if(daylight).alias("n_readings"),
    )
    return {"daily_energy": updates}


def stream_daily_actual_energy(
    spark: SparkSession, root: str, folder: str | None = None, cfg: FleetConfig = DEFAULT, files: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the logs under ``root``; return daylight energy per inverter day."""
    store = run_to_completion(
        spark, root, "daily_actual_energy", derive=lambda view: daily_energy_updates(view, cfg), folder=folder, cfg=cfg, files=files
    )
    return store.derived("daily_energy", ENERGY, ["day", "inverter_id"]).where("n_readings > 0")
