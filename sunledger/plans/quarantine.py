"""A load that bad lines cannot stop: generation and weather from the readable
lines, and every other line stored with the reason it was set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.config import DEFAULT, FleetConfig
from sunledger.operators import cleaning, quarantine
from sunledger.operators.lookup import lookup_table
from sunledger.plans.store import TableStore
from sunledger.session import shared_dir
from sunledger.sources.logs import load_raw_logs


def quarantine_lines(spark: SparkSession, root: str, store_root: str | None = None, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Store generation, weather and the lines set aside, and return the latter.

    Rows stored and lines set aside add up to the distinct lines read. Lines
    delivered again are copies and change nothing. The DC test looks at all
    readable lines, as in a strict load, so without bad lines both tables equal
    those of a strict load.
    """
    shared_dir(spark)
    logs = load_raw_logs(spark, root)
    lines = quarantine.read_generation_lines(logs)
    decision = lookup_table(cleaning.dc_decision(cleaning.dc_tests(lines.where(F.col("reason").isNull()), cfg), cfg))
    # Judged once, then split into what is stored and what is set aside.
    generation = quarantine.judge_lines(cleaning.fix_dc_scale(lines, decision, cfg), "SOURCE_KEY").checkpoint()
    weather = quarantine.judge_lines(quarantine.read_weather_lines(logs), "PLANT_ID").checkpoint()
    store = TableStore(spark, store_root)
    kept = F.col("reason").isNull()
    store.replace(
        {
            "generation": generation.where(kept).select(
                "reading_time",
                F.col("SOURCE_KEY").alias("inverter_id"),
                F.col("DC_POWER").alias("dc_power"),
                F.col("AC_POWER").alias("ac_power"),
                F.col("DAILY_YIELD").alias("daily_yield"),
                F.col("TOTAL_YIELD").alias("total_yield"),
            ),
            "weather": weather.where(kept).select(
                "reading_time",
                F.col("PLANT_ID").alias("plant_id"),
                F.col("AMBIENT_TEMPERATURE").alias("ambient_temp"),
                F.col("MODULE_TEMPERATURE").alias("module_temp"),
                F.col("IRRADIATION").alias("irradiation"),
            ),
            "set_aside": quarantine.set_aside(generation).unionByName(quarantine.set_aside(weather)),
        }
    )
    return store.read("set_aside")
