"""Checks that look behind the model: what caused a gap, whether an inverter
keeps up with its neighbours, and whether the assumed temperature response
holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.config import DEFAULT, FleetConfig
from sunledger.functions.columns import STATUS_OK, energy_kwh, ratio, round_half_up, unit_output


def peer_comparison(power: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per inverter day: energy beside that of the plant's median inverter at the same instants.

    ``power`` has reading_time, plant_id, inverter_id and ac_power, one row per
    key. An instant's median covers one plant's inverters, so its group stays
    small however long the period is. Instants without output anywhere are left out.
    """
    instant = Window.partitionBy("plant_id", "reading_time")
    known = power.where(F.col("ac_power").isNotNull()).withColumn("peer_power", F.median("ac_power").over(instant))
    return (
        known.where(F.col("peer_power") > 0)
        .groupBy(F.to_date("reading_time").alias("day"), "plant_id", "inverter_id")
        .agg(
            energy_kwh(F.sum("ac_power"), cfg).alias("actual_kwh"),
            energy_kwh(F.sum("peer_power"), cfg).alias("peer_kwh"),
        )
        .withColumn("peer_ratio", round_half_up(ratio(F.col("actual_kwh"), F.col("peer_kwh")), 3))
        .withColumn("below_peers", F.col("peer_ratio") < F.lit(cfg.flag_ratio))
    )


def fit_temperature_response(readings_df: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per plant, the capacity and temperature coefficient that fit its healthy strong-sun readings best.

    Power is linear in capacity and in capacity times coefficient, so five sums
    per plant give the least-squares answer. Both values are NULL when all
    readings share one module temperature.
    """
    sun, power = F.col("irradiation"), F.col("ac_power")
    heat = sun * (F.col("module_temp") - F.lit(cfg.temp_ref))
    sums = (
        readings_df.where((F.col("status") == STATUS_OK) & (sun > cfg.strong_sun))
        .where(power.isNotNull() & F.col("module_temp").isNotNull())
        .groupBy("plant_id")
        .agg(
            F.sum(sun * sun).alias("ss"), F.sum(sun * heat).alias("sh"), F.sum(heat * heat).alias("hh"),
            F.sum(sun * power).alias("sp"), F.sum(heat * power).alias("hp"),
            (F.min("module_temp") < F.max("module_temp")).alias("varies"),
            F.count(F.lit(1)).alias("n_readings"),
        )
    )
    capacity = F.col("sp") * F.col("hh") - F.col("hp") * F.col("sh")
    slope = F.col("ss") * F.col("hp") - F.col("sh") * F.col("sp")
    return sums.select(
        "plant_id",
        F.when(F.col("varies"), ratio(capacity, F.col("ss") * F.col("hh") - F.col("sh") * F.col("sh"))).alias("capacity_kw"),
        F.when(F.col("varies"), ratio(slope, capacity)).alias("temp_coeff"),
        "n_readings",
    )


def explain_data_gaps(
    generation: DataFrame, inverters: DataFrame, weather: DataFrame, capacity: DataFrame, cfg: FleetConfig = DEFAULT
) -> DataFrame:
    """Each gap in an inverter's readings, with the energy its lifetime counter gained meanwhile.

    A counter that stood still in sunshine means that the inverter was down; one
    that moved, that only the logger was. Without a usable counter or sunshine
    the cause is unknown. The missing instants meet the weather by equal time.
    """
    step = F.expr(f"INTERVAL {cfg.interval_minutes} MINUTES")
    following = Window.partitionBy("inverter_id").orderBy("reading_time")
    after = lambda name: F.lead(name).over(following)
    produced = after("total_yield") - F.col("total_yield") - energy_kwh(after("ac_power"), cfg)
    gaps = (
        generation.select(
            "inverter_id", (F.col("reading_time") + step).alias("gap_start"), after("reading_time").alias("resumed"),
            round_half_up(produced).alias("produced_kwh"),
        )
        .where(F.col("resumed") > F.col("gap_start"))
        .join(inverters.select("inverter_id", "plant_id"), "inverter_id")
    )
    instants = F.sequence("gap_start", F.col("resumed") - F.expr("INTERVAL 0.000001 SECONDS"), step)
    missing = gaps.withColumn("reading_time", F.explode(instants)).join(weather, ["plant_id", "reading_time"], "left")
    sunny = F.col("irradiation") > 0
    expected = F.col("capacity_kw") * unit_output(F.col("irradiation"), F.col("module_temp"), cfg)
    unknown = F.col("produced_kwh").isNull() | (F.col("produced_kwh") < 0) | (F.col("sunny_instants") == 0)
    return (
        missing.join(capacity.select("plant_id", "capacity_kw"), "plant_id", "left")
        .groupBy("plant_id", "inverter_id", "gap_start", "produced_kwh")
        .agg(
            F.max("reading_time").alias("gap_end"),
            F.count(F.lit(1)).alias("n_missing"),
            round_half_up(energy_kwh(F.sum(F.when(sunny, expected)), cfg)).alias("expected_kwh"),
            F.count_if(F.col("irradiation") > cfg.sun_up).alias("sunny_instants"),
        )
        .select(
            "plant_id", "inverter_id", "gap_start", "gap_end", "n_missing", "produced_kwh", "expected_kwh",
            F.when(unknown, "unknown").when(F.col("produced_kwh") == 0, "down").otherwise("logger").alias("cause"),
        )
    )
