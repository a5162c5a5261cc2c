"""Expected-output model: PVWatts unit output, plant capacity calibration and
expected power per daylight reading.

Capacity is one value per plant, calibrated on the whole period, shared by
all the plant's inverters. It is a small per-plant table, so joining it back
is a lookup that adaptive execution broadcasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.config import DEFAULT, FleetConfig
from sunledger.functions.columns import STATUS_OK, ratio, unit_output
from sunledger.operators.quantiles import approx_quantile, exact_quantile


def daylight(readings_df: DataFrame) -> DataFrame:
    """Readings that count toward energy: irradiation above zero."""
    return readings_df.where(F.col("irradiation") > 0)


def model_output_unit(readings_df: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Expected power per kW of capacity for every daylight reading."""
    return daylight(readings_df).select(
        "reading_time",
        "inverter_id",
        "plant_id",
        unit_output(F.col("irradiation"), F.col("module_temp"), cfg).alias("unit_output"),
    )


def implied_capacity(readings_df: DataFrame, cfg: FleetConfig = DEFAULT, *columns: Column) -> DataFrame:
    """Capacity implied by each healthy strong-sun reading: AC over unit output, beside any other columns asked for."""
    healthy = readings_df.where((F.col("status") == STATUS_OK) & (F.col("irradiation") > cfg.strong_sun))
    return healthy.select(
        "plant_id",
        *columns,
        ratio(F.col("ac_power"), unit_output(F.col("irradiation"), F.col("module_temp"), cfg)).alias("implied"),
    ).where(F.col("implied").isNotNull())


def plant_capacity(readings_df: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Exact interpolated quantile (default p90) of implied capacity per plant."""
    return exact_quantile(
        implied_capacity(readings_df, cfg),
        ["plant_id"],
        "implied",
        cfg.capacity_quantile,
        out="capacity_kw",
        accuracy=cfg.quantile_accuracy,
    ).select("plant_id", "capacity_kw")


def plant_capacity_by_month(readings_df: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """plant_capacity per calendar month, so that new months leave the values of past ones alone."""
    month = F.trunc(F.to_date("reading_time"), "month").alias("month")
    return exact_quantile(
        implied_capacity(readings_df, cfg, month),
        ["plant_id", "month"],
        "implied",
        cfg.capacity_quantile,
        out="capacity_kw",
        accuracy=cfg.quantile_accuracy,
    ).select("plant_id", "month", "capacity_kw", F.col("n").alias("n_readings"))


def approx_plant_capacity(readings_df: DataFrame, cfg: FleetConfig = DEFAULT, accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate capacity quantile (rank error n / accuracy)."""
    return approx_quantile(
        implied_capacity(readings_df, cfg), ["plant_id"], "implied", cfg.capacity_quantile, out="capacity_kw", accuracy=accuracy
    ).select("plant_id", "capacity_kw")


def modeled_readings(readings_df: DataFrame, capacity: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Daylight readings with expected power beside actual power.

    Expected power is added as a column instead of being stored and joined
    back by key, so every energy metric reads one lineage. A plant without
    capacity keeps its rows with NULL expected power.
    """
    return (
        daylight(readings_df)
        .join(capacity.select("plant_id", "capacity_kw"), "plant_id", "left")
        .select(
            "reading_time",
            "plant_id",
            "inverter_id",
            "ac_power",
            "module_temp",
            "irradiation",
            "status",
            (F.col("capacity_kw") * unit_output(F.col("irradiation"), F.col("module_temp"), cfg)).alias("expected_ac"),
        )
    )


def modeled_by_month(readings_df: DataFrame, capacity: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """modeled_readings with month, and expected power from the capacity that plant_capacity_by_month gives that month."""
    months = daylight(readings_df).withColumn("month", F.trunc(F.to_date("reading_time"), "month"))
    expected = F.col("capacity_kw") * unit_output(F.col("irradiation"), F.col("module_temp"), cfg)
    return months.join(capacity.drop("n_readings"), ["plant_id", "month"], "left").withColumn("expected_ac", expected).drop("capacity_kw")


def expected_power(modeled: DataFrame) -> DataFrame:
    """The performance table: expected AC power per daylight reading."""
    return modeled.select("reading_time", "inverter_id", "expected_ac")
