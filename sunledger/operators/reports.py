"""Top-k reports, plant headline figures and dashboard drill-downs.

Rankings run across the whole fleet and are deterministic: a NULL ratio
ranks lowest, and ties fall to the lower inverter id, then the earlier day.
Sort-then-limit is planned as a distributed top-k (each task keeps its own
k best), so no full sort of the input happens. Drill-downs filter the
fleet-wide results, so capacity and ratios never depend on the selection.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.columns import ratio


def lowest_inverters(inverter_perf: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` inverters with the lowest rounded whole-period ratio."""
    return inverter_perf.orderBy(F.col("performance_ratio").asc_nulls_first(), "inverter_id").limit(k)


def worst_inverters(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` inverter summaries with the lowest ratio."""
    return summary.orderBy(F.col("performance_ratio").asc_nulls_first(), "inverter_id").limit(k)


def worst_days(flagged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` flagged inverter days with the largest loss; NULL loss ranks last."""
    return flagged.orderBy(F.col("lost_kwh").desc_nulls_last(), "inverter_id", "day").limit(k)


def plant_kpis(summary: DataFrame, plant_id: int | None = None) -> DataFrame:
    """Headline figures per plant from the inverters' rounded summary values."""
    selected = summary if plant_id is None else summary.where(F.col("plant_id") == F.lit(plant_id))
    return (
        selected.groupBy("plant_id")
        .agg(
            F.sum("actual_kwh").alias("__actual"),
            F.sum("expected_kwh").alias("__expected"),
            F.sum("lost_kwh").alias("lost_kwh"),
            F.sum("lost_to_downtime_kwh").alias("__down"),
            F.avg("availability_pct").alias("avg_availability_pct"),
        )
        .select(
            "plant_id",
            ratio(F.col("__actual"), F.col("__expected")).alias("performance_ratio"),
            "lost_kwh",
            ratio(F.col("__down"), F.col("lost_kwh")).alias("downtime_share"),
            "avg_availability_pct",
        )
    )


def list_plants(plants: DataFrame) -> DataFrame:
    return plants.select("plant_id")


def inverter_ranking(summary: DataFrame, plant_id: int) -> DataFrame:
    """One plant's inverter summaries, worst ratio first."""
    return summary.where(F.col("plant_id") == F.lit(plant_id)).orderBy(
        F.col("performance_ratio").asc_nulls_first(), "inverter_id"
    )


def daily_energy(daily: DataFrame, plant_id: int | None = None) -> DataFrame:
    """A plant's daily series: sums of the inverters' rounded daily energies."""
    selected = daily if plant_id is None else daily.where(F.col("plant_id") == F.lit(plant_id))
    return selected.groupBy("plant_id", "day").agg(
        F.sum("actual_kwh").alias("actual_kwh"), F.sum("expected_kwh").alias("expected_kwh")
    )


def plant_flags(flagged: DataFrame, plant_id: int) -> DataFrame:
    """All flagged days of one plant, largest loss first."""
    return flagged.where(F.col("plant_id") == F.lit(plant_id)).orderBy(
        F.col("lost_kwh").desc_nulls_last(), "inverter_id", "day"
    )


def inverter_days(daily: DataFrame, inverter_id: str) -> DataFrame:
    """The days on which one inverter has daylight data, ascending."""
    return daily.where(F.col("inverter_id") == F.lit(inverter_id)).select("day").orderBy("day")


def inverter_day_detail(modeled: DataFrame, inverter_id: str, day: date) -> DataFrame:
    """Intraday actual and expected power of one inverter on one day, daylight only."""
    return (
        modeled.where((F.col("inverter_id") == F.lit(inverter_id)) & (F.to_date("reading_time") == F.lit(day)))
        .select("reading_time", F.col("ac_power").alias("actual_kw"), F.col("expected_ac").alias("expected_kw"))
        .orderBy("reading_time")
    )
