"""Energy metrics over modeled readings: daily performance, flags, the
per-inverter summary and the loss reports built on them.

Rounding happens at exactly the documented points, because its order shows
in the results: flags test the rounded daily ratio, a flagged day's loss is
the difference of rounded energies, the summary's loss rounds a sum of
differences, and plant reports add the inverters' rounded values. All
rounding is half away from zero and every division is NULL on a zero or
NULL divisor. Nothing is clamped.

All aggregates combine map-side before their shuffle, so the skewed plant
is split across tasks until only one partial row per group remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.config import DEFAULT, FleetConfig
from sunledger.functions.columns import STATUS_DOWN, energy_kwh, ratio, round_half_up

def _is_down() -> F.Column:
    return F.col("status") == F.lit(STATUS_DOWN)


def unrounded_daily(modeled: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per inverter day: unrounded energies, down hours and ratio."""
    return (
        modeled.groupBy(F.to_date("reading_time").alias("day"), "plant_id", "inverter_id")
        .agg(
            energy_kwh(F.sum("ac_power"), cfg).alias("actual"),
            energy_kwh(F.sum("expected_ac"), cfg).alias("expected"),
            (F.count_if(_is_down()) / F.lit(cfg.readings_per_hour)).alias("hours_down"),
        )
        .withColumn("ratio", ratio(F.col("actual"), F.col("expected")))
    )


def daily_performance(modeled: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per inverter and calendar day, with the plant's unweighted mean ratio that day."""
    plant_day = Window.partitionBy("day", "plant_id")
    return unrounded_daily(modeled, cfg).select(
        "day",
        "plant_id",
        "inverter_id",
        round_half_up(F.col("actual")).alias("actual_kwh"),
        round_half_up(F.col("expected")).alias("expected_kwh"),
        "hours_down",
        round_half_up(F.col("ratio"), 3).alias("performance_ratio"),
        round_half_up(F.avg("ratio").over(plant_day), 3).alias("plant_avg_ratio"),
    )


def plant_day_average(modeled: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Peer benchmark per plant day: mean unrounded inverter ratio and inverter count."""
    return (
        unrounded_daily(modeled, cfg)
        .groupBy("day", "plant_id")
        .agg(round_half_up(F.avg("ratio"), 3).alias("plant_avg_ratio"), F.count(F.lit(1)).alias("n_inverters"))
    )


def flagged_days(daily: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Inverter days whose rounded ratio is below the flag ratio, with loss and reason."""
    return daily.where(F.col("performance_ratio") < F.lit(cfg.flag_ratio)).select(
        "day",
        "plant_id",
        "inverter_id",
        "performance_ratio",
        "plant_avg_ratio",
        "hours_down",
        (F.col("expected_kwh") - F.col("actual_kwh")).alias("lost_kwh"),
        F.when(F.col("hours_down") >= F.lit(cfg.downtime_hours), F.lit("downtime"))
        .otherwise(F.lit("underperforming"))
        .alias("reason"),
    )


def _energy_measures() -> list[F.Column]:
    return [F.sum("ac_power").alias("__ac"), F.sum("expected_ac").alias("__exp")]


def _energy_columns(cfg: FleetConfig) -> list[F.Column]:
    return [
        round_half_up(energy_kwh(F.col("__ac"), cfg)).alias("actual_kwh"),
        round_half_up(energy_kwh(F.col("__exp"), cfg)).alias("expected_kwh"),
        round_half_up(ratio(F.col("__ac"), F.col("__exp")), 3).alias("performance_ratio"),
    ]


def plant_performance(modeled: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per plant over the whole period: actual and expected energy and their ratio."""
    return modeled.groupBy("plant_id").agg(*_energy_measures()).select("plant_id", *_energy_columns(cfg))


def inverter_performance(modeled: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """The same three measures per inverter."""
    return (
        modeled.groupBy("plant_id", "inverter_id")
        .agg(*_energy_measures())
        .select("plant_id", "inverter_id", *_energy_columns(cfg))
    )


def _summary(modeled: DataFrame, keys: list[str], cfg: FleetConfig) -> DataFrame:
    """Energies, ratio, lost energy, loss to downtime and availability of all readings with the same keys.

    The loss sums per-reading differences, so a reading with NULL actual
    power adds to expected energy but not to the loss.
    """
    return (
        modeled.groupBy(*keys)
        .agg(
            *_energy_measures(),
            F.sum(F.col("expected_ac") - F.col("ac_power")).alias("__lost"),
            F.sum(F.when(_is_down(), F.col("expected_ac")).otherwise(F.lit(0.0))).alias("__down_exp"),
            F.count_if(_is_down()).alias("__down"),
            F.count_if(F.col("irradiation") > F.lit(cfg.sun_up)).alias("__sunny"),
        )
        .select(
            *keys,
            *_energy_columns(cfg),
            round_half_up(energy_kwh(F.col("__lost"), cfg)).alias("lost_kwh"),
            round_half_up(energy_kwh(F.col("__down_exp"), cfg)).alias("lost_to_downtime_kwh"),
            round_half_up(F.lit(100.0) * (F.lit(1.0) - ratio(F.col("__down"), F.col("__sunny"))), 1).alias(
                "availability_pct"
            ),
        )
    )


def inverter_summary(modeled: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per inverter over the whole period: see _summary."""
    return _summary(modeled, ["plant_id", "inverter_id"], cfg)


def plant_months(modeled: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per month and plant: see _summary. Sums of the plant's readings are rounded once."""
    return _summary(modeled, ["month", "plant_id"], cfg)


def loss_by_plant(summary: DataFrame) -> DataFrame:
    """Per plant: total loss, loss to downtime and the downtime share in percent."""
    return (
        summary.groupBy("plant_id")
        .agg(F.sum("lost_kwh").alias("lost_kwh"), F.sum("lost_to_downtime_kwh").alias("lost_to_downtime_kwh"))
        .withColumn(
            "pct_from_downtime",
            round_half_up(ratio(F.lit(100.0) * F.col("lost_to_downtime_kwh"), F.col("lost_kwh")), 1),
        )
    )


def flagged_by_reason(flagged: DataFrame) -> DataFrame:
    """Per plant and reason: number of flagged days and their summed loss."""
    return flagged.groupBy("plant_id", "reason").agg(
        F.count(F.lit(1)).alias("flagged_days"), F.sum("lost_kwh").alias("lost_kwh")
    )


def daily_availability(readings_df: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per plant day with sun: sunny readings, down readings and availability."""
    return (
        readings_df.groupBy("plant_id", F.to_date("reading_time").alias("day"))
        .agg(
            F.count_if(F.col("irradiation") > F.lit(cfg.sun_up)).alias("sunny_readings"),
            F.count_if(_is_down()).alias("down_readings"),
        )
        .where(F.col("sunny_readings") > 0)
        .withColumn(
            "availability_pct",
            round_half_up(F.lit(100.0) * (F.lit(1.0) - ratio(F.col("down_readings"), F.col("sunny_readings"))), 1),
        )
    )


def inverter_degradation(modeled: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Trend of each inverter's daily ratio over the period, outage days left out.

    A least-squares slope of the unrounded daily performance ratio against
    the day, reported as the change per 30 days, over days without an hour
    of downtime (outages are losses of their own, not wear). A slowly
    degrading inverter shows a steady negative trend long before its ratio
    falls below the flag threshold. Needs at least two such days.
    """
    days = unrounded_daily(modeled, cfg).where(
        (F.col("hours_down") < F.lit(cfg.downtime_hours)) & F.col("ratio").isNotNull()
    )
    return (
        days.groupBy("plant_id", "inverter_id")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.avg("ratio").alias("__mean"),
            F.regr_slope(F.col("ratio"), F.unix_date("day").cast("double")).alias("__slope"),
        )
        .where(F.col("n_days") >= 2)
        .select(
            "plant_id",
            "inverter_id",
            "n_days",
            round_half_up(F.col("__mean"), 3).alias("mean_ratio"),
            round_half_up(F.col("__slope") * F.lit(30.0), 4).alias("ratio_change_per_30_days"),
        )
    )
