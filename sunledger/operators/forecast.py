"""Forecasts of plant power from the same time of day on earlier days, and how good they were lately."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.config import DEFAULT, FleetConfig

# A week evens out the weather and still follows the season.
DAYS = 7
# The latest days, as a share of all, on which forecasts are held against what came.
TESTED = 5


def forecast_plant_power(generation_by_plant: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per plant and instant of the latest fifth of the days, actual power, that of the day before, and a forecast; also the next day's.

    A forecast is the mean power at that time of day over the last week, or
    else over all earlier days, or else the plant's mean power so far. Each
    looks only at days before its own. Power is the mean of a plant's
    inverters. A plant's time of day has one row a day, so no window grows
    with the number of inverters.
    """
    span = generation_by_plant.agg(F.to_date(F.min("reading_time")), F.to_date(F.max("reading_time"))).first()
    first, last = span if span[0] is not None else (None, None)
    tested = None if first is None else last - timedelta(days=-(-((last - first).days + 1) // TESTED) - 1)
    power = generation_by_plant.groupBy("plant_id", "reading_time").agg(F.avg("ac_power").alias("actual_kw")).where("actual_kw IS NOT NULL")
    midnight = (F.lit(last).cast("date") + F.lit(1)).cast("timestamp_ntz")
    steps = F.explode(F.sequence(F.lit(0), F.lit(cfg.readings_per_day - 1)))
    next_day = power.select("plant_id").distinct().select("plant_id", steps.alias("step")).select(
        "plant_id", (midnight + F.make_dt_interval(mins=F.col("step") * cfg.interval_minutes)).alias("reading_time"), F.lit(None).cast("double").alias("actual_kw")
    )
    rows = power.unionByName(next_day).select("*", F.unix_date(F.to_date("reading_time")).alias("day"))
    time_of_day = Window.partitionBy("plant_id", F.date_format("reading_time", "HH:mm:ss")).orderBy("day")
    mean = lambda start: F.avg("actual_kw").over(time_of_day.rangeBetween(start, -1))
    daily = rows.groupBy("plant_id", "day").agg(F.sum("actual_kw").alias("sum"), F.count("actual_kw").alias("n"))
    so_far = Window.partitionBy("plant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    overall = daily.select("plant_id", "day", F.try_divide(F.sum("sum").over(so_far), F.sum("n").over(so_far)).alias("overall"))
    known = rows.select(
        "plant_id", "reading_time", "day", "actual_kw",
        F.max("actual_kw").over(time_of_day.rangeBetween(-1, -1)).alias("day_before_kw"),
        F.coalesce(mean(-DAYS), mean(Window.unboundedPreceding)).alias("usual"),
    )
    return known.where(F.to_date("reading_time") >= F.lit(tested).cast("date")).join(overall, ["plant_id", "day"]).select(
        "plant_id", "reading_time", "actual_kw", "day_before_kw", F.coalesce("usual", "overall").alias("forecast_kw")
    )
