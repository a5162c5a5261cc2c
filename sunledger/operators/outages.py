"""Plant-level outage patterns: inverters going down together, and data gaps
that several inverters of a plant share (a logger outage rather than an
inverter fault).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.config import DEFAULT, FleetConfig
from sunledger.functions.columns import STATUS_DOWN
from sunledger.operators.quality import down_readings_per_day


def simultaneous_outage_days(
    daily: DataFrame, readings_df: DataFrame, min_inverters: int = 3, cfg: FleetConfig = DEFAULT
) -> DataFrame:
    """Plant days on which at least ``min_inverters`` inverters were down an hour or more."""
    per_day = daily.groupBy("plant_id", "day").agg(
        F.count(F.lit(1)).alias("n_inverters"),
        F.count_if(F.col("hours_down") >= F.lit(cfg.downtime_hours)).alias("n_down"),
        F.sum("hours_down").alias("down_hours"),
    )
    return (
        per_day.where(F.col("n_down") >= min_inverters)
        .join(down_readings_per_day(readings_df), ["plant_id", "day"], "left")
        .select(
            "plant_id",
            "day",
            "n_inverters",
            "n_down",
            F.coalesce(F.col("max_concurrent"), F.lit(0)).cast("bigint").alias("max_concurrent"),
            "down_hours",
        )
    )


def shared_data_gaps(
    generation: DataFrame, inverters: DataFrame, min_instants: int | None = None, min_inverters: int = 2,
    cfg: FleetConfig = DEFAULT,
) -> DataFrame:
    """Spans of at least a day without readings shared by several inverters of a plant.

    The grid runs every interval from the table's earliest to its latest
    reading. Per inverter a gap is a maximal run of grid instants without a
    row: before its first reading, between two readings, or after its last.
    Gaps are found from consecutive readings of one inverter, so no grid is
    ever materialized.
    """
    if min_instants is None:
        min_instants = cfg.readings_per_day
    step = float(cfg.interval_seconds)
    span = generation.agg(F.min("reading_time").alias("__start"), F.max("reading_time").alias("__end"))
    span = span.select(
        "__start", F.floor(F.timestamp_diff("SECOND", F.col("__start"), F.col("__end")) / F.lit(step)).alias("__last")
    )
    # A single-row span: broadcasting it is always safe.
    positions = (
        generation.join(inverters.select("inverter_id", "plant_id"), "inverter_id")
        .select("plant_id", "inverter_id", "reading_time")
        .crossJoin(F.broadcast(span))
        .withColumn("__k", F.timestamp_diff("SECOND", F.col("__start"), F.col("reading_time")) / F.lit(step))
    )
    per_inverter = Window.partitionBy("plant_id", "inverter_id").orderBy("__k")
    with_prev = positions.withColumn("__prev", F.lag("__k").over(per_inverter)).withColumn(
        "__next", F.lead("__k").over(per_inverter)
    )
    # Gap ending before each reading (after the previous one, or from the grid
    # start), and the trailing gap after an inverter's last reading.
    before = with_prev.select(
        "plant_id",
        "inverter_id",
        "__start",
        F.when(F.col("__prev").isNull(), F.lit(0)).otherwise(F.floor("__prev") + 1).alias("__first"),
        (F.ceil("__k") - 1).alias("__final"),
    )
    after = with_prev.where(F.col("__next").isNull()).select(
        "plant_id", "inverter_id", "__start", (F.floor("__k") + 1).alias("__first"), F.col("__last").alias("__final")
    )
    gaps = before.unionByName(after).withColumn("__instants", F.col("__final") - F.col("__first") + 1)
    gaps = gaps.where(F.col("__instants") >= min_instants)

    def at(index: str) -> F.Column:
        return F.timestamp_add("SECOND", (F.col(index) * F.lit(int(step))).cast("bigint"), F.col("__start"))

    return (
        gaps.groupBy("plant_id", at("__first").alias("gap_start"), at("__final").alias("gap_end"), "__instants")
        .agg(F.count(F.lit(1)).alias("n_inverters"))
        .where(F.col("n_inverters") >= min_inverters)
        .select(
            "plant_id",
            "gap_start",
            "gap_end",
            (F.col("__instants") / F.lit(float(cfg.readings_per_day))).alias("gap_days"),
            "n_inverters",
        )
    )


def outage_runs(modeled: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Each maximal run of consecutive down readings of an inverter.

    Down readings one interval apart belong to one run; a reading that is
    not down, or a missing reading, ends it. Per run: first and last down
    reading, number of readings, hours and the expected energy lost in it.
    Runs are found with a window per inverter, whose rows are bounded by the
    period's length.
    """
    down = modeled.where(F.col("status") == F.lit(STATUS_DOWN)).select(
        "plant_id", "inverter_id", "reading_time", "expected_ac"
    )
    per_inverter = Window.partitionBy("plant_id", "inverter_id").orderBy("reading_time")
    gap = F.timestamp_diff("SECOND", F.lag("reading_time").over(per_inverter), F.col("reading_time"))
    starts = down.withColumn(
        "__starts", F.when(gap.isNull() | (gap != F.lit(cfg.interval_seconds)), F.lit(1)).otherwise(F.lit(0))
    )
    running = per_inverter.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = starts.withColumn("__run", F.sum("__starts").over(running))
    return runs.groupBy("plant_id", "inverter_id", "__run").agg(
        F.min("reading_time").alias("run_start"),
        F.max("reading_time").alias("run_end"),
        F.count(F.lit(1)).alias("down_readings"),
        (F.count(F.lit(1)) / F.lit(cfg.readings_per_hour)).alias("hours"),
        F.round(F.sum("expected_ac") / F.lit(cfg.readings_per_hour)).cast("double").alias("lost_kwh"),
    ).drop("__run")
