"""What the calibrated loss figures leave open: shared shortfalls, losses in data
gaps, clocks that disagree and the loggers' own messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.config import DEFAULT, FleetConfig
from sunledger.functions.columns import STATUS_DOWN, ratio, reading_time_or_null, round_half_up, unit_output
from sunledger.operators.lookup import lookup_table
from sunledger.operators.metrics import inverter_summary

# Clocks are compared up to this many intervals apart, half a day.
MOST_SHIFTED = 48
# An outage this soon after a message counts as going along with it.
MESSAGE_SECONDS = 3600


def rated_capacity(register: DataFrame) -> DataFrame:
    """Per inverter, the rating on its first register line; NULL if that line has none above zero, whatever later ones say."""
    first = F.min_by("RATED_KW", F.struct("source_file", "line_no"))
    rows = register.groupBy(F.col("SOURCE_KEY").alias("inverter_id")).agg(first.alias("rated"))
    usable = (F.col("rated") > 0) & ~F.isnan("rated")
    return rows.select("inverter_id", F.when(usable, F.col("rated")).alias("rated_kw"))


def nameplate_performance(readings: DataFrame, register: DataFrame, capacity: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """inverter_summary of daylight readings with expected power from each inverter's nameplate.

    Capacity calibrated from a plant's own readings hides what all its
    inverters lose. capacity_ratio shows it: the calibrated capacity as a share
    of the rated one.
    """
    rated = lookup_table(rated_capacity(register))
    expected = F.col("rated_kw") * unit_output(F.col("irradiation"), F.col("module_temp"), cfg)
    summary = inverter_summary(readings.join(rated, "inverter_id", "left").withColumn("expected_ac", expected), cfg)
    return summary.join(rated, "inverter_id", "left").join(capacity.select("plant_id", "capacity_kw"), "plant_id", "left").select(
        "plant_id", "inverter_id", "rated_kw", "actual_kwh", "expected_kwh", "performance_ratio", "lost_kwh", "lost_to_downtime_kwh",
        round_half_up(ratio(F.col("capacity_kw"), F.col("rated_kw")), 3).alias("capacity_ratio"),
    )


def complete_loss_report(summary: DataFrame, gaps: DataFrame) -> DataFrame:
    """Per plant, energy and losses of its readings (inverter_summary) and of its data gaps (explain_data_gaps).

    Gaps whose cause or expected energy is unknown count as unexplained only.
    """
    explained = F.col("cause").isin("down", "logger") & F.col("expected_kwh").isNotNull()
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    lost = F.col("expected_kwh") - F.col("produced_kwh")
    in_gaps = gaps.groupBy("plant_id").agg(
        total(F.when(explained, F.col("produced_kwh"))).alias("gap_actual"),
        total(F.when(explained, F.col("expected_kwh"))).alias("gap_expected"),
        total(F.when(explained & (F.col("cause") == "down"), lost)).alias("down_gap_loss_kwh"),
        total(F.when(explained & (F.col("cause") == "logger"), lost)).alias("logger_gap_loss_kwh"),
        total(F.when(~explained, F.col("expected_kwh"))).alias("unexplained_kwh"),
    )
    measured = summary.groupBy("plant_id").agg(
        total(F.col("actual_kwh")).alias("actual"), total(F.col("expected_kwh")).alias("expected"), total(F.col("lost_kwh")).alias("measured_loss_kwh")
    )
    both = measured.join(in_gaps, "plant_id", "left").na.fill(0.0)
    both = both.withColumns({"actual_kwh": F.col("actual") + F.col("gap_actual"), "expected_kwh": F.col("expected") + F.col("gap_expected")})
    losses = ["measured_loss_kwh", "down_gap_loss_kwh", "logger_gap_loss_kwh"]
    return both.select(
        "plant_id", "actual_kwh", "expected_kwh", round_half_up(ratio(F.col("actual_kwh"), F.col("expected_kwh")), 3).alias("performance_ratio"),
        *losses, sum((F.col(c) for c in losses), F.lit(0.0)).alias("total_loss_kwh"), "unexplained_kwh",
    )


def clock_offsets(generation_by_plant: DataFrame, weather: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per plant, the shift of the inverters' clock at which power follows irradiation best.

    Each irradiation value is paired with the plant's mean power at up to half
    a day before and after. Time is cut into spans of half a day, and power is
    looked up in the same span and the two beside it. So a row moves three
    times at most, not once for every shift.
    """
    power = generation_by_plant.groupBy("plant_id", "reading_time").agg(F.avg("ac_power").alias("power")).where("power IS NOT NULL")
    # Only times a whole number of intervals apart pair up: those with the same rest.
    time = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("reading_time"))
    interval = F.lit(cfg.interval_minutes * 60_000_000).cast("bigint")
    rest = F.pmod(time, interval)
    slot = ((time - rest) / interval).cast("bigint")
    span = F.floor(slot / MOST_SHIFTED)
    sun = weather.where("irradiation IS NOT NULL").select("plant_id", rest.alias("rest"), span.alias("span"), slot.alias("sun_slot"), "irradiation")
    near = F.explode(F.array(span - 1, span, span + 1))
    power = power.select("plant_id", rest.alias("rest"), near.alias("span"), slot.alias("power_slot"), "power")
    pairs = sun.join(power, ["plant_id", "rest", "span"]).withColumn("shift", F.col("power_slot") - F.col("sun_slot"))
    pairs = pairs.where(F.abs("shift") <= MOST_SHIFTED)
    varied = lambda c: F.min(c) < F.max(c)
    # corr() itself fails on a group without variance.
    correlation = ratio(F.covar_pop("irradiation", "power"), F.stddev_pop("irradiation") * F.stddev_pop("power"))
    found = pairs.groupBy("plant_id", "shift").agg(
        F.when(varied("irradiation") & varied("power"), correlation).alias("correlation")
    ).where("correlation IS NOT NULL")
    # Of equally good shifts the nearest wins, then the one back in time.
    best = F.max_by(F.struct("shift", "correlation"), F.struct(F.round("correlation", 6), -F.abs("shift"), -F.col("shift")))
    unshifted = F.max(F.when(F.col("shift") == 0, F.col("correlation"))).alias("unshifted_correlation")
    return found.groupBy("plant_id").agg(best.alias("best"), unshifted).select(
        "plant_id", (F.col("best.shift") * cfg.interval_minutes).cast("bigint").alias("offset_minutes"), "best.correlation", "unshifted_correlation"
    )


def outage_messages(readings: DataFrame, power_log_alt: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per kind of logger message, how often an outage is there or follows within the hour, beside how often one does anyway.

    A message's kind is its text before the first digit. Messages count at
    readings with the sun up, also those of lines that a reading did not take.
    """
    time = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("reading_time"))
    soon = Window.partitionBy("plant_id", "inverter_id").orderBy("time").rangeBetween(0, MESSAGE_SECONDS)
    logged = power_log_alt.select(F.col("SOURCE_KEY").alias("inverter_id")).distinct()
    sunny = readings.where(F.col("irradiation") > cfg.sun_up).join(logged, "inverter_id", "left_semi").select(
        "plant_id", "inverter_id", "reading_time", "status", time.alias("time")
    )
    sunny = sunny.withColumn("outage", F.max((F.col("status") == STATUS_DOWN).cast("int")).over(soon))
    messages = power_log_alt.where("EVENT_TEXT IS NOT NULL").select(
        F.col("SOURCE_KEY").alias("inverter_id"), reading_time_or_null(F.col("DATE_TIME")).alias("reading_time"),
        F.trim(F.regexp_extract("EVENT_TEXT", "^([^0-9]*)", 1)).alias("message"),
    ).distinct()
    share = lambda outages, n: round_half_up(ratio(100 * outages, n), 1)
    usual = sunny.agg(share(F.sum("outage"), F.count("*")).alias("usual_pct"))
    counted = sunny.join(messages, ["inverter_id", "reading_time"]).groupBy("message").agg(
        F.count("*").alias("n_messages"), F.sum("outage").cast("bigint").alias("n_outages")
    )
    return counted.select("*", share(F.col("n_outages"), F.col("n_messages")).alias("outage_pct")).crossJoin(F.broadcast(usual))
