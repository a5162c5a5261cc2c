"""Runnable jobs: each takes a session and the folder holding the raw log
tables (``power_log``, ``power_log_alt`` and ``weather_log`` as Parquet) and
returns its result as a DataFrame.

Each job derives everything from the raw logs in one lineage (see
``sunledger.plans.fleet.Fleet``), so a result never mixes stale stored
values with fresh ones. Jobs that store tables or run streams live in
``sunledger.plans`` and ``sunledger.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.config import DEFAULT_PLANT
from sunledger.operators import cleaning, diagnosis, evidence, forecast, metrics, model, outages, profile, quality, reports
from sunledger.operators.readings import daylight_sample as _daylight_sample
from sunledger.operators.readings import generation_by_plant
from sunledger.plans import ingest
from sunledger.plans.fleet import Fleet
from sunledger.sources.logs import INVERTER_RATINGS, load_raw_logs, table_path

def _fleet(spark: SparkSession, root: str) -> Fleet:
    return Fleet.from_folder(spark, root)


# Raw reading and cleaning.
def read_generation(spark: SparkSession, root: str) -> DataFrame:
    return _fleet(spark, root).raw_generation


def read_weather(spark: SparkSession, root: str) -> DataFrame:
    return _fleet(spark, root).raw_weather


def parse_reading_times(spark: SparkSession, root: str) -> DataFrame:
    logs = _fleet(spark, root).logs
    return cleaning.parse_reading_times(logs.power_log, logs.power_log_alt, logs.weather_log)


def dc_scale_report(spark: SparkSession, root: str) -> DataFrame:
    return _fleet(spark, root).dc_scale_report


def approx_dc_scale_report(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.approx_dc_scale_report(_fleet(spark, root).raw_generation)


def fix_dc_scale(spark: SparkSession, root: str) -> DataFrame:
    return _fleet(spark, root).fixed_generation


def normalize_generation(spark: SparkSession, root: str) -> DataFrame:
    return _fleet(spark, root).generation_lines


def normalize_weather(spark: SparkSession, root: str) -> DataFrame:
    return _fleet(spark, root).weather_lines


def clean_generation(spark: SparkSession, root: str) -> DataFrame:
    return _fleet(spark, root).generation


def clean_weather(spark: SparkSession, root: str) -> DataFrame:
    return _fleet(spark, root).weather


def build_plants(spark: SparkSession, root: str) -> DataFrame:
    return _fleet(spark, root).plants


def build_inverters(spark: SparkSession, root: str) -> DataFrame:
    return _fleet(spark, root).inverters


def dedupe_summary(spark: SparkSession, root: str) -> DataFrame:
    fleet = _fleet(spark, root)
    return cleaning.dedupe_summary(fleet.raw_generation, fleet.raw_weather)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    fleet = _fleet(spark, root)
    return ingest.constraint_report(fleet)


# Profiling and load checks.
def profile_shape(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_shape(_fleet(spark, root).logs.tables())


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_counts(_fleet(spark, root).logs.tables())


def preview_raw(spark: SparkSession, root: str) -> DataFrame:
    return profile.preview_raw(_fleet(spark, root).logs.tables())


def distinct_inverters(spark: SparkSession, root: str) -> DataFrame:
    logs = _fleet(spark, root).logs
    return profile.distinct_inverters(logs.power_log, logs.power_log_alt)


def approx_distinct_inverters(spark: SparkSession, root: str) -> DataFrame:
    logs = _fleet(spark, root).logs
    return profile.approx_distinct_inverters(logs.power_log, logs.power_log_alt)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    fleet = _fleet(spark, root)
    return profile.table_row_counts(
        {"plants": fleet.plants, "inverters": fleet.inverters, "generation": fleet.energy_generation, "weather": fleet.weather}
    )


def daylight_sample(spark: SparkSession, root: str) -> DataFrame:
    return _daylight_sample(_fleet(spark, root).energy_readings)


# Readings and quality checks.
def readings(spark: SparkSession, root: str) -> DataFrame:
    return _fleet(spark, root).readings


def completeness(spark: SparkSession, root: str) -> DataFrame:
    fleet = _fleet(spark, root)
    return quality.completeness(fleet.energy_generation, fleet.inverters)


def ac_dc_ratio(spark: SparkSession, root: str) -> DataFrame:
    fleet = _fleet(spark, root)
    return quality.ac_dc_ratio(fleet.generation, fleet.inverters)


def daytime_outages(spark: SparkSession, root: str) -> DataFrame:
    return quality.daytime_outages(_fleet(spark, root).energy_readings)


def night_power(spark: SparkSession, root: str) -> DataFrame:
    return quality.night_power(_fleet(spark, root).energy_readings)


def missing_weather(spark: SparkSession, root: str) -> DataFrame:
    fleet = _fleet(spark, root)
    return quality.missing_weather(generation_by_plant(fleet.energy_lines, fleet.inverters), fleet.weather)


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.status_counts(_fleet(spark, root).energy_readings)


# Model.
def model_output_unit(spark: SparkSession, root: str) -> DataFrame:
    return model.model_output_unit(_fleet(spark, root).energy_readings)


def plant_capacity(spark: SparkSession, root: str) -> DataFrame:
    return _fleet(spark, root).capacity


def approx_plant_capacity(spark: SparkSession, root: str) -> DataFrame:
    return model.approx_plant_capacity(_fleet(spark, root).energy_readings)


def expected_power(spark: SparkSession, root: str) -> DataFrame:
    return _fleet(spark, root).expected_power


def modeled_readings(spark: SparkSession, root: str) -> DataFrame:
    return _fleet(spark, root).modeled


def plant_performance(spark: SparkSession, root: str) -> DataFrame:
    return metrics.plant_performance(_fleet(spark, root).modeled)


def lowest_inverters(spark: SparkSession, root: str) -> DataFrame:
    return reports.lowest_inverters(metrics.inverter_performance(_fleet(spark, root).modeled))


# Daily metrics, flags and losses.
def daily_performance(spark: SparkSession, root: str) -> DataFrame:
    return _fleet(spark, root).daily


def plant_day_average(spark: SparkSession, root: str) -> DataFrame:
    return metrics.plant_day_average(_fleet(spark, root).modeled)


def flagged_days(spark: SparkSession, root: str) -> DataFrame:
    return _fleet(spark, root).flagged


def inverter_summary(spark: SparkSession, root: str) -> DataFrame:
    return _fleet(spark, root).summary


def loss_by_plant(spark: SparkSession, root: str) -> DataFrame:
    return metrics.loss_by_plant(_fleet(spark, root).summary)


def flagged_by_reason(spark: SparkSession, root: str) -> DataFrame:
    return metrics.flagged_by_reason(_fleet(spark, root).flagged)


def worst_inverters(spark: SparkSession, root: str) -> DataFrame:
    return reports.worst_inverters(_fleet(spark, root).summary)


def worst_days(spark: SparkSession, root: str) -> DataFrame:
    return reports.worst_days(_fleet(spark, root).flagged)


def daily_availability(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_availability(_fleet(spark, root).energy_readings)


def simultaneous_outage_days(spark: SparkSession, root: str) -> DataFrame:
    fleet = _fleet(spark, root)
    return outages.simultaneous_outage_days(fleet.daily, fleet.energy_readings)


def shared_data_gaps(spark: SparkSession, root: str) -> DataFrame:
    fleet = _fleet(spark, root)
    return outages.shared_data_gaps(fleet.energy_generation, fleet.inverters)


def inverter_degradation(spark: SparkSession, root: str) -> DataFrame:
    return metrics.inverter_degradation(_fleet(spark, root).modeled)


def outage_runs(spark: SparkSession, root: str) -> DataFrame:
    return outages.outage_runs(_fleet(spark, root).modeled)


# What lies behind gaps, weak days and the model's constants.
def peer_comparison(spark: SparkSession, root: str) -> DataFrame:
    fleet = _fleet(spark, root)
    return diagnosis.peer_comparison(generation_by_plant(fleet.energy_lines, fleet.inverters))


def fit_temperature_response(spark: SparkSession, root: str) -> DataFrame:
    return diagnosis.fit_temperature_response(_fleet(spark, root).energy_readings)


def plant_capacity_by_month(spark: SparkSession, root: str) -> DataFrame:
    return model.plant_capacity_by_month(_fleet(spark, root).readings_for_model)


def explain_data_gaps(spark: SparkSession, root: str) -> DataFrame:
    fleet = _fleet(spark, root)
    return diagnosis.explain_data_gaps(fleet.energy_generation, fleet.inverters, fleet.weather, fleet.capacity)


def nameplate_performance(spark: SparkSession, root: str) -> DataFrame:
    fleet = _fleet(spark, root)
    register = spark.read.parquet(table_path(root, INVERTER_RATINGS))
    return evidence.nameplate_performance(fleet.readings_for_model, register, fleet.capacity)


def complete_loss_report(spark: SparkSession, root: str) -> DataFrame:
    fleet = _fleet(spark, root)
    gaps = diagnosis.explain_data_gaps(fleet.energy_generation, fleet.inverters, fleet.weather, fleet.capacity)
    return evidence.complete_loss_report(fleet.summary, gaps)


def clock_offsets(spark: SparkSession, root: str) -> DataFrame:
    fleet = _fleet(spark, root)
    return evidence.clock_offsets(generation_by_plant(fleet.energy_lines, fleet.inverters), fleet.weather)


def outage_messages(spark: SparkSession, root: str) -> DataFrame:
    fleet = _fleet(spark, root)
    return evidence.outage_messages(fleet.energy_readings, fleet.logs.power_log_alt)


def forecast_plant_power(spark: SparkSession, root: str) -> DataFrame:
    fleet = _fleet(spark, root)
    return forecast.forecast_plant_power(generation_by_plant(fleet.energy_lines, fleet.inverters))


# Dashboard figures and drill-downs.
def plant_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.plant_kpis(_fleet(spark, root).summary)


def list_plants(spark: SparkSession, root: str) -> DataFrame:
    return reports.list_plants(_fleet(spark, root).plants)


def daily_energy(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_energy(_fleet(spark, root).daily)


def _plant_fleet(spark: SparkSession, root: str, plant_id: int) -> Fleet:
    """One plant's fleet: the scans read, and everything later prepares, only its lines.

    Calibration, repair and peer averages never look beyond a plant, so its
    results are those of the whole fleet.
    """
    return Fleet(load_raw_logs(spark, root).of_plant(plant_id))


def _inverter_fleet(spark: SparkSession, root: str, inverter_id: str | None) -> tuple[Fleet, str | None]:
    """The fleet of an inverter's plant, and the inverter: by default the first one of the default plant."""
    if inverter_id is None:
        fleet = _plant_fleet(spark, root, DEFAULT_PLANT)
        return fleet, fleet.inverters.agg(F.min("inverter_id")).first()[0]
    row = _fleet(spark, root).raw_generation.where(F.col("SOURCE_KEY") == inverter_id).select("PLANT_ID").first()
    return _plant_fleet(spark, root, DEFAULT_PLANT if row is None else row[0]), inverter_id


def inverter_ranking(spark: SparkSession, root: str, plant_id: int = DEFAULT_PLANT) -> DataFrame:
    return reports.inverter_ranking(_plant_fleet(spark, root, plant_id).summary, plant_id)


def plant_flags(spark: SparkSession, root: str, plant_id: int = DEFAULT_PLANT) -> DataFrame:
    return reports.plant_flags(_plant_fleet(spark, root, plant_id).flagged, plant_id)


def inverter_days(spark: SparkSession, root: str, inverter_id: str | None = None) -> DataFrame:
    fleet, chosen = _inverter_fleet(spark, root, inverter_id)
    return reports.inverter_days(fleet.daily, chosen)


def inverter_day_detail(spark: SparkSession, root: str, inverter_id: str | None = None) -> DataFrame:
    """The inverter's first day with daylight."""
    fleet, chosen = _inverter_fleet(spark, root, inverter_id)
    day = fleet.readings_for_model.where(F.col("inverter_id") == F.lit(chosen)).agg(F.to_date(F.min("reading_time"))).first()[0]
    return reports.inverter_day_detail(fleet.modeled, chosen, day)
