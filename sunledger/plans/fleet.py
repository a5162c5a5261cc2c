"""One lineage from raw logs to every derived relation.

``Fleet`` builds each relation lazily and once, so the quality checks, the
model and the loss reports of one run all derive from the same cleaned
tables and the same calibrated capacity. Small lookup tables and the readings
of the model are computed when first asked for; the rest are plans until a
caller acts on them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sunledger.config import DEFAULT, FleetConfig
from sunledger.operators import cleaning, metrics, model, quality, readings
from sunledger.operators.lookup import lookup_table
from sunledger.plans.store import TableStore
from sunledger.session import shared_dir
from sunledger.sources.logs import RawLogs, load_raw_logs, read_generation, read_weather


@dataclass
class Fleet:
    logs: RawLogs | None
    cfg: FleetConfig = field(default=DEFAULT)

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, cfg: FleetConfig = DEFAULT) -> Fleet:
        """A fleet over the raw Parquet log tables stored under ``root``."""
        return cls(load_raw_logs(spark, root), cfg)

    # Raw and repaired lines.
    def _raw(self) -> RawLogs:
        if self.logs is None:
            raise ValueError("this fleet was opened from stored tables and has no raw logs")
        return self.logs

    @cached_property
    def raw_generation(self) -> DataFrame:
        return read_generation(self._raw().power_log, self._raw().power_log_alt)

    @cached_property
    def raw_weather(self) -> DataFrame:
        return read_weather(self._raw().weather_log)

    @cached_property
    def dc_scale_report(self) -> DataFrame:
        return lookup_table(cleaning.dc_scale_report(self.raw_generation, self.cfg))

    @cached_property
    def fixed_generation(self) -> DataFrame:
        decision = lookup_table(cleaning.dc_decision(cleaning.dc_tests(self.raw_generation, self.cfg), self.cfg))
        return cleaning.fix_dc_scale(self.raw_generation, decision, self.cfg)

    @cached_property
    def generation_lines(self) -> DataFrame:
        return cleaning.normalize_generation(self.fixed_generation)

    @cached_property
    def weather_lines(self) -> DataFrame:
        return cleaning.normalize_weather(self.raw_weather)

    # Base tables.
    @cached_property
    def plants(self) -> DataFrame:
        return cleaning.build_plants(self.raw_generation)

    @cached_property
    def inverters(self) -> DataFrame:
        return lookup_table(cleaning.build_inverters(self.raw_generation))

    @cached_property
    def generation(self) -> DataFrame:
        return cleaning.clean_generation(self.generation_lines)

    @cached_property
    def weather(self) -> DataFrame:
        return cleaning.clean_weather(self.weather_lines)

    # Joined and modeled readings.
    @cached_property
    def generation_by_plant(self) -> DataFrame:
        return readings.generation_by_plant(self.generation_lines, self.inverters)

    @cached_property
    def readings(self) -> DataFrame:
        return readings.readings_from_lines(self.generation_lines, self.inverters, self.weather, self.cfg)

    @cached_property
    def energy_lines(self) -> DataFrame:
        """Generation lines for all that needs no DC power: no median of the raw lines is taken."""
        return cleaning.normalize_generation(self.raw_generation)

    @cached_property
    def energy_generation(self) -> DataFrame:
        """Clean generation without DC power."""
        return cleaning.clean_generation(self.energy_lines).drop("dc_power")

    @cached_property
    def energy_readings(self) -> DataFrame:
        """Readings without DC power."""
        return readings.readings_from_lines(self.energy_lines, self.inverters, self.weather, self.cfg).drop("dc_power")

    @cached_property
    def readings_for_model(self) -> DataFrame:
        """Daylight readings, with the columns the metrics use, written once to the shared folder for the model's passes.

        Calibration and every energy metric each read all readings; one
        reliable checkpoint replaces recomputing the dedupe and the weather
        join for each of them.
        """
        columns = ("reading_time", "plant_id", "inverter_id", "ac_power", "module_temp", "irradiation", "status")
        return self.energy_readings.where("irradiation > 0").select(*columns).checkpoint(eager=True)

    @cached_property
    def capacity(self) -> DataFrame:
        return lookup_table(model.plant_capacity(self.readings_for_model, self.cfg))

    @cached_property
    def modeled(self) -> DataFrame:
        return model.modeled_readings(self.readings_for_model, self.capacity, self.cfg)

    @cached_property
    def expected_power(self) -> DataFrame:
        return model.expected_power(self.modeled)

    @cached_property
    def quality_report(self) -> DataFrame:
        """The six quality checks: the readings are prepared once, for a small table that all checks read."""
        shared_dir(self.inverters.sparkSession)
        checks = quality.inverter_checks(self.generation_by_plant, self.weather, self.cfg).checkpoint()
        return quality.quality_report(checks, cfg=self.cfg)

    # Metrics.
    @cached_property
    def daily(self) -> DataFrame:
        return metrics.daily_performance(self.modeled, self.cfg)

    @cached_property
    def flagged(self) -> DataFrame:
        return metrics.flagged_days(self.daily, self.cfg)

    @cached_property
    def summary(self) -> DataFrame:
        return metrics.inverter_summary(self.modeled, self.cfg)


class StoredFleet(Fleet):
    """A fleet whose base tables come from a table store instead of raw logs.

    The model and every metric derive from the stored plants, inverters,
    generation and weather, so analyses after a load read the loaded data.
    """

    def __init__(self, store: TableStore, logs: RawLogs | None = None, cfg: FleetConfig = DEFAULT):
        super().__init__(logs, cfg)
        self.store = store

    @cached_property
    def plants(self) -> DataFrame:
        return self.store.read("plants")

    @cached_property
    def inverters(self) -> DataFrame:
        return lookup_table(self.store.read("inverters"))

    @cached_property
    def generation(self) -> DataFrame:
        return self.store.read("generation")

    @cached_property
    def weather(self) -> DataFrame:
        return self.store.read("weather")

    @cached_property
    def generation_by_plant(self) -> DataFrame:
        return self.generation.join(self.inverters.select("inverter_id", "plant_id"), "inverter_id")

    @cached_property
    def readings(self) -> DataFrame:
        return readings.readings(self.generation, self.inverters, self.weather, self.cfg)

    @cached_property
    def energy_readings(self) -> DataFrame:
        return self.readings.drop("dc_power")
