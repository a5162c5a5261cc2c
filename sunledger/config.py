"""Fleet settings: the thresholds and model constants every operator shares.

One frozen object carries them so a caller can change a threshold once (for
example a different calibration quantile) and every metric follows.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FleetConfig:
    # Logging cadence of inverters and weather sensors, in minutes.
    interval_minutes: int = 15
    # A plant's DC is taken as logged ten times too high when the median
    # AC/DC ratio of its lines is below this floor.
    dc_ratio_floor: float = 0.5
    dc_scale_divisor: float = 10.0
    # Irradiation gates in kW/m2, all strict ">": sun up (downtime and
    # availability) and strong sun (capacity calibration). Energy counts
    # every reading with irradiation above zero.
    sun_up: float = 0.1
    strong_sun: float = 0.6
    # PVWatts temperature model: -0.4 % of power per degree above 25 C.
    temp_coeff: float = -0.004
    temp_ref: float = 25.0
    # Plant capacity is this quantile of the capacity implied by healthy
    # strong-sun readings.
    capacity_quantile: float = 0.9
    # A day is flagged when its rounded ratio is below this value, and the
    # reason is downtime when at least this many hours were down.
    flag_ratio: float = 0.75
    downtime_hours: float = 1.0
    # Rank accuracy of the approximate quantile used to bracket exact ones.
    quantile_accuracy: int = 100_000

    @property
    def readings_per_hour(self) -> float:
        return 60.0 / self.interval_minutes

    @property
    def readings_per_day(self) -> int:
        return int(24 * 60 // self.interval_minutes)

    @property
    def interval_seconds(self) -> int:
        return self.interval_minutes * 60


DEFAULT = FleetConfig()

# The plant the dashboard and its drill-downs open on when none is chosen.
DEFAULT_PLANT = 4100001
