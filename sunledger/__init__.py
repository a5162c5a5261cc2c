"""Photovoltaic fleet telemetry analytics on Spark.

Ingests and repairs inverter and weather logs, checks their quality, models
the power each inverter should have produced and reports performance
ratios, availability, flagged days and lost energy by cause.
"""

from sunledger.config import DEFAULT, FleetConfig

__all__ = ["DEFAULT", "FleetConfig"]
