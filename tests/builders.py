"""Small raw log tables built row by row, with the stored tables' schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.sources.logs import RawLogs

POWER_LOG_SCHEMA = (
    "source_file string, line_no bigint, DATE_TIME string, PLANT_ID bigint, SOURCE_KEY string, "
    "DC_POWER double, AC_POWER double, DAILY_YIELD double, TOTAL_YIELD double"
)
POWER_LOG_ALT_SCHEMA = (
    "source_file string, line_no bigint, SOURCE_KEY string, DATE_TIME string, AC_POWER string, DC_POWER string, "
    "TOTAL_YIELD string, DAILY_YIELD string, PLANT_ID bigint, INVERTER_TEMP string, EVENT_TEXT string"
)
WEATHER_LOG_SCHEMA = (
    "source_file string, line_no bigint, DATE_TIME string, PLANT_ID bigint, SOURCE_KEY string, "
    "AMBIENT_TEMPERATURE double, MODULE_TEMPERATURE double, IRRADIATION double"
)


def power_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (source_file, line_no, DATE_TIME, PLANT_ID, SOURCE_KEY, DC, AC[, daily, total])."""
    full = [r if len(r) == 9 else (*r, 0.0, 0.0) for r in rows]
    return spark.createDataFrame(full, POWER_LOG_SCHEMA)


def alt_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, POWER_LOG_ALT_SCHEMA)


def weather_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (source_file, line_no, DATE_TIME, PLANT_ID, SOURCE_KEY, ambient, module, irradiation)."""
    return spark.createDataFrame(rows, WEATHER_LOG_SCHEMA)


def logs(spark: SparkSession, power: list[tuple], weather: list[tuple], alt: list[tuple] | None = None) -> RawLogs:
    return RawLogs(power_rows(spark, power), alt_rows(spark, alt or []), weather_rows(spark, weather))
