"""Lines that the generation and weather tables cannot take, each with the reason.

The strict readers stop a load at the first unreadable line. Here such a line is
set aside instead, and so is each line whose reading an earlier line already
holds, so that every line read is found either in a table or among those set
aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sunledger.functions.columns import is_number_or_missing, nan_to_null, reading_time_or_null
from sunledger.sources.logs import GENERATION_MEASURES, POWER_LOG, POWER_LOG_ALT, WEATHER_LOG, WEATHER_MEASURES, RawLogs

BAD_TIME = "bad_time"
BAD_NUMBER = "bad_number"
REPEATED_KEY = "repeated_key"

POSITION = ("log", "source_file", "line_no")


def _lines(df: DataFrame, log: str, key: str, measures: tuple[str, ...]) -> DataFrame:
    """Typed lines of one log with reason, which is NULL for readable ones."""
    texts = [c for c in measures if isinstance(df.schema[c].dataType, StringType)]
    time = reading_time_or_null(F.col("DATE_TIME"))
    bad_number: Column = F.lit(False)
    for name in texts:
        bad_number = bad_number | ~is_number_or_missing(F.col(name))
    return df.select(
        F.lit(log).alias("log"), "source_file", "line_no", "PLANT_ID", "DATE_TIME", key,
        *(nan_to_null(F.col(c).try_cast("double")).alias(c) for c in measures),
        time.alias("reading_time"),
        F.when(time.isNull(), BAD_TIME).when(bad_number, BAD_NUMBER).alias("reason"),
    )


def read_generation_lines(logs: RawLogs) -> DataFrame:
    """Lines of both inverter logs, readable or not."""
    main, other = ((logs.power_log, POWER_LOG), (logs.power_log_alt, POWER_LOG_ALT))
    return _lines(*main, "SOURCE_KEY", GENERATION_MEASURES).unionByName(_lines(*other, "SOURCE_KEY", GENERATION_MEASURES))


def read_weather_lines(logs: RawLogs) -> DataFrame:
    """Lines of the weather log, readable or not."""
    return _lines(logs.weather_log, WEATHER_LOG, "SOURCE_KEY", WEATHER_MEASURES)


def judge_lines(lines: DataFrame, key: str) -> DataFrame:
    """Each distinct line once, with its final reason: NULL for the first readable line per reading_time and key.

    Copies of a line share its position and, being equal, its reading, so they
    are neighbours in file order and need no exchange of their own.
    """
    position = F.struct("source_file", "line_no", "log")
    in_file_order = Window.partitionBy("reading_time", key).orderBy("source_file", "line_no", "log")
    readable = lines.where(F.col("reason").isNull()).select(
        "*", F.lag(position).over(in_file_order).alias("__before"), position.alias("__position")
    )
    judged = readable.where(~F.col("__position").eqNullSafe(F.col("__before"))).withColumn(
        "reason", F.when(F.col("__before").isNotNull(), REPEATED_KEY)
    )
    unreadable = lines.where(F.col("reason").isNotNull()).dropDuplicates(list(POSITION))
    return judged.drop("__before", "__position").unionByName(unreadable)


def set_aside(judged: DataFrame) -> DataFrame:
    """The lines with a reason, as they were delivered."""
    return judged.where(F.col("reason").isNotNull()).select(
        *POSITION, F.col("PLANT_ID").alias("plant_id"), F.col("DATE_TIME").alias("date_time"), "reason"
    )
