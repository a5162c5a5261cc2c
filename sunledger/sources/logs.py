"""Raw log sources: the inverter exports (two vendor layouts) and weather logs.

Every raw relation starts with the file position of each line,
``source_file`` and ``line_no``, which later decides which of several
conflicting lines for one reading wins. Columns are always bound by name, so
the order of columns in a file does not matter and extra columns are
dropped. Each layout is scanned on its own and the layouts are combined with
``unionByName``; scanning layouts together would silently apply one header
to every file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StringType

from sunledger.functions.columns import nan_to_null, text_to_double

POSITION_COLUMNS = ("source_file", "line_no")
GENERATION_MEASURES = ("DC_POWER", "AC_POWER", "DAILY_YIELD", "TOTAL_YIELD")
WEATHER_MEASURES = ("AMBIENT_TEMPERATURE", "MODULE_TEMPERATURE", "IRRADIATION")
GENERATION_COLUMNS = (*POSITION_COLUMNS, "DATE_TIME", "PLANT_ID", "SOURCE_KEY", *GENERATION_MEASURES)
WEATHER_COLUMNS = (*POSITION_COLUMNS, "DATE_TIME", "PLANT_ID", *WEATHER_MEASURES)

# Raw table names as stored in a log folder.
POWER_LOG = "power_log"
POWER_LOG_ALT = "power_log_alt"
WEATHER_LOG = "weather_log"
INVERTER_RATINGS = "inverter_ratings"  # the nameplate register, beside the logs
RAW_TABLES = (POWER_LOG, POWER_LOG_ALT, WEATHER_LOG)


@dataclass(frozen=True)
class RawLogs:
    """The three raw log relations exactly as stored."""

    power_log: DataFrame
    power_log_alt: DataFrame
    weather_log: DataFrame

    def of_plant(self, plant_id: int) -> RawLogs:
        """Only the lines of one plant."""
        return RawLogs(*(df.where(F.col("PLANT_ID") == plant_id) for df in self.tables().values()))

    def tables(self) -> dict[str, DataFrame]:
        return {POWER_LOG: self.power_log, POWER_LOG_ALT: self.power_log_alt, WEATHER_LOG: self.weather_log}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_raw_logs(spark: SparkSession, root: str) -> RawLogs:
    """Open the raw log tables stored as Parquet under ``root``."""
    return RawLogs(*(spark.read.parquet(table_path(root, name)) for name in RAW_TABLES))


def file_state(spark: SparkSession, root: str) -> frozenset[tuple[str, int, int]]:
    """Path, size and time of change of every file of the raw log tables."""
    found = []
    for name in RAW_TABLES:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return frozenset(found)


def _require(df: DataFrame, columns: Sequence[str], layout: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{layout} lacks required column(s) {missing}; found {df.columns}")


def _as_double(df: DataFrame, name: str) -> Column:
    """A measure column as double with every missing marker as NULL."""
    dtype = df.schema[name].dataType
    column = F.col(name)
    if isinstance(dtype, StringType):
        return text_to_double(column).alias(name)
    if isinstance(dtype, NumericType):
        return nan_to_null(column.cast(DoubleType())).alias(name)
    raise TypeError(f"column {name} has unsupported type {dtype.simpleString()}")


def _typed_generation(df: DataFrame, layout: str) -> DataFrame:
    _require(df, GENERATION_COLUMNS, layout)
    return df.select(
        F.col("source_file").cast("string").alias("source_file"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("DATE_TIME").cast("string").alias("DATE_TIME"),
        F.col("PLANT_ID").cast("bigint").alias("PLANT_ID"),
        F.col("SOURCE_KEY").cast("string").alias("SOURCE_KEY"),
        *(_as_double(df, name) for name in GENERATION_MEASURES),
    )


def read_generation(*layouts: DataFrame) -> DataFrame:
    """Combine inverter export layouts into one typed raw generation relation.

    Each layout is bound by column name; missing required columns raise.
    Measures become doubles with NaN, empty, ``NA`` and ``NaN`` cells mapped
    to NULL. Repeated lines are kept.
    """
    if not layouts:
        raise ValueError("read_generation needs at least one layout")
    typed = [_typed_generation(df, f"generation layout {i}") for i, df in enumerate(layouts)]
    out = typed[0]
    for df in typed[1:]:
        out = out.unionByName(df)
    return out


def read_weather(weather_log: DataFrame) -> DataFrame:
    """Typed raw weather lines; the sensor id is dropped and NaN becomes NULL."""
    _require(weather_log, WEATHER_COLUMNS, "weather layout")
    return weather_log.select(
        F.col("source_file").cast("string").alias("source_file"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("DATE_TIME").cast("string").alias("DATE_TIME"),
        F.col("PLANT_ID").cast("bigint").alias("PLANT_ID"),
        *(_as_double(weather_log, name) for name in WEATHER_MEASURES),
    )


# Lines per split must stay below 2**24 for the CSV position to order lines.
_SPLIT_ROW_BITS = 24


def read_log_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read headered log CSV files of one layout as text columns.

    Adds ``source_file`` and a ``line_no`` position that orders the lines of
    each file (derived from the split offset and the row's place in its
    split, so it grows with the line number without being equal to it).
    Every cell stays text; ``read_generation`` / ``read_weather`` type them.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(list(paths))
    )
    row_in_partition = F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("bigint"), 33
    )
    return df.select(
        F.col("_metadata.file_path").alias("source_file"),
        (F.shiftleft(F.col("_metadata.file_block_start"), _SPLIT_ROW_BITS) + row_in_partition).alias("line_no"),
        *(F.col(f"`{c}`") for c in df.columns),
    )
