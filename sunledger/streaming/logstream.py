"""Log lines as one Structured Streaming source, applied batch by batch to a
delivery store.

Both inverter layouts and the weather log are read as file streams, typed by
column name and unioned into one stream of lines tagged by kind. Every
micro-batch is merged into the store with ``foreachBatch``; the stream's
checkpoint records progress and the store skips a batch id it has already
committed, so a restarted stream neither loses nor repeats a line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.config import DEFAULT, FleetConfig
from sunledger.plans.deliveries import DeliveryStore
from sunledger.session import shared_dir
from sunledger.sources.logs import (
    GENERATION_MEASURES,
    POWER_LOG,
    POWER_LOG_ALT,
    WEATHER_LOG,
    WEATHER_MEASURES,
    read_generation,
    read_weather,
    table_path,
)

_GENERATION = "generation"
_WEATHER = "weather"


# Version of the stream folders' layout; a new layout starts new folders
# instead of resuming state written in an older one.
STREAM_LAYOUT = "v4"

# Files of each table that one micro-batch takes at most.
FILES_PER_BATCH = 256


def stream_root(spark: SparkSession, job: str, root: str) -> str:
    """Stable folder of one streaming job over one input, in the shared folder."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/sunledger_streams/{STREAM_LAYOUT}/{job}/{digest}"


def _file_stream(spark: SparkSession, root: str, table: str, files: int) -> DataFrame:
    """New files of one table in the log folder, as a stream.

    The schema comes from the table's file metadata. The stream watches the
    table's file, or the part files of its folder, and later deliveries beside
    it named ``<table>.<anything>.parquet`` (for example ``power_log.0002.parquet``).
    A micro-batch takes a bounded number of files, so a first run does not hold
    the whole history at once. Neither their number nor their order changes the result.
    """
    schema = spark.read.parquet(table_path(root, table)).schema
    files = spark.readStream.schema(schema).option("maxFilesPerTrigger", files)
    return files.parquet(f"{root.rstrip('/')}/{table}{{,.*}}.parquet")


def line_stream(spark: SparkSession, root: str, *, weather: bool = True, files: int = FILES_PER_BATCH) -> DataFrame:
    """One stream of typed log lines with a ``kind`` column."""
    gen = read_generation(_file_stream(spark, root, POWER_LOG, files), _file_stream(spark, root, POWER_LOG_ALT, files))
    lines = gen.select(F.lit(_GENERATION).alias("kind"), "*", *(F.lit(None).cast("double").alias(c) for c in WEATHER_MEASURES))
    if weather:
        wea = read_weather(_file_stream(spark, root, WEATHER_LOG, files))
        lines = lines.unionByName(
            wea.select(
                F.lit(_WEATHER).alias("kind"),
                "*",
                F.lit(None).cast("string").alias("SOURCE_KEY"),
                *(F.lit(None).cast("double").alias(c) for c in GENERATION_MEASURES),
            )
        )
    return lines


def _generation_lines(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("kind") == _GENERATION).select(
        "source_file", "line_no", "DATE_TIME", "PLANT_ID", "SOURCE_KEY", *GENERATION_MEASURES
    )


def _weather_lines(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("kind") == _WEATHER).select(
        "source_file", "line_no", "DATE_TIME", "PLANT_ID", *WEATHER_MEASURES
    )


def run_to_completion(
    spark: SparkSession,
    root: str,
    job: str,
    *,
    weather: bool = True,
    derive: Callable[[DeliveryStore], dict[str, DataFrame]] | None = None,
    folder: str | None = None,
    cfg: FleetConfig = DEFAULT,
    files: int = FILES_PER_BATCH,
) -> DeliveryStore:
    """Process every line available now, resuming from the job's checkpoint; a batch takes up to ``files`` files a table."""
    base = (folder or stream_root(spark, job, root)).rstrip("/")
    store = DeliveryStore(spark, f"{base}/store", cfg)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The batch is read from its files for each step: kept rows would take
        # many times the space of the files.
        store.apply(
            batch_id,
            _generation_lines(batch),
            _weather_lines(batch) if weather else None,
            derive=derive,
        )

    query = (
        line_stream(spark, root, weather=weather, files=files)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store
