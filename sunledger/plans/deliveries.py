"""Incremental storage of log deliveries: the first line in file order wins,
whatever order the lines arrive in, with the DC repair decided over all of them.

Each applied batch writes its new rows under its own batch and attempt
folders and then appends a commit record; readers only see committed
attempts. A batch that dies halfway leaves files nobody reads, and
re-applying a committed batch is skipped, so every line counts exactly once
however often a job stops and restarts.

A batch adds only lines that come before the stored line of their reading. A
replaced line stays in its file, and readers take the first line of each
reading, so no stored file is ever rewritten. One batch never holds two lines of
a reading, so only days that several batches added to are searched for them.

Stored generation keeps the raw DC value. Each batch adds one row per plant
with what decides the DC test, so that reading the table repairs DC by a
decision over all lines without reading them again.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.config import DEFAULT, FleetConfig
from sunledger.functions.columns import parse_reading_time
from sunledger.operators.cleaning import (
    FILE_ORDER,
    GENERATION_KEY,
    WEATHER_KEY,
    dc_decision,
    dc_tests,
    first_in_file_order,
    normalize_weather,
)
from sunledger.operators.lookup import lookup_table
from sunledger.operators.partitions import ROWS_PER_TASK, partition_by_rows
from sunledger.session import is_missing

_COMMITS = "batch bigint, attempt string, source_file string"
_SCHEMAS = {
    "generation": (
        "source_file string, line_no bigint, reading_time timestamp_ntz, inverter_id string, plant_id bigint, "
        "dc_raw double, ac_power double, daily_yield double, total_yield double"
    ),
    "weather": (
        "source_file string, line_no bigint, reading_time timestamp_ntz, plant_id bigint, "
        "ambient_temp double, module_temp double, irradiation double"
    ),
    "dc_tests": "plant_id bigint, n bigint, n_below bigint, last_below double, first_above double",
}
_KEYS = {"generation": GENERATION_KEY, "weather": WEATHER_KEY}


def generation_line_rows(raw_gen: DataFrame) -> DataFrame:
    """Typed raw generation lines in the store's layout (DC not yet repaired)."""
    return raw_gen.select(
        "source_file",
        "line_no",
        parse_reading_time(F.col("DATE_TIME")).alias("reading_time"),
        F.col("SOURCE_KEY").alias("inverter_id"),
        F.col("PLANT_ID").alias("plant_id"),
        F.col("DC_POWER").alias("dc_raw"),
        F.col("AC_POWER").alias("ac_power"),
        F.col("DAILY_YIELD").alias("daily_yield"),
        F.col("TOTAL_YIELD").alias("total_yield"),
    )


def rows_per_day(rows: DataFrame) -> Counter:
    """How many rows each reading day has: at most one entry per day of the period."""
    return Counter(dict(map(tuple, rows.groupBy(F.to_date("reading_time")).count().collect())))


class DeliveryStore:
    def __init__(self, spark: SparkSession, root: str, cfg: FleetConfig = DEFAULT):
        self.spark = spark
        self.root = root.rstrip("/")
        self.cfg = cfg
        self._pending: tuple[int, str] | None = None

    def _read(self, path: str, schema: str) -> DataFrame:
        """Rows written under path, or none if nothing was written yet."""
        try:
            return self.spark.read.schema(schema).option("basePath", f"{self.root}/{path.split('/batch=')[0]}").parquet(f"{self.root}/{path}")
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return self.spark.createDataFrame([], schema)

    # Commit log.
    def commits(self) -> DataFrame:
        """(batch, attempt, source_file) of everything applied so far."""
        return self._read("_commits", _COMMITS)

    def is_committed(self, batch: int) -> bool:
        return not self.commits().where(F.col("batch") == batch).isEmpty()

    def next_batch(self) -> int:
        return self.commits().agg(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]

    def _committed(self, table: str, schema: str, days: list | None = None) -> DataFrame:
        """All committed rows of ``table``; with ``days``, only those reading days are read."""
        return self._committed_files(table, schema, days).drop("batch", "attempt", *(["day"] if table in _KEYS else []))

    def _committed_files(self, table: str, schema: str, days: list | None = None) -> DataFrame:
        """Committed rows with the batch, attempt and day they are stored under."""
        stored = self._read(table, f"{schema}, batch bigint, attempt string" + (", day date" if table in _KEYS else ""))
        if days is not None:
            stored = stored.where(F.col("day").isin(days))
        done = self.commits().select("batch", "attempt").distinct()
        if self._pending is not None:
            done = done.unionByName(self.spark.createDataFrame([self._pending], "batch bigint, attempt string"))
        # One short row per batch. Dealt by batch instead, all rows of a large one would meet in one task.
        return stored.join(F.broadcast(done), ["batch", "attempt"], "left_semi")

    # Stored relations.
    def stored(self, table: str, days: list | None = None) -> DataFrame:
        """Generation or weather rows with their file positions: the first line of each reading."""
        rows = self._committed_files(table, _SCHEMAS[table], days)
        added = rows.groupBy("day").agg(F.count_distinct("batch", "attempt").alias("batches"), F.count("*").alias("n"))
        shared = {r["day"]: r["n"] for r in added.where("batches > 1").collect()}  # at most one per day of the period
        if not shared:
            return rows.drop("batch", "attempt", "day")
        is_shared = F.coalesce(F.col("day").isin(list(shared)), F.lit(True))
        settled, others = (rows.where(which).drop("batch", "attempt", "day") for which in (~is_shared, is_shared))
        others = partition_by_rows(others, sum(shared.values()), *_KEYS[table])
        return settled.unionByName(first_in_file_order(others, _KEYS[table]))

    def generation(self) -> DataFrame:
        """The stored generation table with DC repaired by the decision over all lines so far."""
        decision = lookup_table(dc_decision(self._committed("dc_tests", _SCHEMAS["dc_tests"]), self.cfg))
        dc = F.when(F.col("rescaled"), F.col("dc_raw") / F.lit(self.cfg.dc_scale_divisor)).otherwise(F.col("dc_raw"))
        return self.stored("generation").join(decision, "plant_id", "left").select(
            "reading_time", "inverter_id", dc.alias("dc_power"), "ac_power", "daily_yield", "total_yield"
        )

    # Applying a batch.
    def including(self, batch: int, attempt: str) -> DeliveryStore:
        """A view of the store that also sees one not yet committed attempt."""
        view = DeliveryStore(self.spark, self.root, self.cfg)
        view._pending = (batch, attempt)
        return view

    def batch_rows(self, table: str) -> DataFrame:
        """Rows the pending attempt added to ``table``."""
        batch, attempt = self._pending
        return self._read(f"{table}/batch={batch}/attempt={attempt}", f"{_SCHEMAS[table]}, day date").drop("day")

    def derived(self, name: str, schema: str, key: list[str]) -> DataFrame:
        """Latest committed row per key of a derived output."""
        rows = self._committed(f"derived/{name}", f"{schema}, __batch bigint")
        values = [c for c in rows.columns if c != "__batch"]
        latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("__batch")).alias("__row"))
        return latest.select("__row.*")

    def positions(self, table: str, days: list) -> DataFrame:
        """Key and file position of every stored line of these reading days, without its measures."""
        return self._committed(table, _SCHEMAS[table], days).select(*FILE_ORDER, *_KEYS[table])

    def _add_first_lines(self, table: str, lines: DataFrame, written: str) -> None:
        """Store the lines that come before every stored line of their reading.

        Only the days that the batch touches are read, and of their stored lines
        only what decides which comes first: the measures are most of a line. Of a
        line delivered again the stored copy wins, so nothing is added twice.
        """
        rows = rows_per_day(lines)
        known = self.positions(table, list(rows))
        rows += rows_per_day(known)
        both = lines.withColumn("__new", F.lit(True)).unionByName(known.withColumn("__new", F.lit(False)), allowMissingColumns=True)
        # Lines move once, to be compared and written in the same task. Each day
        # gets few files, and a day of very many rows several tasks.
        parts = math.ceil(max(rows.values(), default=0) / ROWS_PER_TASK) or 1
        both = both.withColumns({"day": F.to_date("reading_time"), "__part": F.pmod(F.xxhash64(*_KEYS[table]), F.lit(parts))})
        both = partition_by_rows(both, rows.total(), "day", "__part")
        # With the time last, the readings of an inverter or plant lie side by side and compress best.
        key = [*(c for c in _KEYS[table] if c != "reading_time"), "reading_time"]
        first = first_in_file_order(both, ["day", "__part", *key], (*FILE_ORDER, "__new")).where("__new")
        first.drop("__new", "__part").write.option("compression", "zstd").partitionBy("day").parquet(f"{self.root}/{table}/{written}")

    def apply(
        self,
        batch: int,
        generation_lines: DataFrame | None,
        weather_lines: DataFrame | None,
        files: DataFrame | None = None,
        derive: Callable[[DeliveryStore], dict[str, DataFrame]] | None = None,
    ) -> bool:
        """Merge one batch of lines and commit it; False when it was committed before.

        ``generation_lines`` are typed raw lines as ``read_generation`` gives
        them and ``weather_lines`` as ``read_weather`` gives them. ``files``
        (source_file) are recorded with the batch. ``derive`` sees the store
        including this batch and returns outputs to store with it; they become
        visible in the same commit.
        """
        if self.is_committed(batch):
            return False
        attempt = uuid.uuid4().hex
        written = f"batch={batch}/attempt={attempt}"
        if generation_lines is not None:
            self._add_first_lines("generation", generation_line_rows(generation_lines), written)
            dc_tests(generation_lines, self.cfg).write.parquet(f"{self.root}/dc_tests/{written}")
        if weather_lines is not None:
            self._add_first_lines("weather", normalize_weather(weather_lines), written)
        if derive is not None:
            for name, df in derive(self.including(batch, attempt)).items():
                df.withColumn("__batch", F.lit(batch).cast("bigint")).write.parquet(f"{self.root}/derived/{name}/{written}")
        record = self.spark.createDataFrame([(batch, attempt)], "batch bigint, attempt string")
        names = self.spark.createDataFrame([(None,)], "source_file string") if files is None else files
        record.join(names).select("batch", "attempt", "source_file").coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        return True
