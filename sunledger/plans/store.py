"""Stored tables: versioned Parquet folders with an append-only commit log.

Replacing tables writes each new table to a fresh version folder and then
appends one commit record naming them all, so a reader sees either every
old table or every new one, never a half-written mix, and a job that dies
mid-write leaves the current tables untouched. Earlier versions stay where
they are. ``stage`` and ``commit`` split the two steps for a caller that
checks the written tables before making them current; the only thing ever
removed is a staged version that its own run rejected (``discard``).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sunledger.session import is_missing, shared_dir

_COMMITS = "_commits"
STORED_DAY = "stored_day"
_COMMIT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("version", StringType(), False),
        StructField("committed_at", LongType(), False),
    ]
)


def default_store_root(spark: SparkSession) -> str:
    """The fleet's table store in the cluster's shared folder."""
    return f"{shared_dir(spark)}/sunledger_store"


class TableStore:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_store_root(spark)).rstrip("/")

    def path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/version={version}"

    def stage(self, tables: Mapping[str, DataFrame], by: str | None = None, daily: Iterable[str] = ()) -> str:
        """Write new versions of ``tables``, in folders ``by`` a column if given, without making them current; returns the version.

        Readers keep seeing the current tables until ``commit``; a staged
        version that is never committed is never read. ``daily`` names the
        tables to store by the day of their reading_time (see ``read``).
        """
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        for name, df in tables.items():
            if name in daily:
                df = df.withColumn(STORED_DAY, F.to_date("reading_time")).hint("rebalance", F.col(STORED_DAY))
            df.write.parquet(self.path(name, version), partitionBy=STORED_DAY if name in daily else by)
        return version

    def read_staged(self, name: str, version: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name, version))

    def discard(self, names: Iterable[str], version: str) -> None:
        """Remove the folders of a staged ``version`` this run wrote and will not commit."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.path(name, version))
            path.getFileSystem(conf).delete(path, True)

    def commit(self, names: Iterable[str], version: str) -> None:
        """Make the staged ``version`` of every table in ``names`` current, together."""
        stamp = time.time_ns()
        record = self.spark.createDataFrame([(name, version, stamp) for name in names], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/{_COMMITS}")

    def replace(self, tables: Mapping[str, DataFrame], daily: Iterable[str] = ()) -> str:
        """Store new versions of ``tables`` and make them current together."""
        version = self.stage(tables, daily=daily)
        self.commit(tables, version)
        return version

    def current_version(self, name: str) -> str | None:
        try:
            log = self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/{_COMMITS}")
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return None
        row = (
            log.where(F.col("table_name") == F.lit(name))
            .orderBy(F.col("committed_at").desc(), F.col("version").desc())
            .select("version")
            .first()
        )
        return None if row is None else row["version"]

    def has(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str, since: date | None = None, until: date | None = None) -> DataFrame:
        """The current table; of one stored by day, only the days from ``since`` to ``until`` are read."""
        version = self.current_version(name)
        if version is None:
            raise LookupError(f"no stored table {name!r} under {self.root}")
        table = self.spark.read.parquet(self.path(name, version))
        if since is not None:
            table = table.where(F.col(STORED_DAY) >= since)
        if until is not None:
            table = table.where(F.col(STORED_DAY) <= until)
        return table.drop(STORED_DAY)
