"""Incremental ingest: apply log files as deliveries, in ascending file order.

Each distinct ``source_file`` is one delivery. Deliveries are merged into the
stored generation and weather tables by key, the first line in file order
winning. Applied files are recorded, an applied file is skipped, and a
restarted run continues at the first unapplied file.

Several consecutive files may be applied as one batch. The first line of each
reading wins whatever the batches are, so the stored tables are the same
either way and far fewer jobs run.
"""

from __future__ import annotations

import hashlib
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from sunledger.config import DEFAULT, FleetConfig
from sunledger.operators.lookup import lookup_table
from sunledger.plans.deliveries import DeliveryStore
from sunledger.session import shared_dir
from sunledger.streaming.logstream import STREAM_LAYOUT
from sunledger.sources.logs import RawLogs, load_raw_logs, read_generation, read_weather


def delivery_files(logs: RawLogs) -> DataFrame:
    """The distinct delivery file names of all three logs."""
    names = [df.select("source_file") for df in logs.tables().values()]
    return names[0].unionByName(names[1]).unionByName(names[2]).distinct()


def apply_deliveries(spark: SparkSession, logs: RawLogs, store: DeliveryStore, files_per_batch: int | None = None) -> int:
    """Apply every unapplied file in ascending order; returns the number of batches applied.

    File names stay in tables: a batch takes all that are left, or the first
    ``files_per_batch`` of them.
    """
    every = delivery_files(logs)
    for applied in count():
        files = every.join(store.commits(), "source_file", "left_anti")
        if files_per_batch is not None:
            files = files.orderBy("source_file").limit(files_per_batch)
        # A fixed list, so that lines, files and commit record agree.
        files = lookup_table(files)
        if files.isEmpty():
            return applied

        def of(df: DataFrame) -> DataFrame:
            return df.join(files, "source_file", "left_semi")

        store.apply(
            store.next_batch(), read_generation(of(logs.power_log), of(logs.power_log_alt)), read_weather(of(logs.weather_log)), files
        )


def default_delivery_root(spark: SparkSession, root: str) -> str:
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/sunledger_deliveries/{STREAM_LAYOUT}/{digest}"


def incremental_ingest_upsert(
    spark: SparkSession,
    root: str,
    store_root: str | None = None,
    files_per_batch: int | None = None,
    cfg: FleetConfig = DEFAULT,
) -> DataFrame:
    """Apply the log files under ``root`` as deliveries; return the stored generation table."""
    store = DeliveryStore(spark, store_root or default_delivery_root(spark, root), cfg)
    apply_deliveries(spark, load_raw_logs(spark, root), store, files_per_batch)
    return store.generation()
