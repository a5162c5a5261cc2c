"""Continuous ingest of inverter lines into the generation table.

Both layouts stream in as lines; every micro-batch adds the lines that come
first in file order among all received for their reading, and its part of the
DC test. So the stored table equals a batch clean of all lines received, in
whatever order they came, with the DC repair decided over all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.config import DEFAULT, FleetConfig
from sunledger.streaming.logstream import FILES_PER_BATCH, run_to_completion


def stream_ingest_generation(
    spark: SparkSession, root: str, folder: str | None = None, cfg: FleetConfig = DEFAULT, files: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the inverter logs under ``root`` into the store; return the generation table."""
    store = run_to_completion(spark, root, "ingest_generation", weather=False, folder=folder, cfg=cfg, files=files)
    return store.generation()
