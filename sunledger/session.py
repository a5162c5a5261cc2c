"""Session settings and the shared storage folder.

Jobs that store tables or stream state write under the folder the cluster
names in ``spark.checkpoint.dir``, which every executor can reach. Only a
session without that setting (a local run or a test) gets a fresh folder of
its own.
"""

from __future__ import annotations

import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "sunledger", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder
    if checkpoint_dir is not None:
        builder = builder.config(CHECKPOINT_DIR_KEY, checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Checkpoints of finished queries are removed once nothing refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a local session without one gets a fresh folder."""
    context = spark.sparkContext
    configured = context.getConf().get(CHECKPOINT_DIR_KEY, None) or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError(f"{CHECKPOINT_DIR_KEY} must name a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="sunledger-"))
    return context.getCheckpointDir().rstrip("/")


def is_missing(error: AnalysisException) -> bool:
    """Whether reading failed because nothing has been written to the path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
