"""First look at the raw logs: shape, types, first lines, missing values and
the inverter count. Nothing is changed or stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import profile
from sunledger.sources.logs import load_raw_logs


def explore_raw_files(spark: SparkSession, root: str, *, show: bool = True) -> DataFrame:
    """Per column of each raw table: type, row and column counts and missing values."""
    logs = load_raw_logs(spark, root)
    tables = logs.tables()
    if show:
        profile.preview_raw(tables).show(truncate=False)
        profile.distinct_inverters(logs.power_log, logs.power_log_alt).show()
    return profile.profile_shape(tables).join(profile.null_counts(tables), ["table_name", "column_name"])
