"""Partitions sized by rows, for steps that keep a table of all keys in memory.

Adaptive execution joins partitions until they reach a number of bytes. Keys
of readings compress to a few bytes a row, so such a task would get many
millions of them. A fixed number of partitions is left as it is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000
MOST_ROWS_PER_TASK = 2_000_000
# spark.shuffle.sort.bypassMergeThreshold, unless it is set.
UNBUFFERED_PARTITIONS = 200


def partitions_for(rows: int, unbuffered: int = UNBUFFERED_PARTITIONS) -> int:
    """How many partitions hold ``rows`` rows, with at most ``unbuffered`` of them while MOST_ROWS_PER_TASK allows."""
    return max(min(unbuffered, math.ceil(rows / ROWS_PER_TASK)), math.ceil(rows / MOST_ROWS_PER_TASK))


def partition_by_rows(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt by the values of ``columns`` to tasks of about ROWS_PER_TASK rows, or more in large tables."""
    context = df.sparkSession.sparkContext
    unbuffered = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", str(UNBUFFERED_PARTITIONS)))
    return df.repartition(max(context.defaultParallelism, partitions_for(rows, unbuffered)), *columns)
