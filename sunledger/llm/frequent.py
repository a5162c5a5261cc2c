"""Joins of rows with values kept once per key, where a few keys may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is frequent if it has more than this share of all rows, so at most as
# many keys as its inverse are sent to every task.
FREQUENT = 0.001


def join_values(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """rows with the columns of values, which has each key once and its number of rows as copies.

    Frequent keys are broadcast, so their rows stay where they are; all others
    meet their value in an exchange by key, where none of them is large. NULL
    keys match nothing.
    """
    total = values.agg(F.sum("copies")).first()[0] or 0
    frequent = F.col("copies") > FREQUENT * total
    common = F.broadcast(values.where(frequent))
    rest = rows.join(F.broadcast(common.select(key)), key, "left_anti")
    return rows.join(common, key).unionByName(rest.join(values.where(~frequent), key))
