"""Small lookup tables joined to every reading: materialized once, then
broadcast when their counted size allows.

Per-plant decisions (DC repair, capacity, quantile brackets) and the inverter
dimension hold one row per plant or inverter, yet are joined to the largest
relations. Left to size estimates, the planner may shuffle the readings by
plant instead, which puts the largest plant's rows in one task. Each such
table is therefore checkpointed to the shared folder (reliable, so a lost
executor does not lose it, and its lineage is cut), counted, and marked for
broadcast below a row limit; above the limit the join falls back to a
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.session import shared_dir

# One row per plant or per inverter stays far below this for any fleet.
BROADCAST_ROW_LIMIT = 2_000_000


def lookup_table(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` materialized, with a broadcast hint when it has at most ``max_rows`` rows."""
    shared_dir(df.sparkSession)
    table = df.checkpoint(eager=True)
    return F.broadcast(table) if table.count() <= max_rows else table
