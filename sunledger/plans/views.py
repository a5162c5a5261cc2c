"""All relations of a fleet as SQL views, from one input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.plans.fleet import Fleet
from sunledger.plans.store import TableStore


# The copies that this process has made last, by store.
_copies: dict[str, str] = {}


def register_views(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Make the fleet's tables, expected power and summaries available to SQL; returns their row counts.

    Each relation is computed once and written beside the stored tables, which
    stay as they are. The views read those copies, so all show the same input
    and repeated queries recompute nothing. Another call removes the copies of
    the one before, and with them what is still to be read from its views.
    """
    fleet = Fleet.from_folder(spark, root)
    relations = {
        "plants": fleet.plants,
        "inverters": fleet.inverters,
        "generation": fleet.generation,
        "weather": fleet.weather,
        "readings": fleet.readings,
        "performance": fleet.expected_power,
        "daily_performance": fleet.daily,
        "flagged_days": fleet.flagged,
        "inverter_summary": fleet.summary,
    }
    store = TableStore(spark, store_root)
    version = store.stage(relations)
    for name in relations:
        store.read_staged(name, version).createOrReplaceTempView(name)
    if store.root in _copies:
        store.discard(relations, _copies[store.root])
    _copies[store.root] = version
    return spark.sql(" UNION ALL ".join(f"SELECT '{name}' AS view_name, count(*) AS n_rows FROM {name}" for name in relations))
