"""The fleet dashboard's questions, and caller-written SQL over the fleet's tables.

Parameters are always bound as values (named SQL parameters), never spliced
into SQL text. A session keeps one dashboard per log folder: as long as the
folder's files and the settings stay the same, each distinct question is
computed once and answered from its persisted result afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sunledger.config import DEFAULT, DEFAULT_PLANT, FleetConfig
from sunledger.operators import reports
from sunledger.plans.fleet import Fleet
from sunledger.sources.logs import file_state

# Names that SQL may use, and the fleet's relation behind each.
RELATIONS = {
    "plants": "plants",
    "inverters": "inverters",
    "generation": "generation",
    "weather": "weather",
    "readings": "readings",
    "performance": "expected_power",
    "modeled_readings": "modeled",
    "daily_performance": "daily",
    "flagged_days": "flagged",
    "inverter_summary": "summary",
}
# Small beside the readings, and behind most questions.
SHARED = ("daily_performance", "flagged_days", "inverter_summary")

DEFAULT_VIEW_SQL = "SELECT * FROM inverter_summary WHERE plant_id = :plant_id ORDER BY performance_ratio, inverter_id"


class FleetDashboard:
    def __init__(self, spark: SparkSession, fleet: Fleet):
        self.spark = spark
        self.fleet = fleet
        self._kept: dict[Any, DataFrame] = {}

    def _once(self, question: Any, answer: Callable[[], DataFrame]) -> DataFrame:
        if question not in self._kept:
            self._kept[question] = answer().persist()
        return self._kept[question]

    def relation(self, name: str) -> DataFrame:
        """One of RELATIONS; the shared ones are persisted."""
        found = lambda: getattr(self.fleet, RELATIONS[name])
        return self._once(name, found) if name in SHARED else found()

    def query(self, sql: str, params: Mapping[str, Any] | None = None) -> DataFrame:
        """Run SQL over RELATIONS with named parameters; repeated calls reuse the result."""
        bound = dict(params or {})

        def run() -> DataFrame:
            # Only what the text names is prepared; views may show another folder's data since the last call.
            for name in RELATIONS:
                if re.search(rf"\b{name}\b", sql, re.IGNORECASE):
                    self.relation(name).createOrReplaceTempView(name)
            return self.spark.sql(sql, args=bound)

        return self._once((sql, tuple(sorted(bound.items()))), run)

    def kpis(self) -> DataFrame:
        return self._once("kpis", lambda: reports.plant_kpis(self.relation("inverter_summary")))

    def drill_down(self, plant_id: int) -> dict[str, DataFrame]:
        """Every chart of one plant, opening on its worst inverter and that inverter's first day."""
        summary, daily = self.relation("inverter_summary"), self.relation("daily_performance")
        ask = lambda name, answer, *about: self._once((name, plant_id, *about), answer)
        answers = {
            "list_plants": self._once("list_plants", lambda: reports.list_plants(self.fleet.plants).orderBy("plant_id")),
            "daily_energy": ask("daily_energy", lambda: reports.daily_energy(daily, plant_id).orderBy("day")),
            "inverter_ranking": ask("inverter_ranking", lambda: reports.inverter_ranking(summary, plant_id)),
            "plant_flags": ask("plant_flags", lambda: reports.plant_flags(self.relation("flagged_days"), plant_id)),
        }
        worst = answers["inverter_ranking"].select("inverter_id").first()
        if worst is not None:
            days = answers["inverter_days"] = ask("inverter_days", lambda: reports.inverter_days(daily, worst[0]), worst[0])
            first = days.first()
            if first is not None:
                detail = lambda: reports.inverter_day_detail(self.fleet.modeled, worst[0], first[0])
                answers["inverter_day_detail"] = ask("inverter_day_detail", detail, worst[0], first[0])
        return answers

    def release(self) -> None:
        """Free all kept results; later questions are computed anew."""
        for answer in self._kept.values():
            answer.unpersist()
        self._kept.clear()


# The dashboard of each session and log folder, with the state of the input it shows.
_open: dict[tuple[str, str], tuple[Any, FleetDashboard]] = {}


def open_dashboard(spark: SparkSession, root: str, cfg: FleetConfig = DEFAULT) -> FleetDashboard:
    """The session's dashboard over the logs under ``root``, a new one if they or the settings have changed."""
    key, state = (spark.sparkContext.applicationId, root), (file_state(spark, root), cfg)
    known, board = _open.get(key, (None, None))
    if known != state:
        if board is not None:
            board.release()
        board = FleetDashboard(spark, Fleet.from_folder(spark, root, cfg))
        _open[key] = state, board
    return board


def plant_dashboard(spark: SparkSession, root: str, plant_id: int = DEFAULT_PLANT, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Headline figures of every plant, with the chosen plant's drill-downs answered."""
    board = open_dashboard(spark, root, cfg)
    for answer in board.drill_down(plant_id).values():
        answer.count()
    return board.kpis()


def run_view_query(
    spark: SparkSession,
    root: str,
    sql: str = DEFAULT_VIEW_SQL,
    params: Mapping[str, Any] | None = None,
    cfg: FleetConfig = DEFAULT,
) -> DataFrame:
    """Run caller-written SQL with bound parameters over the fleet's tables and summaries (see RELATIONS)."""
    if params is None:
        params = {"plant_id": DEFAULT_PLANT} if sql == DEFAULT_VIEW_SQL else {}
    return open_dashboard(spark, root, cfg).query(sql, params)
