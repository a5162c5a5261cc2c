"""Every query whose result is fully stated, compared with its DuckDB statement.

The statements in ``sunledger.operators.duckdb_sql`` are written directly
from the definitions, independently of the Spark operators, and read the
same raw tables.
"""

from __future__ import annotations

import pytest

from oracle import compare, data_dir
from sunledger import jobs
from sunledger.operators.duckdb_sql import STATEMENTS
from sunledger.plans import analysis, dashboard, explore, incremental, ingest, modeling, refresh
from sunledger.streaming import alerts, energy
from sunledger.streaming import ingest as stream_ingest

JOBS = {
    name: getattr(jobs, name)
    for name in STATEMENTS
    if hasattr(jobs, name)
}
JOBS.update(
    {
        "ingest_telemetry": ingest.ingest_telemetry,
        "run_quality_checks": analysis.run_quality_checks,
        "flag_and_attribute_losses": analysis.flag_and_attribute_losses,
        "model_expected_power": modeling.model_expected_power,
        "expected_power": modeling.expected_power,
        "plant_dashboard": dashboard.plant_dashboard,
        "explore_raw_files": explore.explore_raw_files,
        "fleet_refresh": refresh.fleet_refresh,
        "incremental_ingest_upsert": incremental.incremental_ingest_upsert,
        "stream_ingest_generation": stream_ingest.stream_ingest_generation,
        "stream_daily_actual_energy": energy.stream_daily_actual_energy,
        "stream_outage_alerts": alerts.stream_outage_alerts,
    }
)
ORDERED: set[str] = set()


def test_every_statement_has_a_job():
    assert set(STATEMENTS) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, name):
    folder = data_dir("sf0.001")
    problems = compare(JOBS[name](spark, folder), STATEMENTS[name], folder, ordered=name in ORDERED)
    assert not problems, problems


# The odd copy holds NULLs, repeated lines and repeated keys.
ODD_CHECKED = [
    "clean_generation",
    "clean_weather",
    "dc_scale_report",
    "null_counts",
    "dedupe_summary",
    "check_constraints",
]


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_query_matches_statement_on_odd_rows(spark, name):
    folder = data_dir("odd")
    problems = compare(JOBS[name](spark, folder), STATEMENTS[name], folder, ordered=name in ORDERED)
    assert not problems, problems
