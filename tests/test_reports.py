"""Reports and stored results on one plant worked out by hand. All readings are made up.

Every reading has 25 degrees and, but for the first, full sun, so a capacity of
100 kW is expected to make 100 kW. A always does. B is down for an hour on the
first day and makes half its power on the second.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from builders import logs
from sunledger import jobs
from sunledger.plans import analysis, dashboard, modeling, refresh
from sunledger.plans.store import TableStore

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)
PLANT = 4100001


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    power, weather = [], []
    for day in (1, 2):
        for i in range(9):
            time = f"2024-01-0{day} {9 + i // 4:02}:{i % 4 * 15:02}:00"
            b = 100.0 if day == 1 else 50.0
            power += [("g", len(power), time, PLANT, "A", 100.0, 100.0 if i else 0.0), ("g", len(power) + 1, time, PLANT, "B", 100.0, 0.0 if i == 0 or day == 1 and i < 5 else b)]
            weather.append(("w", len(weather), time, PLANT, "S", 20.0, 25.0, 1.0 if i else 0.0))
    power.append(("h", 1, "2024-01-01 09:15:00", 7, "Z", 100.0, 100.0))  # a plant without weather
    root = str(tmp_path_factory.mktemp("logs"))
    for name, df in logs(spark, power, weather).tables().items():
        df.write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df):
    return list(map(tuple, df.collect()))


def test_drill_downs(spark, folder):
    a, b = ("A", 400.0, 400.0, 1.0, 0.0, 0.0, 100.0), ("B", 200.0, 400.0, 0.5, 200.0, 100.0, 75.0)
    assert rows(jobs.inverter_ranking(spark, folder)) == [(PLANT, *b), (PLANT, *a)]
    flags = [(FIRST, PLANT, "B", 0.5, 0.75, 1.0, 100.0, "downtime"), (SECOND, PLANT, "B", 0.5, 0.75, 0.0, 100.0, "underperforming")]
    assert rows(jobs.plant_flags(spark, folder)) == flags
    assert rows(jobs.inverter_days(spark, folder, "B")) == [(FIRST,), (SECOND,)] == rows(jobs.inverter_days(spark, folder))
    detail = rows(jobs.inverter_day_detail(spark, folder, "B"))
    assert len(detail) == 8 and detail[0] == (datetime(2024, 1, 1, 9, 15), 0.0, pytest.approx(100.0)) and detail[-1][1] == 100.0
    assert rows(jobs.inverter_days(spark, folder, "nobody")) == rows(jobs.inverter_day_detail(spark, folder, "nobody")) == []


def test_drill_downs_read_one_plant(spark, folder):
    plan = jobs._plant_fleet(spark, folder, PLANT).raw_generation._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f"EqualTo(PLANT_ID,{PLANT})") == 2


def test_rankings_and_days(spark, folder):
    assert rows(jobs.lowest_inverters(spark, folder)) == [(PLANT, "B", 200.0, 400.0, 0.5), (PLANT, "A", 400.0, 400.0, 1.0)]
    assert [(r["day"], r["lost_kwh"]) for r in jobs.worst_days(spark, folder).collect()] == [(FIRST, 100.0), (SECOND, 100.0)]
    assert sorted(rows(jobs.flagged_by_reason(spark, folder))) == [(PLANT, "downtime", 1, 100.0), (PLANT, "underperforming", 1, 100.0)]
    assert sorted(rows(jobs.daily_energy(spark, folder))) == [(PLANT, FIRST, 300.0, 400.0), (PLANT, SECOND, 300.0, 400.0)]
    assert sorted(rows(jobs.daily_availability(spark, folder))) == [(PLANT, FIRST, 16, 4, 75.0), (PLANT, SECOND, 16, 0, 100.0)]


def test_quality_report_takes_each_check_from_one_pass(spark, folder):
    report = analysis.run_quality_checks(spark, folder)
    # 105 slots lie between the first and the last reading.
    assert sorted(rows(report), key=str) == sorted([
        ("completeness", 7, "Z", None, 1.0), ("completeness", PLANT, "A", None, 17.1), ("completeness", PLANT, "B", None, 17.1),
        ("ac_dc_ratio", 7, None, None, 1.0), ("ac_dc_ratio", PLANT, None, None, pytest.approx(24 / 36, abs=5e-4)),
        ("daytime_outages", PLANT, "B", None, 4.0), ("missing_weather", 7, None, None, 1.0),
        ("status_counts", PLANT, None, "ok", 32.0), ("status_counts", PLANT, None, "down", 4.0),
    ], key=str)


def test_sql_reaches_every_relation_and_reuses_answers(spark, folder, tmp_path):
    count = "SELECT (SELECT count(*) FROM generation), (SELECT count(*) FROM weather), (SELECT sum(expected_ac) FROM performance)"
    first = dashboard.run_view_query(spark, folder, count)
    assert rows(first) == [(37, 18, pytest.approx(3200.0))]
    assert dashboard.run_view_query(spark, folder, count) is first
    ranking = dashboard.run_view_query(spark, folder)
    assert [r["inverter_id"] for r in ranking.collect()] == ["B", "A"]
    other = str(tmp_path)
    for name, df in logs(spark, [("g", 1, "2024-01-01 09:00:00", 1, "A", 1.0, 1.0)], []).tables().items():
        df.write.parquet(f"{other}/{name}.parquet")
    assert rows(dashboard.run_view_query(spark, other, "SELECT count(*) FROM generation")) == [(1,)]
    logs(spark, [("g", n, f"2024-01-01 0{n}:00:00", 1, "A", 1.0, 1.0) for n in (1, 2)], []).power_log.write.mode("overwrite").parquet(f"{other}/power_log.parquet")
    assert rows(dashboard.run_view_query(spark, other, "SELECT count(*) FROM generation")) == [(2,)]


def test_dashboard_and_losses(spark, folder):
    assert rows(dashboard.plant_dashboard(spark, folder)) == [(PLANT, 0.75, 200.0, 0.5, 87.5)]
    board = dashboard.open_dashboard(spark, folder)
    charts = board.drill_down(PLANT)
    assert len(charts) == 6 and charts["inverter_day_detail"].count() == 8
    board.release()
    assert analysis.flag_and_attribute_losses(spark, folder).count() == 2
    assert rows(spark.table("loss_by_plant")) == [(PLANT, 200.0, 100.0, 50.0)]


def test_stored_results_and_days(spark, folder, tmp_path):
    summary = refresh.fleet_refresh(spark, folder, str(tmp_path))
    assert sorted(r["inverter_id"] for r in summary.collect()) == ["A", "B"]
    assert spark.table("quality_checks").count() == 9
    store = TableStore(spark, str(tmp_path))
    day = store.read("generation", since=SECOND, until=SECOND)
    assert day.count() == 18 and len(day.columns) == 6 and "PartitionFilters: [isnotnull(stored_day" in day._jdf.queryExecution().executedPlan().toString()
    performance = modeling.expected_power(spark, folder, str(tmp_path))
    assert performance.count() == 32 and {round(r["expected_ac"], 6) for r in performance.collect()} == {100.0}
    assert performance.exceptAll(modeling.model_expected_power(spark, folder, str(tmp_path))).isEmpty()
    assert {r["unit_output"] for r in jobs.model_output_unit(spark, folder).collect()} == {1.0}
