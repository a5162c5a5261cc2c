"""A hand-computed example: one plant, one day, inverters A, B and C.

A is healthy, B is down for an hour in full sun, C produces 40 % of its
expected output. Raw DC is logged as AC x 10.25, so the DC unit test must
fire. Every expected value below was worked out by hand.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import logs
from sunledger.operators import metrics, outages, quality, reports
from sunledger.plans.fleet import Fleet

WEATHER = {  # time -> (irradiation, module temperature)
    "00:00": (0.0, 20.0),
    "10:00": (0.8, 25.0),
    "10:15": (0.8, 25.0),
    "10:30": (0.8, 25.0),
    "10:45": (0.8, 25.0),
    "11:00": (1.0, 50.0),
    "17:00": (0.1, 25.0),
}
POWER = {  # time -> AC of A, B, C (None: no line)
    "00:00": (0, 0, 4),
    "10:00": (800, 0, 320),
    "10:15": (800, 0, 320),
    "10:30": (800, 0, None),
    "10:45": (800, 0, None),
    "11:00": (900, 900, 360),
    "11:15": (850, None, None),
    "17:00": (100, 0, None),
}


@pytest.fixture(scope="module")
def fleet(spark):
    power, line = [], 2
    for time, values in POWER.items():
        for inverter, ac in zip("ABC", values):
            if ac is not None:
                power.append(("gen.csv", line, f"2024-01-01 {time}:00", 1, inverter, ac * 10.25, float(ac)))
                line += 1
    weather = [
        ("weather.csv", i + 2, f"2024-01-01 {t}:00", 1, "S", 20.0, mt, irr) for i, (t, (irr, mt)) in enumerate(WEATHER.items())
    ]
    return Fleet(logs(spark, power, weather))


def by_inverter(df):
    return {r["inverter_id"]: r for r in df.collect()}


def test_capacity_is_the_interpolated_p90(fleet):
    assert fleet.capacity.collect()[0]["capacity_kw"] == pytest.approx(1000.0)


def test_dc_unit_error_is_found_and_repaired(fleet):
    report = fleet.dc_scale_report.collect()[0]
    assert report["rescaled"] is True
    assert report["median_ratio"] == pytest.approx(1 / 10.25)
    ratio = quality.ac_dc_ratio(fleet.generation, fleet.inverters).collect()[0]["avg_ac_dc_ratio"]
    assert ratio == pytest.approx(0.976)


def test_inverter_summary(fleet):
    rows = by_inverter(fleet.summary)
    expected = {
        "A": (1050, 1050, 1.0, 0, 0, 100.0),
        "B": (225, 1050, 0.214, 825, 800, 20.0),
        "C": (250, 625, 0.4, 375, 0, 100.0),
    }
    for inverter, (actual, exp, ratio, lost, down, availability) in expected.items():
        row = rows[inverter]
        assert (row["actual_kwh"], row["expected_kwh"], row["performance_ratio"]) == (actual, exp, ratio)
        assert (row["lost_kwh"], row["lost_to_downtime_kwh"], row["availability_pct"]) == (lost, down, availability)


def test_flags_and_reasons(fleet):
    flagged = by_inverter(fleet.flagged)
    assert set(flagged) == {"B", "C"}
    assert flagged["B"]["reason"] == "downtime" and flagged["B"]["lost_kwh"] == 825
    assert flagged["C"]["reason"] == "underperforming" and flagged["C"]["lost_kwh"] == 375
    assert flagged["B"]["plant_avg_ratio"] == 0.538


def test_plant_ratio_and_peer_average_differ(fleet):
    plant = metrics.plant_performance(fleet.modeled).collect()[0]
    assert (plant["actual_kwh"], plant["expected_kwh"], plant["performance_ratio"]) == (1525, 2725, 0.56)
    average = metrics.plant_day_average(fleet.modeled).collect()[0]
    assert (average["plant_avg_ratio"], average["n_inverters"]) == (0.538, 3)


def test_quality_checks(fleet):
    status = {r["status"]: r["readings"] for r in quality.status_counts(fleet.readings).collect()}
    assert status == {"ok": 13, "down": 4, "suspect": 1}
    complete = by_inverter(quality.completeness(fleet.generation, fleet.inverters))
    assert (complete["A"]["actual"], complete["A"]["expected"], complete["A"]["pct_complete"]) == (8, 69, 11.6)
    outages = by_inverter(quality.daytime_outages(fleet.readings))
    assert (outages["B"]["zero_readings"], outages["B"]["hours_down"]) == (4, 1.0)
    assert quality.night_power(fleet.readings).collect()[0]["night_power_readings"] == 1
    assert quality.missing_weather(fleet.generation_by_plant, fleet.weather).collect()[0]["readings_without_weather"] == 1


def test_loss_attribution_and_kpis(fleet):
    loss = metrics.loss_by_plant(fleet.summary).collect()[0]
    assert (loss["lost_kwh"], loss["lost_to_downtime_kwh"], loss["pct_from_downtime"]) == (1200, 800, 66.7)
    kpis = reports.plant_kpis(fleet.summary).collect()[0]
    assert kpis["avg_availability_pct"] == pytest.approx(220 / 3)
    assert kpis["downtime_share"] == pytest.approx(800 / 1200)


def test_threshold_of_sun_up_is_strict(fleet):
    b_evening = fleet.readings.where((F.col("inverter_id") == "B") & (F.hour("reading_time") == 17)).collect()[0]
    assert b_evening["status"] == "ok"


def test_outage_runs(fleet):
    runs = outages.outage_runs(fleet.modeled).collect()
    assert len(runs) == 1
    run = runs[0]
    assert run["inverter_id"] == "B" and run["down_readings"] == 4 and run["hours"] == 1.0
    assert (run["run_start"].hour, run["run_start"].minute, run["run_end"].minute) == (10, 0, 45)
    assert run["lost_kwh"] == 800
