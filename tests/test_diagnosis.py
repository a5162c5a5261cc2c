"""Gaps, peers and fitted constants, against values worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from sunledger.operators import diagnosis, model

READING = "reading_time timestamp_ntz, plant_id bigint, inverter_id string, ac_power double, module_temp double, irradiation double, status string"


def at(hour: int, minute: int = 0, month: int = 3) -> datetime:
    return datetime(2024, month, 31, hour, minute)


def test_gap_causes_follow_the_energy_counter(spark):
    power = [
        ("A", at(1, 30), 100.0, 1000.0), ("A", at(2, 30), 100.0, 1525.0),  # logger: 525 - 25 kWh made meanwhile
        ("B", at(1, 30), 100.0, 1000.0), ("B", at(2, 30), 100.0, 1025.0),  # down: only the last reading's energy
        ("C", at(1, 30), 100.0, 1000.0), ("C", at(2, 30), 100.0, None),
        ("D", at(1, 30), 100.0, 1000.0), ("D", at(1, 45), 100.0, 1025.0),  # no gap
        ("E", at(5), 100.0, 1000.0), ("E", at(5, 30), 100.0, 1500.0),  # no weather
    ]
    generation = spark.createDataFrame(power, "inverter_id string, reading_time timestamp_ntz, ac_power double, total_yield double")
    inverters = spark.createDataFrame([(i, 1) for i in "ABCDE"], "inverter_id string, plant_id bigint")
    weather = spark.createDataFrame(
        [(1, at(1, 45), 25.0, 1.0), (1, at(2), 25.0, 0.5), (1, at(2, 15), 25.0, 0.0), (1, at(2, 30), 25.0, 1.0)],
        "plant_id bigint, reading_time timestamp_ntz, module_temp double, irradiation double",
    )
    capacity = spark.createDataFrame([(1, 800.0)], "plant_id bigint, capacity_kw double")
    rows = {r["inverter_id"]: r for r in diagnosis.explain_data_gaps(generation, inverters, weather, capacity).collect()}
    assert {i: (r["produced_kwh"], r["expected_kwh"], r["cause"]) for i, r in rows.items()} == {
        "A": (500.0, 300.0, "logger"), "B": (0.0, 300.0, "down"), "C": (None, 300.0, "unknown"), "E": (475.0, None, "unknown"),
    }
    assert (rows["A"]["gap_start"], rows["A"]["gap_end"], rows["A"]["n_missing"]) == (at(1, 45), at(2, 15), 3)
    assert diagnosis.explain_data_gaps(generation.limit(0), inverters, weather, capacity).count() == 0


def test_peer_power_is_the_median_of_the_plant(spark):
    power = [(at(9), 1, i, p) for i, p in (("A", 100.0), ("B", 200.0), ("C", 260.0), ("D", 400.0), ("E", None))]
    power += [(at(10), 1, "A", 0.0), (at(10), 1, "B", 0.0), (at(9), 2, "F", 70.0)]
    found = diagnosis.peer_comparison(spark.createDataFrame(power, "reading_time timestamp_ntz, plant_id bigint, inverter_id string, ac_power double"))
    rows = {r["inverter_id"]: (r["actual_kwh"], r["peer_kwh"], r["peer_ratio"], r["below_peers"]) for r in found.collect()}
    assert rows == {
        "A": (25.0, 57.5, 0.435, True), "B": (50.0, 57.5, 0.87, False), "C": (65.0, 57.5, 1.13, False),
        "D": (100.0, 57.5, 1.739, False), "F": (17.5, 17.5, 1.0, False),
    }


def test_fit_finds_the_constants_that_made_the_readings(spark):
    rows = [(at(9, t), 1, "A", s * 900 * (1 - 0.003 * (t - 25)), float(t), s, "ok") for t in (20, 30, 45) for s in (0.7, 0.9)]
    rows += [(at(9, 1), 1, "A", 0.0, 30.0, 0.9, "down"), (at(9, 2), 1, "A", None, 30.0, 0.9, "ok"), (at(9), 2, "B", 500.0, 30.0, 0.9, "ok")]
    one, other = diagnosis.fit_temperature_response(spark.createDataFrame(rows, READING)).orderBy("plant_id").collect()
    assert one["capacity_kw"] == pytest.approx(900) and one["temp_coeff"] == pytest.approx(-0.003) and one["n_readings"] == 6
    assert (other["capacity_kw"], other["temp_coeff"], other["n_readings"]) == (None, None, 1)


def test_monthly_capacity_ignores_other_months(spark):
    rows = [(at(9, i, month), 1, "A", power * 0.8, 25.0, 0.8, "ok") for month in (3, 5) for i, power in enumerate((100.0 * month, 200.0 * month))]
    found = model.plant_capacity_by_month(spark.createDataFrame(rows, READING)).orderBy("month").collect()
    assert [(r["month"].month, r["month"].day, r["n_readings"]) for r in found] == [(3, 1, 2), (5, 1, 2)]
    assert [r["capacity_kw"] for r in found] == pytest.approx([570.0, 950.0])
