"""Nameplates, gaps, clocks and messages against values worked out by hand. All readings and messages are made up."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from builders import alt_rows
from plans import broadcast_rows
from sunledger.operators import evidence

READING = "reading_time timestamp_ntz, plant_id bigint, inverter_id string, ac_power double, module_temp double, irradiation double, status string"
NINE = datetime(2024, 3, 31, 9)


def at(quarters):
    return NINE + timedelta(minutes=15 * quarters)


def test_nameplates_show_what_a_whole_plant_loses(spark):
    rows = [(at(i), 1, inverter, power, 25.0, 1.0, "ok" if power else "down") for i in range(4) for inverter, power in (("A", 80.0), ("B", 80.0 if i else 0.0), ("C", 80.0))]
    register = [("r", 2, "A", 50.0), ("r", 1, "A", 100.0), ("r", 1, "B", 160.0), ("r", 3, "C", None), ("s", 1, "C", 100.0), ("r", 4, "D", 1.0)]
    ratings = spark.createDataFrame(register, "source_file string, line_no bigint, SOURCE_KEY string, RATED_KW double")
    found = evidence.nameplate_performance(spark.createDataFrame(rows, READING), ratings, spark.createDataFrame([(1, 80.0)], "plant_id bigint, capacity_kw double"))
    assert sorted(map(tuple, found.collect())) == [
        (1, "A", 100.0, 80.0, 100.0, 0.8, 20.0, 0.0, 0.8), (1, "B", 160.0, 60.0, 160.0, 0.375, 100.0, 40.0, 0.5), (1, "C", None, 80.0, None, None, None, 0.0, None),
    ]


def test_gap_losses_complete_the_measured_ones(spark):
    summary = spark.createDataFrame([(1, 90.0, 100.0, 10.0), (1, 50.0, 100.0, None), (2, None, None, None)], "plant_id bigint, actual_kwh double, expected_kwh double, lost_kwh double")
    gaps = [(1, 0.0, 40.0, "down"), (1, 70.0, 60.0, "logger"), (1, 5.0, None, "logger"), (1, None, 30.0, "unknown"), (3, 0.0, 9.0, "down")]
    found = evidence.complete_loss_report(summary, spark.createDataFrame(gaps, "plant_id bigint, produced_kwh double, expected_kwh double, cause string"))
    assert sorted(map(tuple, found.collect())) == [(1, 210.0, 300.0, 0.7, 10.0, 40.0, -10.0, 40.0, 30.0), (2, 0.0, 0.0, None, 0.0, 0.0, 0.0, 0.0, 0.0)]


def test_a_shifted_clock_is_found(spark):
    sun = [0.0, 0.1, 0.5, 0.9, 0.7, 0.2, 0.0, 0.0]
    weather = [(p, at(i), s) for p in (1, 2, 3) for i, s in enumerate(sun)]
    power = [(1, at(i + 3), 100 * s) for i, s in enumerate(sun)] + [(1, at(i + 3), None) for i in range(3)] + [(2, at(i), 7 * s) for i, s in enumerate(sun)]
    power += [(3, at(i), 5.0) for i in range(8)]
    found = evidence.clock_offsets(
        spark.createDataFrame(power, "plant_id bigint, reading_time timestamp_ntz, ac_power double"),
        spark.createDataFrame(weather, "plant_id bigint, reading_time timestamp_ntz, irradiation double"),
    )
    one, two = found.orderBy("plant_id").collect()
    assert (one["offset_minutes"], two["offset_minutes"]) == (45, 0)
    assert one["correlation"] == pytest.approx(1) == two["unshifted_correlation"] and one["unshifted_correlation"] < 0.5


def test_clocks_are_compared_without_a_copy_of_the_weather_for_each_shift(spark):
    n = 3000
    weather = spark.createDataFrame([(1, at(i), i % 7 / 7) for i in range(n)], "plant_id bigint, reading_time timestamp_ntz, irradiation double")
    power = spark.createDataFrame([(1, at(i - 48), i % 7 * 3.0) for i in range(n)] + [(1, at(i) + timedelta(minutes=1), i % 5 * 1.0) for i in range(n)], "plant_id bigint, reading_time timestamp_ntz, ac_power double")
    found = evidence.clock_offsets(power, weather.hint("broadcast"))
    (row,) = found.collect()
    # Power repeats every 7 intervals, so the nearest equal shift to -48 wins; readings a minute off pair with nothing.
    assert row["offset_minutes"] == 15 and row["correlation"] == pytest.approx(1)
    assert broadcast_rows(found) <= 3 * 2 * n


def test_messages_before_outages_stand_out(spark):
    status = ["ok", "ok", "ok", "ok", "ok", "down", "ok", "ok"]
    rows = [(at(i), 1, "A", 1.0, 25.0, 0.5, s) for i, s in enumerate(status)] + [(at(9), 1, "A", 1.0, 25.0, 0.05, "ok"), (at(0), 1, "main", 0.0, 25.0, 0.5, "down")]
    said = [(0, "Fan 3"), (1, " Fan  7 rpm"), (1, "Fan 9"), (5, "42"), (9, "Night"), (7, "é Grid"), (2, None)]
    alt = alt_rows(spark, [("f", i, "A", at(q).strftime("%Y-%m-%d %H:%M:%S"), "1", "1", "1", "1", 1, None, text) for i, (q, text) in enumerate(said)])
    found = evidence.outage_messages(spark.createDataFrame(rows, READING), alt)
    # Readings 1 to 5 of 8 have the outage then or within an hour.
    assert sorted(map(tuple, found.collect())) == [("", 1, 1, 100.0, 62.5), ("Fan", 2, 1, 50.0, 62.5), ("é Grid", 1, 0, 0.0, 62.5)]
