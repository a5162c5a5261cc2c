"""Streams give the batch results for any file order and batch size. All lines are made up for these tests."""

from __future__ import annotations

import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import logs, power_rows
from sunledger import jobs
from sunledger.operators import cleaning
from sunledger.plans.deliveries import DeliveryStore
from sunledger.plans.incremental import incremental_ingest_upsert
from sunledger.sources.logs import read_generation, read_weather
from sunledger.streaming import alerts, energy
from sunledger.streaming.ingest import stream_ingest_generation

TIMES = [f"2024-01-01 {10 + i // 4}:{i % 4 * 15:02}:00" for i in range(8)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """One file a delivery, the last in file order delivered first, with conflicting lines.

    Delivery by delivery, inverter A seems down for an hour, which its earlier
    lines deny, and B is down by its earlier lines only. DC is ten times too
    high, as most lines of the plant show, but not most of those delivered first.
    """
    root = str(tmp_path_factory.mktemp("deliveries"))
    power, weather = [], []
    for i, time in enumerate(TIMES):
        power += [("g1.csv", i, time, 1, "A", 500.0, 50.0), ("g1.csv", 50 + i, time, 1, "B", 0.0, 0.0)]
        power += [("g2.csv", i, time, 1, "A", 0.0, 0.0), ("g2.csv", 50 + i, time, 1, "B", 41.0 if i else 410.0, 40.0)]
        weather += [("w1.csv", i, time, 1, "S", 20.0, 25.0, 0.5 if i < 7 else 0.0), ("w2.csv", i, time, 1, "S", 20.0, 25.0, 0.9)]
    made = logs(spark, power, weather)
    for name, df in made.tables().items():
        df.write.parquet(f"{root}/whole/{name}.parquet")
    made.power_log_alt.write.parquet(f"{root}/power_log_alt.parquet")
    for df, name in ((made.power_log, "power_log"), (made.weather_log, "weather_log")):
        lines = df.toPandas()
        for number, file in enumerate(sorted(set(lines["source_file"]), reverse=True)):
            part = f"{root}/{name}.{number}.parquet" if number else f"{root}/{name}.parquet"
            lines[lines["source_file"] == file].to_parquet(part, index=False)
            os.utime(part, (1_700_000_000 + number * 100,) * 2)  # deliveries are taken by age
    return root


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_an_earlier_line_replaces_a_stored_one(spark, folder, tmp_path):
    expected = rows(jobs.clean_generation(spark, f"{folder}/whole"))
    assert {r[1]: (r[2], r[3]) for r in expected} == {"A": (50.0, 50.0), "B": (0.0, 0.0)}
    assert rows(stream_ingest_generation(spark, folder, str(tmp_path), files=1)) == expected


def test_energy_follows_replaced_lines(spark, folder, tmp_path):
    found = rows(energy.stream_daily_actual_energy(spark, folder, str(tmp_path), files=1))
    assert found == [(date(2024, 1, 1), 1, "A", 88.0, 7), (date(2024, 1, 1), 1, "B", 0.0, 7)]


def test_alerts_on_replaced_lines_are_withdrawn(spark, folder, tmp_path):
    found = alerts.stream_outage_alerts(spark, folder, str(tmp_path), files=1).collect()
    assert [(r["inverter_id"], r["down_readings"]) for r in found] == [("B", 7)]


def test_deliveries_file_by_file(spark, folder, tmp_path):
    expected = rows(jobs.clean_generation(spark, f"{folder}/whole"))
    for files in (1, None):
        assert rows(incremental_ingest_upsert(spark, f"{folder}/whole", str(tmp_path / str(files)), files)) == expected


def test_only_days_of_several_deliveries_are_searched_for_replaced_lines(spark, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    searched = lambda: "Window" in store.stored("generation")._jdf.queryExecution().optimizedPlan().toString()
    deliver = lambda batch, *lines: store.apply(batch, read_generation(power_rows(spark, list(lines))), None)
    deliver(0, ("g2.csv", 1, "2024-01-01 10:00:00", 1, "A", 1.0, 1.0), ("g2.csv", 2, "2024-01-01 10:00:00", 1, "A", 2.0, 2.0))
    deliver(1, ("g2.csv", 3, "2024-01-02 10:00:00", 1, "A", 3.0, 3.0))
    assert not searched()
    deliver(2, ("g1.csv", 1, "2024-01-01 10:00:00", 1, "A", 4.0, 4.0))
    assert searched()
    assert [(r["source_file"], r["line_no"]) for r in store.stored("generation").orderBy("reading_time").collect()] == [("g1.csv", 1), ("g2.csv", 3)]


def test_stored_lines_are_compared_without_their_measures(spark, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    for batch, file in enumerate(("g2.csv", "g1.csv", "g3.csv")):
        store.apply(batch, read_generation(power_rows(spark, [(file, 1, "2024-01-01 10:00:00", 1, "A", 2.0, float(batch))])), None)
    known = store.positions("generation", [date(2024, 1, 1)])
    assert "ac_power" not in known._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["source_file"] for r in known.collect()) == ["g1.csv", "g2.csv"]
    assert [(r["source_file"], r["ac_power"]) for r in store.stored("generation").collect()] == [("g1.csv", 1.0)]


def test_dc_tests_add_up_to_the_median(spark):
    plants = {1: [0.4, 0.5], 2: [0.4, 0.7], 3: [0.1, 0.2, 0.9], 4: [0.1, 0.6, 0.9], 5: [0.5, 0.5], 6: [None], 7: [0.49, 0.5, 0.1, 0.9], 8: [0.2]}
    lines = [(p, 1.0, r, i % 2) for p, ratios in plants.items() for i, r in enumerate(ratios)]
    raw = spark.createDataFrame(lines, "PLANT_ID bigint, DC_POWER double, AC_POWER double, part int")
    parts = [cleaning.dc_tests(raw.where(F.col("part") == part)) for part in (0, 1)]
    decided = dict(map(tuple, cleaning.dc_decision(parts[0].unionByName(parts[1])).collect()))
    assert decided == {r["plant_id"]: r["rescaled"] for r in cleaning.dc_scale_report(raw).collect()}
    assert {p for p, rescaled in decided.items() if rescaled} == {1, 3, 7, 8}


def test_power_rows_stay_in_place_to_find_touched_days(spark, tmp_path):
    plans, power = [], [("g.csv", 1, "2024-01-01 10:00:00", 1, "A", 2.0, 2.0)]
    made = logs(spark, power, [("w.csv", 1, "2024-01-01 10:00:00", 1, "S", 20.0, 25.0, 0.5)])

    def derive(view):
        plans.append(energy.touched_readings(view)._jdf.queryExecution().sparkPlan().toString())
        return {}

    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if the estimated sizes were too large
    try:
        DeliveryStore(spark, str(tmp_path)).apply(0, read_generation(made.power_log, made.power_log_alt), read_weather(made.weather_log), derive=derive)
    finally:
        spark.conf.set(limit, before)
    joins = [line for line in plans[0].splitlines() if "LeftSemi" in line and "day" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_stored_readings_of_an_inverter_lie_side_by_side(spark, tmp_path):
    made = logs(spark, [("g.csv", 2 * i + j, time, 1, name, 10.0, 1.0) for i, time in enumerate(TIMES) for j, name in enumerate("AB")], [])
    DeliveryStore(spark, str(tmp_path)).apply(0, read_generation(made.power_log, made.power_log_alt), None)
    files = [pq.read_table(path, partitioning=None).to_pylist() for path in (tmp_path / "generation").rglob("*.parquet")]
    assert sum(map(len, files)) == 2 * len(TIMES)
    for lines in files:
        assert lines == sorted(lines, key=lambda r: (r["inverter_id"], r["reading_time"]))
