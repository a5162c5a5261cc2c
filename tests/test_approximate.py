"""Approximate queries stay inside their promised bounds, and samples are real rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from sunledger import jobs
from sunledger.operators import model
from sunledger.plans.fleet import Fleet


@pytest.fixture(scope="module")
def fleet(spark):
    return Fleet.from_folder(spark, data_dir("sf0.01"))


def _rank_ok(values, chosen, q):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == chosen]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_approximate_dc_median_rank_window(spark, fleet):
    exact = {r["plant_id"]: r for r in fleet.dc_scale_report.collect()}
    approx = {r["plant_id"]: r for r in jobs.approx_dc_scale_report(spark, data_dir("sf0.01")).collect()}
    assert set(approx) == set(exact)
    ratios = (
        fleet.raw_generation.where((F.col("DC_POWER") > 0) & F.col("AC_POWER").isNotNull())
        .select("PLANT_ID", (F.col("AC_POWER") / F.col("DC_POWER")).alias("r"))
        .collect()
    )
    for plant, row in approx.items():
        values = [r["r"] for r in ratios if r["PLANT_ID"] == plant]
        if not values:
            assert row["median_ratio"] is None and row["rescaled"] is False
            continue
        assert _rank_ok(values, row["median_ratio"], 0.5)
        assert row["rescaled"] == (row["median_ratio"] < 0.5)


def test_approximate_capacity_rank_window(spark, fleet):
    implied = model.implied_capacity(fleet.readings).collect()
    approx = {r["plant_id"]: r["capacity_kw"] for r in jobs.approx_plant_capacity(spark, data_dir("sf0.01")).collect()}
    assert set(approx) == {r["plant_id"] for r in fleet.capacity.collect()}
    for plant, value in approx.items():
        assert _rank_ok([r["implied"] for r in implied if r["plant_id"] == plant], value, 0.9)


def test_approximate_distinct_inverters(spark):
    folder = data_dir("sf0.01")
    exact = jobs.distinct_inverters(spark, folder).first()["n_inverters"]
    approx = jobs.approx_distinct_inverters(spark, folder).first()["n_inverters"]
    assert abs(approx - exact) <= 0.05 * exact


def test_daylight_sample_rows_exist_in_readings(spark, fleet):
    sample = jobs.daylight_sample(spark, data_dir("sf0.01")).collect()
    assert len(sample) == 5
    readings = {
        (r["reading_time"], r["inverter_id"]): (r["ac_power"], r["irradiation"])
        for r in fleet.readings.where(F.col("irradiation") > 0).collect()
    }
    for row in sample:
        assert readings[(row["reading_time"], row["inverter_id"])] == (row["ac_power"], row["irradiation"])
