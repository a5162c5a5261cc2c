"""Tables stored as folders of part files, whole reports by name, and violated keys."""

from __future__ import annotations

import tempfile

import pytest

from oracle import data_dir
from sunledger import jobs
from sunledger.operators.quality import check_constraints
from sunledger.plans.analysis import attribute_losses
from sunledger.streaming import alerts, energy
from sunledger.streaming.ingest import stream_ingest_generation


@pytest.fixture(scope="module")
def folder(spark):
    """The log tables, each as a folder of several part files."""
    root = tempfile.mkdtemp(prefix="folder-tables-")
    for name in ("power_log", "power_log_alt", "weather_log"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_streams_read_every_part_file(spark, folder):
    single = data_dir("sf0.001")
    found = stream_ingest_generation(spark, folder, folder=tempfile.mkdtemp(prefix="stream-"))
    assert found.count() == jobs.clean_generation(spark, single).count() > 0
    for stream in (energy.stream_daily_actual_energy, alerts.stream_outage_alerts):
        assert sorted(map(tuple, stream(spark, folder).collect())) == sorted(map(tuple, stream(spark, single).collect()))


def test_loss_reports_name_all_plants(spark):
    plants = list(range(30))
    summary = spark.createDataFrame(
        [(p, f"inv{p}", 90.0, 100.0, 0.9, 10.0, 5.0, 99.0) for p in plants],
        "plant_id bigint, inverter_id string, actual_kwh double, expected_kwh double, performance_ratio double, "
        "lost_kwh double, downtime_kwh double, availability_pct double",
    )
    flagged = jobs.flagged_days(spark, data_dir("sf0.001"))
    columns = jobs.inverter_summary(spark, data_dir("sf0.001")).columns
    renamed = summary.toDF(*columns) if len(columns) == len(summary.columns) else None
    if renamed is None:
        pytest.fail(f"the summary has other columns: {columns}")
    attribute_losses(flagged, flagged, renamed, show_reports=False)
    assert spark.table("loss_by_plant").count() == len(plants)


def test_primary_keys_count_values_not_rows(spark):
    plants = spark.createDataFrame([(1,), (2,), (3,)], "plant_id bigint")
    inverters = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("b", 2), ("b", 3), ("c", 1)], "inverter_id string, plant_id bigint")
    generation = spark.createDataFrame([], "reading_time timestamp_ntz, inverter_id string")
    weather = spark.createDataFrame([], "reading_time timestamp_ntz, plant_id bigint")
    report = {(r["table_name"], r["rule"]): r["violations"] for r in check_constraints(plants, inverters, generation, weather).collect()}
    assert report["inverters", "pk"] == 2
