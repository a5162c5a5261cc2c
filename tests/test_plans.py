"""Stored tables, incremental and streaming ingest, CSV sources and plan shape."""

from __future__ import annotations

import os
import re
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from builders import logs
from oracle import data_dir
from plans import fixed_exchanges
from sunledger.operators import cleaning, partitions
from sunledger.plans.fleet import Fleet
from sunledger.plans.incremental import incremental_ingest_upsert
from sunledger.plans.ingest import LoadRejected, constraint_report, ingest_telemetry, load_tables
from sunledger.plans.store import TableStore
from sunledger.sources.logs import RAW_TABLES, read_generation, read_log_csv
from sunledger.streaming.ingest import stream_ingest_generation


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def clean_generation(spark, folder):
    return rows(Fleet.from_folder(spark, folder).generation)


def test_ingest_stores_and_reruns_identically(spark):
    folder = data_dir("sf0.001")
    store_root = tempfile.mkdtemp(prefix="store-")
    first = rows(ingest_telemetry(spark, folder, store_root))
    generation = rows(TableStore(spark, store_root).read("generation"))
    second = rows(ingest_telemetry(spark, folder, store_root))
    assert first == second
    assert dict(first)["generation"] == len(generation)
    assert rows(TableStore(spark, store_root).read("generation")) == generation


def test_ingest_rejects_key_violations_and_stores_nothing(spark):
    # Made-up lines: one inverter id reported under two plants.
    power = [
        ("g.csv", 2, "2024-01-01 10:00:00", 1, "A", 10.0, 9.0),
        ("h.csv", 2, "2024-01-01 10:00:00", 2, "A", 10.0, 9.0),
    ]
    weather = [("w.csv", 2, "2024-01-01 10:00:00", 1, "S", 20.0, 25.0, 0.5)]
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    with pytest.raises(LoadRejected):
        load_tables(Fleet(logs(spark, power, weather)), store)
    assert not store.has("generation")
    assert os.listdir(store.root) == []  # rejected before anything was written


def test_rules_are_checked_with_few_keys_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1)
    power = [("g.csv", i, f"2024-01-01 10:{i % 5:02}:00", i % 2, "A", 10.0, 9.0) for i in range(20)]
    report = constraint_report(Fleet(logs(spark, power, [("w.csv", 2, "2024-01-01 10:00:00", 7, "S", 20.0, 25.0, 0.5)])))
    assert fixed_exchanges(report) == 2
    assert {(r["table_name"], r["rule"]): r["violations"] for r in report.where("violations > 0").collect()} == {("inverters", "pk"): 1, ("weather", "fk:plant_id"): 1}


def test_staged_tables_stay_hidden_until_committed(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.replace({"numbers": spark.range(3)})
    version = store.stage({"numbers": spark.range(5)})
    assert store.read("numbers").count() == 3
    assert store.read_staged("numbers", version).count() == 5
    store.commit(["numbers"], version)
    assert store.read("numbers").count() == 5


def test_incremental_file_by_file_equals_batch_clean(spark):
    folder = data_dir("sf0.001")
    store_root = tempfile.mkdtemp(prefix="deliveries-")
    applied = rows(incremental_ingest_upsert(spark, folder, store_root, files_per_batch=1))
    assert applied == clean_generation(spark, folder)
    # Applying the same files again changes nothing.
    assert rows(incremental_ingest_upsert(spark, folder, store_root, files_per_batch=1)) == applied


def _write(df, path):
    df.toPandas().to_parquet(path, index=False)


def test_stream_resumes_across_deliveries(spark):
    source = data_dir("sf0.001")
    incoming = tempfile.mkdtemp(prefix="incoming-")
    tables = {name: spark.read.parquet(f"{source}/{name}.parquet") for name in RAW_TABLES}
    first_file = tables["power_log"].agg(F.min("source_file")).first()[0]
    early = tables["power_log"].where(F.col("source_file") == first_file)
    late = tables["power_log"].where(F.col("source_file") != first_file)
    _write(early, f"{incoming}/power_log.parquet")
    _write(tables["power_log_alt"], f"{incoming}/power_log_alt.parquet")
    _write(tables["weather_log"], f"{incoming}/weather_log.parquet")
    work = tempfile.mkdtemp(prefix="stream-")
    stream_ingest_generation(spark, incoming, folder=work).count()
    _write(late, f"{incoming}/power_log.0002.parquet")
    resumed = rows(stream_ingest_generation(spark, incoming, folder=work))
    assert resumed == clean_generation(spark, source)
    # A restart with nothing new neither loses nor repeats lines.
    assert rows(stream_ingest_generation(spark, incoming, folder=work)) == resumed


def test_csv_exports_bind_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    main = pd.DataFrame(
        {
            "DATE_TIME": ["2024-01-01 10:00:00", "2024-01-01 10:15:00"],
            "PLANT_ID": [1, 1],
            "SOURCE_KEY": ["A", "A"],
            "DC_POWER": [100.0, None],
            "AC_POWER": [9.5, 9.0],
            "DAILY_YIELD": [1.0, 2.0],
            "TOTAL_YIELD": [10.0, 11.0],
        }
    )
    alt = main[["TOTAL_YIELD", "SOURCE_KEY", "AC_POWER", "DATE_TIME", "PLANT_ID", "DC_POWER", "DAILY_YIELD"]].copy()
    alt["PLANT_ID"] = 2
    alt["SOURCE_KEY"] = "B"
    alt["EXTRA"] = "x"
    main.to_csv(os.path.join(folder, "main.csv"), index=False)
    alt.to_csv(os.path.join(folder, "alt.csv"), index=False, na_rep="NA")
    gen = read_generation(
        read_log_csv(spark, [os.path.join(folder, "main.csv")]), read_log_csv(spark, [os.path.join(folder, "alt.csv")])
    )
    got = sorted((r["SOURCE_KEY"], r["line_no"], r["DC_POWER"], r["AC_POWER"], r["TOTAL_YIELD"]) for r in gen.collect())
    assert [(g[0], g[2], g[3], g[4]) for g in got] == [
        ("A", 100.0, 9.5, 10.0),
        ("A", None, 9.0, 11.0),
        ("B", 100.0, 9.5, 10.0),
        ("B", None, 9.0, 11.0),
    ]
    assert got[0][1] < got[1][1]
    # The CSV positions keep file order: each file's first line comes first.
    first = cleaning.first_in_file_order(cleaning.normalize_generation(gen), ["inverter_id"])
    assert sorted(r["total_yield"] for r in first.collect()) == [10.0, 10.0]


def test_plans_stay_in_the_jvm(spark):
    fleet = Fleet.from_folder(spark, data_dir("sf0.001"))
    for df in (fleet.summary, fleet.daily, fleet.capacity):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan
        assert "CartesianProduct" not in plan


def test_generation_is_shuffled_once_on_its_way_to_readings(spark):
    fleet = Fleet.from_folder(spark, data_dir("sf0.001"))
    plan = fleet.readings._jdf.queryExecution().executedPlan().toString()
    # One exchange by (plant_id, reading_time) for the generation lines and
    # one for weather; the dedupe and the join reuse that partitioning.
    assert len(re.findall(r"Exchange hashpartitioning\(plant_id#\d+L?, reading_time#\d+", plan)) == 2
    assert not re.search(r"Exchange hashpartitioning\(reading_time#\d+, inverter_id", plan)


def test_readings_are_never_shuffled_by_plant_alone(spark):
    # Per-plant tables are joined by broadcast; a shuffle by plant would put
    # the largest plant's readings in one task.
    fleet = Fleet.from_folder(spark, data_dir("sf0.01"))
    for df in (fleet.summary, fleet.daily, fleet.modeled):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"SortMergeJoin \[plant_id#\d+L?\], \[plant_id#\d+L?\]", plan)
        assert not re.search(r"SortMergeJoin \[inverter_id#\d+\], \[inverter_id#\d+\]", plan)
