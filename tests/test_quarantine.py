"""Lines set aside, with each reason. All lines are made up, many of them damaged on purpose."""

from __future__ import annotations

import pytest

from builders import logs
from oracle import data_dir
from sunledger import jobs
from sunledger.plans.quarantine import quarantine_lines
from sunledger.plans.store import TableStore
from sunledger.sources.logs import RAW_TABLES

NOON = "2024-01-01 12:00:00"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    power = [
        ("g.csv", 2, NOON, 1, "A", 10.0, 9.0), ("g.csv", 2, NOON, 1, "A", 10.0, 9.0),  # delivered twice
        ("g.csv", 3, "01-01-2024 12:00", 1, "A", 20.0, 9.0), ("g.csv", 3, "01-01-2024 12:00", 1, "A", 20.0, 9.0),
        ("g.csv", 4, "2024-02-30 12:00:00", 1, "A", 1.0, 1.0), ("g.csv", 4, "2024-02-30 12:00:00", 1, "A", 1.0, 1.0),
        ("g.csv", 5, "2024-01-01 12:00", 1, "A", 1.0, 1.0), ("g.csv", 6, "noon", 1, "A", 1.0, 1.0),
        ("g.csv", 7, "31-12-2023 24:00", 1, "A", 1.0, 1.0), ("g.csv", 8, NOON, 1, "a", 10.0, 9.0),
    ]
    texts = [("1e2", "NA"), ("1.5.", "1"), ("", "0x1F"), ("NaN", "-.5"), ("12 kW", "1"), (None, "+3."), ("1d", "1")]
    alt = [("f.csv", i, "A" if i == 0 else f"B{i}", NOON, ac, dc, "1", "1", 2, "NA", None) for i, (ac, dc) in enumerate(texts)]
    alt += [("g.csv", 2, "A", NOON, "x", "1", "1", "1", 1, "NA", None), ("z.csv", 1, "B1", "?", "x", "1", "1", "1", 2, "NA", None)]
    weather = [("w.csv", i, time, plant, "S", 20.0, 25.0, 0.5) for i, (time, plant) in enumerate([(NOON, 1), (NOON, 2), (NOON, 1), ("", 1)])]
    root = str(tmp_path_factory.mktemp("damaged"))
    for name, df in logs(spark, power, weather, alt).tables().items():
        df.repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_every_line_is_stored_or_set_aside(spark, folder, tmp_path):
    found = {tuple(r)[:3]: r["reason"] for r in quarantine_lines(spark, folder, str(tmp_path)).collect()}
    main, other, weather = RAW_TABLES
    assert found == {
        # An earlier line of the other log has the same time and inverter.
        (main, "g.csv", 2): "repeated_key", (main, "g.csv", 3): "repeated_key",
        **{(main, "g.csv", n): "bad_time" for n in (4, 5, 6, 7)},
        **{(other, "f.csv", n): "bad_number" for n in (1, 2, 4, 6)}, (other, "g.csv", 2): "bad_number", (other, "z.csv", 1): "bad_time",
        (weather, "w.csv", 2): "repeated_key", (weather, "w.csv", 3): "bad_time",
    }
    store = TableStore(spark, str(tmp_path))
    kept = {r["inverter_id"]: (r["ac_power"], r["dc_power"]) for r in store.read("generation").collect()}
    assert kept == {"A": (100.0, None), "a": (9.0, 10.0), "B3": (None, -0.5), "B5": (None, 3.0)}
    assert store.read("weather").count() == 2


def test_without_bad_lines_both_tables_are_those_of_a_strict_load(spark, tmp_path):
    source = data_dir("sf0.001")
    aside = quarantine_lines(spark, source, str(tmp_path))
    assert {r[0] for r in aside.select("reason").distinct().collect()} == {"repeated_key"}
    store = TableStore(spark, str(tmp_path))
    for name, strict in (("generation", jobs.clean_generation), ("weather", jobs.clean_weather)):
        expected = strict(spark, source)
        assert expected.exceptAll(store.read(name)).isEmpty() and store.read(name).count() == expected.count()
    lines = sum(spark.read.parquet(f"{source}/{t}.parquet").select("source_file", "line_no").distinct().count() for t in RAW_TABLES)
    assert aside.count() + store.read("generation").count() + store.read("weather").count() == lines
