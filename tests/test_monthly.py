"""Monthly reports worked out by hand, and past months that stay as they were."""

from __future__ import annotations

import os
from datetime import date

import pytest

from builders import logs
from sunledger.plans.monthly import EXPECTED, monthly_plant_report, read_months
from sunledger.plans.store import TableStore


def write(spark, root, months):
    """Made-up readings of one plant at 25 degrees and full sun: A makes 400 kW times the month, B nothing in one of four."""
    power, weather = [], []
    for month in months:
        for i in range(4):
            time = f"2024-{month:02}-01 1{i}:00:00"
            power += [(f"g{month}", i, time, 1, "A", 1.0, 400.0 * month), (f"g{month}", 9 + i, time, 1, "B", 1.0, 400.0 * month if i else 0.0)]
            weather.append((f"w{month}", i, time, 1, "S", 20.0, 25.0, 1.0))
    for name, df in logs(spark, power, weather).tables().items():
        df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names if "by_month" in d}


def test_a_new_month_leaves_past_months_alone(spark, tmp_path):
    root, stored = str(tmp_path / "logs"), str(tmp_path / "store")
    # Seven of eight readings make full power: 7/8 of the expected energy, 100 kWh a reading in January.
    january = (date(2024, 1, 1), 1, 700.0, 800.0, 0.875, 100.0, 100.0, 87.5)
    write(spark, root, [1])
    assert list(map(tuple, monthly_plant_report(spark, root, stored).collect())) == [january]
    before = files(stored)
    write(spark, root, [1, 3])
    found = sorted(map(tuple, monthly_plant_report(spark, root, stored).collect()))
    assert found == [january, (date(2024, 3, 1), 1, 2100.0, 2400.0, 0.875, 300.0, 300.0, 87.5)]
    after = files(stored)
    assert before.items() < after.items()
    assert sorted(map(tuple, monthly_plant_report(spark, root, stored).collect())) == found and files(stored) == after
    store = TableStore(spark, stored)
    versions = {r["month"]: r["version"] for r in store.read("closed_months").collect()}
    power = read_months(store, EXPECTED, versions).groupBy("month").avg("expected_ac").collect()
    assert {r[0].month: r[1] for r in power} == pytest.approx({1: 400.0, 3: 1200.0})
