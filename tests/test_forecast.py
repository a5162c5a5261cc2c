"""Forecasts from made-up power, worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

from sunledger.operators.forecast import forecast_plant_power

POWER = "plant_id bigint, reading_time timestamp_ntz, inverter_id string, ac_power double"


def test_forecasts_use_earlier_days_only(spark):
    noon = datetime(2024, 3, 1, 12)
    rows = [(1, noon + timedelta(days=d), i, p) for d in range(10) for i, p in (("A", 10.0 * d), ("B", 10.0 * d + 2), ("C", None))]
    rows += [(1, noon + timedelta(days=9, hours=1), "A", 7.0), (2, noon + timedelta(days=9), "D", 5.0)]
    found = forecast_plant_power(spark.createDataFrame(rows, POWER)).collect()
    result = {(r["plant_id"], r["reading_time"]): (r["actual_kw"], r["day_before_kw"], r["forecast_kw"]) for r in found}
    assert len(found) == len(result) == 4 + 2 * 96
    assert result[1, noon + timedelta(days=8)] == (81.0, 71.0, 41.0)  # the mean of days 1 to 7
    assert result[1, noon + timedelta(days=9)] == (91.0, 81.0, 51.0)
    assert result[1, noon + timedelta(days=9, hours=1)] == (7.0, None, 41.0)  # no such time before: the mean so far
    assert result[2, noon + timedelta(days=9)] == (5.0, None, None)
    assert result[1, noon + timedelta(days=10)] == (None, 91.0, 61.0)
    assert result[2, datetime(2024, 3, 11, 23, 45)] == (None, None, 5.0)


def test_no_power(spark):
    assert forecast_plant_power(spark.createDataFrame([], POWER)).count() == 0
