"""Edge cases of the column functions, the quantile operator, cleaning and metrics."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from builders import alt_rows, logs, power_rows, weather_rows
from plans import fixed_exchanges
from sunledger.functions.columns import parse_reading_time, reading_status, round_half_up
from sunledger.operators import cleaning, metrics, partitions, quantiles, reports
from sunledger.plans.fleet import Fleet
from sunledger.sources.logs import read_generation


def one(df, column):
    return df.collect()[0][column]


# Column functions.
def test_parse_both_layouts(spark):
    df = spark.createDataFrame([("05-06-2020 06:15",), ("2020-06-05 06:15:00",), ("5-6-2020 6:15",)], "t string")
    values = {r[0] for r in df.select(parse_reading_time(F.col("t"))).collect()}
    assert values == {dt.datetime(2020, 6, 5, 6, 15)}


def test_parse_rejects_junk(spark):
    df = spark.createDataFrame([("junk",)], "t string")
    with pytest.raises(PySparkException):
        df.select(parse_reading_time(F.col("t"))).collect()


def test_parse_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("08-03-2020 02:15",)], "t string")
        parsed = df.select(parse_reading_time(F.col("t")).alias("r"))
        assert parsed.collect()[0]["r"] == dt.datetime(2020, 3, 8, 2, 15)
        assert parsed.select(F.col("r").cast("string")).collect()[0][0] == "2020-03-08 02:15:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.25,), (-0.25,), (2.5,)], "x double")
    assert [r[0] for r in df.select(round_half_up(F.col("x"), 1)).collect()] == [0.3, -0.3, 2.5]
    assert [r[0] for r in df.select(round_half_up(F.col("x"))).collect()] == [0.0, -0.0, 3.0]


def test_status_labels(spark):
    df = spark.createDataFrame(
        [(0.05, 0.0), (0.1, 0.0), (0.11, 0.0), (0.0, 5.0), (-0.001, 5.0), (None, 0.0), (0.5, None)], "irr double, ac double"
    )
    labels = [r[0] for r in df.select(reading_status(F.col("irr"), F.col("ac"))).collect()]
    assert labels == ["ok", "ok", "down", "suspect", "ok", "ok", "ok"]


# Quantiles.
def test_quantile_interpolates(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 10)], "g int, v double")
    assert one(quantiles.exact_quantile(df, ["g"], "v", 0.9), "quantile") == pytest.approx(7.9)
    assert one(quantiles.exact_quantile(df, ["g"], "v", 0.5), "quantile") == pytest.approx(2.5)


@pytest.mark.parametrize("accuracy", [100_000, 40])
def test_quantile_matches_brute_force(spark, accuracy):
    # Groups large and small, with heavy ties, against numpy; a low accuracy
    # sends the large groups through the sketch-bracket path.
    rng = random.Random(7)
    rows = []
    for g, n in enumerate([1, 2, 7, 500, 3000]):
        for _ in range(n):
            rows.append((g, float(rng.choice([0.5, 1.0, 1.0, rng.random()]))))
    rows.append((9, None))
    df = spark.createDataFrame(rows, "g int, v double").repartition(5)
    for q in (0.5, 0.9, 0.0, 1.0):
        got = {r["g"]: r["quantile"] for r in quantiles.exact_quantile(df, ["g"], "v", q, accuracy=accuracy).collect()}
        for g in {r[0] for r in rows if r[1] is not None}:
            values = np.array([v for k, v in rows if k == g and v is not None])
            assert got[g] == pytest.approx(float(np.quantile(values, q)), rel=1e-12), (g, q)
        assert 9 not in got


def test_approximate_quantile_rank_window(spark):
    values = [float(v) for v in range(1, 2001)]
    df = spark.createDataFrame([(1, v) for v in values], "g int, v double")
    got = one(quantiles.approx_quantile(df, ["g"], "v", 0.9), "quantile")
    rank = values.index(got) + 1
    assert abs(rank - 0.9 * len(values)) <= 0.01 * len(values) + 1


# Cleaning.
def _gen(spark, rows):
    return read_generation(power_rows(spark, rows))


def test_dc_median_edge_cases(spark):
    rows = [
        ("f", 1, "2024-01-01 10:00:00", 1, "A", 2.0, 1.0),  # plant 1: ratios 0.5 and 0.5 -> median 0.5, not rescaled
        ("f", 2, "2024-01-01 10:15:00", 1, "A", 4.0, 2.0),
        ("f", 3, "2024-01-01 10:00:00", 2, "B", 0.0, 0.0),  # plant 2: no positive DC
        ("f", 4, "2024-01-01 10:00:00", 3, "C", 100.0, 9.0),  # plant 3: 0.09 -> rescaled
    ]
    report = {r["plant_id"]: r for r in cleaning.dc_scale_report(_gen(spark, rows)).collect()}
    assert report[1]["median_ratio"] == pytest.approx(0.5) and report[1]["rescaled"] is False
    assert report[2]["median_ratio"] is None and report[2]["rescaled"] is False
    assert report[3]["rescaled"] is True


def test_dc_repair_divides_once(spark):
    rows = [("f", i, f"2024-01-01 10:{i:02d}:00", 3, "C", 100.0, 9.0) for i in range(3)] + [
        ("f", 9, "2024-01-01 11:00:00", 3, "C", None, 9.0)
    ]
    once = cleaning.fix_dc_scale(_gen(spark, rows))
    twice = cleaning.fix_dc_scale(once)
    assert sorted(r["DC_POWER"] or -1 for r in once.collect()) == [-1, 10.0, 10.0, 10.0]
    assert sorted(r["DC_POWER"] or -1 for r in twice.collect()) == [-1, 10.0, 10.0, 10.0]
    assert {r["AC_POWER"] for r in twice.collect()} == {9.0}


def test_first_line_in_file_order_wins(spark):
    rows = [
        ("b.csv", 2, "2024-01-01 10:00:00", 1, "A", 1.0, 1.0),
        ("a.csv", 9, "2024-01-01 10:00:00", 1, "A", 2.0, None),  # earliest file: wins with its NULL
        ("a.csv", 9, "2024-01-01 10:00:00", 1, "A", 2.0, None),  # exact copy
        ("a.csv", 10, "01-01-2024 10:00", 1, "A", 3.0, 3.0),  # same instant, day-first
        ("a.csv", 11, "2024-01-01 10:00:00", 1, "a", 4.0, 4.0),  # other inverter (case differs)
    ]
    fleet = Fleet(logs(spark, rows, []))
    clean = {r["inverter_id"]: r for r in fleet.generation.collect()}
    assert set(clean) == {"A", "a"}
    assert clean["A"]["dc_power"] == 2.0 and clean["A"]["ac_power"] is None
    again = Fleet(logs(spark, rows + rows, []))
    assert sorted(map(tuple, again.generation.collect())) == sorted(map(tuple, fleet.generation.collect()))
    summary = {r["log"]: r for r in cleaning.dedupe_summary(fleet.raw_generation, fleet.raw_weather).collect()}["generation"]
    assert (summary["lines_read"], summary["exact_repeats"], summary["conflicting_repeats"], summary["rows_kept"]) == (5, 1, 2, 2)


def test_dedupe_counts_keep_few_keys_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1)
    rows = [("a.csv", i // 2, f"2024-01-01 10:{i % 5:02}:00", i % 2, "A", 1.0, 1.0) for i in range(40)]
    fleet = Fleet(logs(spark, rows, [("w.csv", 1, "2024-01-01 10:00:00", 1, "S", 1.0, 1.0, 1.0)] * 2))
    summary = cleaning.dedupe_summary(fleet.raw_generation, fleet.raw_weather)
    assert fixed_exchanges(summary) == 2
    assert sorted(map(tuple, summary.collect())) == [("generation", 0, 20, 0, 15, 5), ("generation", 1, 20, 0, 15, 5), ("weather", 1, 2, 1, 0, 1)]


def test_lines_are_dealt_by_key_before_they_are_compared(spark):
    made = Fleet(logs(spark, [("a.csv", 2, "2024-01-01 10:00:00", 1, "A", 2.0, 2.0), ("a.csv", 1, "2024-01-01 10:00:00", 1, "A", 1.0, 1.0)], []))
    for table in (made.energy_generation, made.weather):
        assert fixed_exchanges(table) == 1
    assert [r["ac_power"] for r in made.energy_generation.collect()] == [1.0]


def test_alt_layout_binds_by_name(spark):
    alt = alt_rows(
        spark,
        [
            ("v.csv", 2, "K1", "2024-01-01 10:00:00", "5.5", "NA", "", "NaN", 7, "NA", None),
            ("v.csv", 3, "K1", "2024-01-01 10:15:00", "1e1", "100", "3", "2", 7, "40.1", "note ☃"),
        ],
    )
    got = sorted(read_generation(alt).collect(), key=lambda r: r["line_no"])
    assert (got[0]["AC_POWER"], got[0]["DC_POWER"], got[0]["TOTAL_YIELD"], got[0]["DAILY_YIELD"]) == (5.5, None, None, None)
    assert (got[1]["AC_POWER"], got[1]["DC_POWER"], got[1]["TOTAL_YIELD"], got[1]["DAILY_YIELD"]) == (10.0, 100.0, 3.0, 2.0)
    with pytest.raises(ValueError):
        read_generation(alt.drop("AC_POWER"))


# Metrics.
def _daily(spark, rows):
    return spark.createDataFrame(
        rows,
        "day date, plant_id bigint, inverter_id string, actual_kwh double, expected_kwh double, "
        "hours_down double, performance_ratio double, plant_avg_ratio double",
    )


def test_flag_threshold_uses_the_rounded_ratio(spark):
    day = dt.date(2024, 1, 1)
    daily = _daily(
        spark,
        [
            (day, 1, "A", 75.0, 100.0, 0.0, 0.750, 0.7),  # 0.7496 rounds to 0.750
            (day, 1, "B", 50.6, 100.4, 1.0, 0.749, 0.7),  # 0.7494 rounds to 0.749
            (day, 1, "C", 1.0, None, 0.0, None, None),
        ],
    )
    flagged = {r["inverter_id"]: r for r in metrics.flagged_days(daily).collect()}
    assert set(flagged) == {"B"} and flagged["B"]["reason"] == "downtime"
    assert flagged["B"]["lost_kwh"] == pytest.approx(49.8)


def _modeled(spark, rows):
    return spark.createDataFrame(
        rows,
        "reading_time timestamp_ntz, plant_id bigint, inverter_id string, ac_power double, "
        "module_temp double, irradiation double, status string, expected_ac double",
    )


def test_summary_loss_skips_missing_actuals(spark):
    t = dt.datetime(2024, 1, 1, 10)
    modeled = _modeled(
        spark,
        [
            (t, 1, "A", 202.4, 25.0, 0.8, "ok", 401.6),  # 100.4 - 50.6 kWh
            (t + dt.timedelta(minutes=15), 1, "A", None, 25.0, 0.8, "ok", 100.0),  # NULL actual: no loss term
            (t, 1, "N", 0.0, 25.0, 0.05, "ok", 40.0),  # weak sun, no availability base
        ],
    )
    summary = {r["inverter_id"]: r for r in metrics.inverter_summary(modeled).collect()}
    assert summary["A"]["lost_kwh"] == 50 and summary["A"]["expected_kwh"] == 125
    assert summary["N"]["availability_pct"] is None
    assert summary["N"]["lost_to_downtime_kwh"] == 0


def test_output_above_expected_is_not_clamped(spark):
    t = dt.datetime(2024, 1, 1, 10)
    modeled = _modeled(spark, [(t, 1, "A", 500.0, 25.0, 0.8, "ok", 400.0)])
    row = metrics.inverter_summary(modeled).collect()[0]
    assert row["performance_ratio"] == 1.25 and row["lost_kwh"] == -25


def test_plant_without_strong_sun_has_no_capacity(spark):
    power = [("g", i + 2, f"2024-01-01 1{i}:00:00", 5, "Z", 10.0, 9.0) for i in range(3)]
    power += [("g", i + 10, f"2024-01-01 1{i}:00:00", 6, "Y", 10.0, 9.0) for i in range(3)]
    weather = [("w", i + 2, f"2024-01-01 1{i}:00:00", 5, "S", 20.0, 25.0, 0.3) for i in range(3)]
    weather += [("w", i + 10, f"2024-01-01 1{i}:00:00", 6, "T", 20.0, 25.0, 0.9) for i in range(3)]
    fleet = Fleet(logs(spark, power, weather))
    assert {r["plant_id"] for r in fleet.capacity.collect()} == {6}
    z = {r["inverter_id"]: r for r in fleet.summary.collect()}["Z"]
    assert z["expected_kwh"] is None and z["performance_ratio"] is None and z["lost_kwh"] is None
    assert fleet.flagged.where(F.col("inverter_id") == "Z").count() == 0
    assert reports.worst_inverters(fleet.summary).first()["inverter_id"] == "Z"


def test_ties_in_rankings_keep_the_lower_id(spark):
    t = dt.datetime(2024, 1, 1, 10)
    modeled = _modeled(spark, [(t, 1, i, 10.0, 25.0, 0.8, "ok", 20.0) for i in ("C", "A", "B")])
    assert [r["inverter_id"] for r in reports.worst_inverters(metrics.inverter_summary(modeled), k=2).collect()] == ["A", "B"]


def test_results_survive_repartitioning(spark):
    rows = [("g.csv", i, f"2024-01-01 {10 + i // 4}:{15 * (i % 4):02d}:00", 1, "AB"[i % 2], 10.0, float(i % 3)) for i in range(40)]
    weather = [("w.csv", i, f"2024-01-01 {10 + i // 4}:{15 * (i % 4):02d}:00", 1, "S", 20.0, 30.0, 0.7) for i in range(40)]
    a = Fleet(logs(spark, rows, weather)).summary.collect()
    shuffled = logs(spark, list(reversed(rows)), weather)
    b = Fleet(type(shuffled)(shuffled.power_log.repartition(7), shuffled.power_log_alt, shuffled.weather_log.repartition(3))).summary.collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_weather_rows_keep_nulls_and_negatives(spark):
    weather = weather_rows(
        spark,
        [("w", 2, "2024-01-01 00:00:00", 1, "S", float("nan"), None, -0.001), ("w", 3, "2024-01-01 00:00:00", 1, "S", 1.0, 1.0, 1.0)],
    )
    fleet = Fleet(logs(spark, [], []))
    fleet = Fleet(type(fleet.logs)(fleet.logs.power_log, fleet.logs.power_log_alt, weather))
    row = fleet.weather.collect()[0]
    assert row["ambient_temp"] is None and row["module_temp"] is None and row["irradiation"] == -0.001


def test_degradation_trend(spark):
    # Made-up daily readings: inverter D loses 0.3 % of ratio a day, H holds steady;
    # D's outage day is left out of its trend.
    rows = []
    for d in range(10):
        t = dt.datetime(2024, 1, 1 + d, 12)
        rows.append((t, 1, "H", 90.0, 25.0, 0.8, "ok", 100.0))
        rows.append((t, 1, "D", 100.0 * (0.95 - 0.003 * d), 25.0, 0.8, "ok", 100.0))
    for q in range(4):
        rows.append((dt.datetime(2024, 1, 11, 10, 15 * q), 1, "D", 0.0, 25.0, 0.8, "down", 100.0))
    trend = {r["inverter_id"]: r for r in metrics.inverter_degradation(_modeled(spark, rows)).collect()}
    assert trend["D"]["n_days"] == 10 and trend["D"]["ratio_change_per_30_days"] == pytest.approx(-0.09)
    assert trend["H"]["ratio_change_per_30_days"] == 0.0 and trend["H"]["mean_ratio"] == 0.9


def test_large_tables_are_dealt_without_buffering_their_rows(spark):
    rows = spark.range(10)
    counts = {n: partitions.partition_by_rows(rows, n, "id").rdd.getNumPartitions() for n in (25_000_000, 60_000_000, 324_000_000, 1_000_000_000)}
    # Over 200 partitions, tasks would hold their whole part of the input in memory; in the last, a partition would hold too much.
    assert counts == {25_000_000: 100, 60_000_000: 200, 324_000_000: 200, 1_000_000_000: 500}
