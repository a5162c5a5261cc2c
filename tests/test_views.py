"""All relations answer SQL by name and show the newest input."""

from __future__ import annotations

from builders import logs
from sunledger.plans.views import register_views


def test_views_answer_sql_and_follow_the_input(spark, tmp_path):
    for hours in (1, 2):
        power = [("g.csv", h, f"2024-01-01 1{h}:00:00", 1, "A", 80.0, 80.0) for h in range(hours)]
        weather = [("w.csv", h, f"2024-01-01 1{h}:00:00", 1, "S", 20.0, 25.0, 0.8) for h in range(hours)]
        made, folder = logs(spark, power, weather), tmp_path / str(hours)
        for name in ("power_log", "power_log_alt", "weather_log"):
            getattr(made, name).write.parquet(f"{folder}/{name}.parquet")
        counts = {r["view_name"]: r["n_rows"] for r in register_views(spark, str(folder), str(tmp_path / "store")).collect()}
        assert counts == {
            "plants": 1, "inverters": 1, "generation": hours, "weather": hours, "readings": hours, "performance": hours,
            "daily_performance": 1, "flagged_days": 0, "inverter_summary": 1,
        }
        assert all(spark.table(name).count() == n for name, n in counts.items())
