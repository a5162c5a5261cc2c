"""Analysis runs: the six quality checks as one report, and the daily, flag
and summary views with the four loss reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.config import DEFAULT, FleetConfig
from sunledger.operators import metrics, reports
from sunledger.plans.fleet import Fleet


def run_quality_checks(spark: SparkSession, root: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Report the six data-quality checks over the logs under ``root``; changes nothing."""
    return Fleet.from_folder(spark, root, cfg).quality_report


def register_views(daily: DataFrame, flagged: DataFrame, summary: DataFrame) -> None:
    """Expose the daily, flag and summary views by name, replacing earlier ones."""
    daily.createOrReplaceTempView("daily_performance")
    flagged.createOrReplaceTempView("flagged_days")
    summary.createOrReplaceTempView("inverter_summary")


def loss_reports(flagged: DataFrame, summary: DataFrame) -> dict[str, DataFrame]:
    """The four loss reports, all from the same expected power."""
    return {
        "loss_by_plant": metrics.loss_by_plant(summary),
        "worst_inverters": reports.worst_inverters(summary),
        "flagged_by_reason": metrics.flagged_by_reason(flagged),
        "worst_days": reports.worst_days(flagged),
    }


def attribute_losses(daily: DataFrame, flagged: DataFrame, summary: DataFrame, *, show_reports: bool = True) -> DataFrame:
    """Register the views and, by its name, each loss report; print their first rows; returns the flagged days."""
    register_views(daily, flagged, summary)
    for title, report in loss_reports(flagged, summary).items():
        report.createOrReplaceTempView(title)
        if show_reports:
            print(f"== {title}")
            report.show(truncate=False)
    return flagged


def flag_and_attribute_losses(spark: SparkSession, root: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Register the views, show the loss reports and return the flagged days."""
    fleet = Fleet.from_folder(spark, root, cfg)
    return attribute_losses(fleet.daily, fleet.flagged, fleet.summary)
