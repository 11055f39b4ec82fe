"""The report job: every table and chart series of one run, written to one folder."""

from __future__ import annotations

from microtab.plans.area_stats import chart_series, scatter_points
from microtab.plans.profiles import summary_reports
from microtab.plans.survey import HousingSurvey


def write_reports(survey: HousingSurvey, target: str) -> None:
    """Write the reports of a survey below ``target``.

    ``reports`` holds the borough tables by report, ``charts`` one series for
    each dimension and metric, and ``scatter`` the points of the scatter plots.
    Earlier output there is replaced, so a rerun gives the same files.
    """
    target = target.rstrip("/")
    reports = summary_reports(survey).coalesce(1).sortWithinPartitions("report", "position", "column")
    reports.write.mode("overwrite").partitionBy("report").json(f"{target}/reports")
    series = chart_series(survey).coalesce(1).sortWithinPartitions("dimension", "metric", "level")
    series.write.mode("overwrite").partitionBy("dimension", "metric").json(f"{target}/charts")
    scatter_points(survey.clean).write.mode("overwrite").parquet(f"{target}/scatter")
