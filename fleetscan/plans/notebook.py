"""The whole fleet analytics report as one job.

Every chart and printed figure of the report is computed from the warehouse
and written as its own small table under the output folder, so a dashboard or
notebook can draw them without touching the big tables again. The job
returns one row per figure: its name, row count and location.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscan.operators.trends import vulnerability_trend
from fleetscan.plans import reports, statistics, trends
from fleetscan.session import new_run_dir
from fleetscan.sources.tables import write_table

# Figure name -> job producing its numbers, in report order.
FIGURES = {
    "severity_distribution": reports.severity_distribution,
    "severity_levels": reports.severity_levels,
    "top_vulnerabilities_by_occurrence": reports.top_vulnerabilities_by_occurrence,
    "top_vulnerabilities_by_prevalence": reports.top_vulnerabilities_by_prevalence,
    "top_vulnerabilities_by_images": reports.top_vulnerabilities_by_images,
    "publisher_exposure_fit": statistics.publisher_exposure_fit,
    "fleet_summary": reports.fleet_summary,
    "severity_totals": reports.severity_totals,
    "top_publishers": reports.top_publishers,
    "creation_histogram": statistics.creation_histogram,
    "creation_kde": statistics.creation_kde,
    "pull_count_stats": statistics.pull_count_stats,
    "pull_count_log_histogram": statistics.pull_count_log_histogram,
    "pull_count_log_kde": statistics.pull_count_log_kde,
}


def analytics_notebook(spark: SparkSession, warehouse_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Compute and write every figure of the fleet report; list what was written."""
    out = out_dir.rstrip("/") if out_dir else new_run_dir(spark, "analytics-report")
    done: dict[str, DataFrame] = {}

    def write(name: str, figure: DataFrame) -> None:
        done[name] = write_table(figure, f"{out}/{name}")

    for name, job in FIGURES.items():
        write(name, job(spark, warehouse_dir))
    # These start from figures written before, not from the big tables.
    top = done["top_vulnerabilities_by_images"]
    write("weekly_prevalence", trends.prevalence_of(spark, warehouse_dir, top))
    write("vulnerability_trend", vulnerability_trend(done["weekly_prevalence"], top))
    write("publisher_power_law", statistics.power_law(done["publisher_exposure_fit"]))
    return reduce(DataFrame.unionByName, [
        figure.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("figure"), "rows", F.lit(f"{out}/{name}").alias("path"))
        for name, figure in done.items()])
