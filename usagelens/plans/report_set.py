"""The site's whole set of reports from one prepared table, with control totals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.operators import breakdowns, report, usage
from usagelens.plans.audits import enrich_jobs, shared_enriched_jobs
from usagelens.sources.tables import read_report_requests
from usagelens.workspace import current_version, publish, table_path, version_path

#: Every report from enriched job rows and report requests, and the columns that hold its jobs and hours.
REPORTS: dict[str, tuple[Callable[[DataFrame, DataFrame], DataFrame], str, str | None]] = {
    "monthly_summary": (lambda jobs, requests: usage.monthly_summary(jobs), "job_count", "sum_seconds / 3600"),
    "usage_report": (report.usage_report, "jobs", "used_hours"),
    "agency_usage": (lambda jobs, requests: usage.agency_usage(jobs), "jobs", "hours"),
    "account_usage_report": (report.account_usage_report, "jobs", "hours"),
    "user_usage": (lambda jobs, requests: breakdowns.user_usage(jobs), "jobs", "hours"),
    "partition_outcomes": (lambda jobs, requests: breakdowns.partition_outcomes(jobs), "job_count", None),
    "job_size_distribution": (lambda jobs, requests: breakdowns.job_size_distribution(jobs), "jobs", "hours"),
}


def report_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the year's job rows once, write every report from them as a table of its own, and return one row per
    report with its rows, jobs and hours.

    Reports that cover every job row once agree in their totals; those of overlapping windows count rows several
    times. ``read_report`` reads the tables of the last complete set.
    """
    enrich_jobs(spark, data_dir)
    jobs, requests = shared_enriched_jobs(spark, data_dir), read_report_requests(spark, data_dir)
    path = version_path(table_path(spark, "report_set", data_dir))
    totals = None
    for name, (build, job_column, hour_column) in REPORTS.items():
        build(jobs, requests).write.parquet(f"{path}/{name}")
        hours = F.coalesce(F.sum(F.expr(hour_column)), F.lit(0)) if hour_column else F.lit(None)
        total = spark.read.parquet(f"{path}/{name}").agg(
            F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(job_column), F.lit(0)).cast("long").alias("jobs"),
            hours.cast("double").alias("hours")).select(F.lit(name).alias("report"), "rows", "jobs", "hours")
        totals = total if totals is None else totals.unionByName(total)
    publish(spark, path)
    return totals


def read_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One report of the set last written for ``data_dir``."""
    path = current_version(spark, table_path(spark, "report_set", data_dir))
    if path is None:
        raise FileNotFoundError(f"report_set_job has not been run for {data_dir}")
    return spark.read.parquet(f"{path}/{name}")
