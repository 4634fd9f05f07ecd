"""Job-accounting reports over a folder of stored tables.

Each function takes a session and the folder holding the site's Parquet
tables and returns the report as a lazy DataFrame. Reading, filtering to job
exports and enrichment are shared, so every report is one scan of
``job_records`` followed by its own aggregate.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions.jobs import month_number, period_of
from usagelens.operators import breakdowns, capacity, change_points, grants, report, run_times, usage, users
from usagelens.operators.jobs import enriched_job_rows, job_rows
from usagelens.sources.jobs import ACCOUNTING_COLUMNS
from usagelens.sources.tables import read_job_records, read_report_requests, read_table
from usagelens.workspace import publish, stage, table_path, version_path


def enriched_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched job rows of the stored accounting table."""
    return enriched_job_rows(read_job_records(spark, data_dir))


def read_jobs(spark: SparkSession, data_dir: str,
              source_file: str = "2025/jobs_Apr.txt") -> DataFrame:
    """The rows of one monthly export, with the 17 accounting columns as
    exported. A table whose stored columns are not in the export order is an
    error."""
    stored = spark.read.parquet(f"{data_dir.rstrip('/')}/job_records.parquet").columns
    if tuple(stored[:len(ACCOUNTING_COLUMNS)]) != ACCOUNTING_COLUMNS:
        raise ValueError(f"job table columns {stored} are not in export order")
    records = read_job_records(spark, data_dir)
    return (records.filter(F.col("source_file") == source_file)
            .select(*ACCOUNTING_COLUMNS))


def read_jobs_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every job export's rows with ``source_file``, ``period`` and ``month_no``."""
    return job_rows(read_job_records(spark, data_dir)).select(
        *ACCOUNTING_COLUMNS, "source_file", "period", "month_no")


def read_jobs_glob(spark: SparkSession, data_dir: str,
                   pattern: str = "2025/jobs_*.txt") -> DataFrame:
    """The rows of every export whose whole path matches ``pattern``, where ``*``
    stands for any characters but ``/``, tagged as in ``read_jobs_dir``."""
    parts = [re.escape(part) for part in pattern.split("*")]
    matching = read_job_records(spark, data_dir).where(
        F.col("source_file").rlike("^(?s:" + "[^/]*".join(parts) + r")\z"))
    period = period_of("source_file")
    return matching.select(*ACCOUNTING_COLUMNS, "source_file", period.alias("period"),
                           month_number(period).alias("month_no"))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.monthly_summary(enriched_jobs(spark, data_dir))


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.outcome_counts(enriched_jobs(spark, data_dir))


def funded_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.funded_usage(enriched_jobs(spark, data_dir))


def agency_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.agency_usage(enriched_jobs(spark, data_dir))


def resource_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.resource_totals(enriched_jobs(spark, data_dir))


def report_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.report_windows(read_report_requests(spark, data_dir))


def report_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.report_calendar(read_report_requests(spark, data_dir))


def usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the six measures per requested month, window and cluster."""
    return report.usage_report(enriched_jobs(spark, data_dir),
                               read_report_requests(spark, data_dir))


def utilisation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_report_requests(spark, data_dir)
    usage_rows = report.usage_report(enriched_jobs(spark, data_dir), requests)
    return report.utilisation_report(usage_rows, report.report_calendar(requests))


def monthly_usage_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.monthly_usage_series(enriched_jobs(spark, data_dir))


def monthly_hours_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.monthly_hours_change(enriched_jobs(spark, data_dir))


def account_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.account_usage_report(enriched_jobs(spark, data_dir),
                                       read_report_requests(spark, data_dir))


def top_accounts_by_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.top_accounts_by_hours(enriched_jobs(spark, data_dir))


def account_cumulative_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.account_cumulative_hours(enriched_jobs(spark, data_dir))


def user_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.user_usage(enriched_jobs(spark, data_dir))


def partition_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.partition_outcomes(enriched_jobs(spark, data_dir))


def gpu_billing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.gpu_billing_audit(enriched_jobs(spark, data_dir))


def legacy_billing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.legacy_billing_comparison(enriched_jobs(spark, data_dir))


def job_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.job_size_distribution(enriched_jobs(spark, data_dir))


def typed_gpu_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.typed_gpu_billing(enriched_jobs(spark, data_dir))


def partition_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.partition_hours(enriched_jobs(spark, data_dir))


def cpu_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.cpu_efficiency(enriched_jobs(spark, data_dir))


def array_job_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.array_job_usage(enriched_jobs(spark, data_dir))


def reservation_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.reservation_usage(enriched_jobs(spark, data_dir))


def exit_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.exit_code_summary(enriched_jobs(spark, data_dir))


def largest_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.largest_jobs(enriched_jobs(spark, data_dir))


def approx_elapsed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.approx_elapsed_quantiles(enriched_jobs(spark, data_dir))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.approx_distinct_users(enriched_jobs(spark, data_dir))


def funded_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed hours per period and cluster without LOCAL jobs."""
    return usage.funded_hours(enriched_jobs(spark, data_dir))


def funded_job_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs per period and cluster without LOCAL jobs."""
    return usage.funded_job_counts(enriched_jobs(spark, data_dir))


def agency_job_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs per agency and cluster over the whole year, every agency."""
    return usage.agency_job_counts(enriched_jobs(spark, data_dir), agency=None)


def agency_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed hours per agency and cluster over the whole year, every agency."""
    return usage.agency_hours(enriched_jobs(spark, data_dir), agency=None)


def report_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 70 report macros of every request, without writing files."""
    return report.report_macros(enriched_jobs(spark, data_dir),
                                read_report_requests(spark, data_dir)).select(
        "request_id", "name", "value")


def cluster_queue_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.cluster_queue_wait(enriched_jobs(spark, data_dir), read_table(spark, data_dir, "job_times"))


def daily_cluster_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.daily_cluster_load(enriched_jobs(spark, data_dir), read_table(spark, data_dir, "job_times"))


def allocation_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.allocation_burn(enriched_jobs(spark, data_dir), read_table(spark, data_dir, "account_grants"))


def load_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a cluster's daily load moved to a new level."""
    return change_points.load_change_points(daily_cluster_load(spark, data_dir))


def _job_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_rows(read_job_records(spark, data_dir))


def grant_at_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    return grants.grant_at_submission(_job_rows(spark, data_dir), read_table(spark, data_dir, "job_times"),
                                      read_table(spark, data_dir, "account_grants"))


def grant_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge every job row to the grants that cover it, write these charges as the ``grant_charges`` table, and
    return what each grant paid for."""
    granted = read_table(spark, data_dir, "account_grants")
    charges = grants.grant_charges(enriched_jobs(spark, data_dir), read_table(spark, data_dir, "job_times"), granted)
    path = version_path(table_path(spark, "grant_charges", data_dir))
    charges.write.parquet(path)
    publish(spark, path)
    return grants.grant_ledger(spark.read.schema(charges.schema).parquet(path), granted)


def user_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_bursts(_job_rows(spark, data_dir), read_table(spark, data_dir, "job_times"))


def user_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary of every month's users and compare the months by these summaries."""
    return users.user_turnover(stage(users.monthly_user_sketches(enriched_jobs(spark, data_dir)), "monthly_users"))


def project_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.project_groups(_job_rows(spark, data_dir))


def run_time_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every partition's distribution of run times and rank the jobs by it."""
    jobs = _job_rows(spark, data_dir)
    return run_times.run_time_rank(jobs, stage(run_times.run_time_distributions(jobs), "run_time_distributions"))


def unusual_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_times.unusual_run_times(_job_rows(spark, data_dir))
