"""Report-macro jobs: building, writing and checking macro files."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.operators import macros, report
from usagelens.operators.jobs import enrich_jobs, enriched_job_rows, filter_periods
from usagelens.policy import DEFAULT_POLICY, SitePolicy
from usagelens.sources.jobs import read_jobs_dir
from usagelens.sources.macros import read_macro_files, write_macros
from usagelens.sources.tables import (
    read_job_records, read_published_macros, read_report_requests,
)
from usagelens.workspace import copy_file, publish, table_path, version_path, written_files


def build_report_files(jobs: DataFrame, requests: DataFrame, out_path: str,
                       policy: SitePolicy = DEFAULT_POLICY) -> None:
    """Compute the 70 macros of every request from one scan of ``jobs`` and
    write one macro file per request under ``out_path``."""
    write_macros(report.report_macros(jobs, requests, policy), out_path)


def usage_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report macros of every requested month, written as one macro file
    per request, and returned as read back.

    The files have fixed names, ``report_folder(...)/<request_id>.tex``, so a
    document can include them; a rerun, in this session or a later one, replaces
    them."""
    home = report_folder(spark, data_dir)
    out_path = version_path(home)
    build_report_files(enriched_job_rows(read_job_records(spark, data_dir)),
                       read_report_requests(spark, data_dir), out_path)
    for file in written_files(spark, out_path):
        request = file.rsplit("/", 2)[1].removeprefix("request_id=")
        copy_file(spark, file, f"{home}/{request}.tex")
    publish(spark, out_path)
    written = read_macro_files(spark, out_path)
    return written.select(F.col("request_id").cast("bigint").alias("request_id"),
                          "name", "value")


def report_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the report files of ``data_dir`` lie."""
    return table_path(spark, "report_macros", data_dir)


def default_report_job(spark: SparkSession, data_dir: str, today: datetime.date | None = None,
                       file_name: str = "params.tex") -> DataFrame:
    """The report of the calendar month before ``today`` (the current date if
    not given), written as one file with exactly the given name in
    ``report_folder`` and returned as (name, value)."""
    home = report_folder(spark, data_dir)
    out_path = version_path(home)
    last_month = (today or datetime.date.today()).replace(day=1) - datetime.timedelta(days=1)
    request = spark.range(1).select(
        F.lit(1).cast("bigint").alias("request_id"), F.lit(last_month.year).alias("year"),
        F.lit(last_month.month).alias("month"), F.lit(None).cast("date").alias("start"))
    build_report_files(enriched_job_rows(read_job_records(spark, data_dir)), request, out_path)
    for file in written_files(spark, out_path):
        copy_file(spark, file, f"{home}/{file_name}")
    return read_macro_files(spark, out_path).select("name", "value")


def usage_report_from_exports(spark: SparkSession, exports_root: str, requests: DataFrame,
                              out_path: str, policy: SitePolicy = DEFAULT_POLICY) -> DataFrame:
    """The report job over raw exports: every file below ``exports_root``
    whose name starts with ``jobs`` (any subfolder, any extension) and whose
    month some requested window covers is read in one scan by the fixed
    schema (other months' files are never opened), tagged with its period,
    and reduced once for all ``requests``; one macro file per request is written to ``out_path``
    and the macros are returned as read back from those files."""
    exports = read_jobs_dir(spark, exports_root, policy=policy, relative=True)
    # Only the requested months' files are listed for reading.
    jobs = enrich_jobs(filter_periods(exports, report.requested_months(requests)), policy)
    build_report_files(jobs, requests, out_path, policy)
    written = read_macro_files(spark, out_path)
    return written.select(F.col("request_id").cast("bigint").alias("request_id"),
                          "name", "value")


def parse_published_macros(spark: SparkSession, data_dir: str) -> DataFrame:
    return macros.parse_macro_lines(read_published_macros(spark, data_dir))


def compare_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return macros.compare_reports(parse_published_macros(spark, data_dir),
                                  read_published_macros(spark, data_dir))


def compare_with_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published macro files checked against the rebuilt report of every
    request for the same month."""
    requests = read_report_requests(spark, data_dir)
    computed = report.report_macros(enriched_job_rows(read_job_records(spark, data_dir)),
                                    requests)
    return macros.compare_with_published(parse_published_macros(spark, data_dir), computed,
                                         requests, read_published_macros(spark, data_dir))
