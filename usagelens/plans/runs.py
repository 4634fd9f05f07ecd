"""Run statistics over a folder of stored tables: event-log lines, driver-log
lines and the run manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.operators import diagnosis, events, runs
from usagelens.sources.tables import (
    read_driver_log_lines, read_event_log_lines, read_run_manifest,
)
from usagelens.workspace import fresh_path


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.flatten_events(read_event_log_lines(spark, data_dir))


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.run_metrics(read_event_log_lines(spark, data_dir))


def event_log_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the figures a per-log parser prints (shuffle in KB)."""
    return events.event_log_metrics(read_event_log_lines(spark, data_dir))


def task_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.task_duration_quantiles(read_event_log_lines(spark, data_dir))


def stage_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and stage, task count, median and longest task: finds the
    stages a run spent waiting on stragglers."""
    return events.stage_skew_report(read_event_log_lines(spark, data_dir))


def event_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file, usable and broken lines. The broken lines themselves are
    written aside, with path and line number, as the ``bad_event_lines``
    table; the per-file figures are then counted from the lines and that
    table, so each line is parsed once."""
    lines = read_event_log_lines(spark, data_dir)
    bad_path = fresh_path(spark, "bad_event_lines")
    bad = events.bad_event_lines(lines)
    bad.write.mode("overwrite").parquet(bad_path)
    return events.quarantine_summary(lines, spark.read.schema(bad.schema).parquet(bad_path))


def read_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.read_run_times(read_driver_log_lines(spark, data_dir))


def driver_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.driver_time(read_run_manifest(spark, data_dir),
                            runs.read_run_times(read_driver_log_lines(spark, data_dir)),
                            events.run_metrics(read_event_log_lines(spark, data_dir)))


def measured_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.measured_runs(read_run_manifest(spark, data_dir),
                              read_event_log_lines(spark, data_dir),
                              read_driver_log_lines(spark, data_dir))


def run_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of the six run measures per configuration."""
    return runs.run_statistics(measured_runs(spark, data_dir))


def config_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.config_speedup(measured_runs(spark, data_dir))


def run_manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_manifest_audit(read_run_manifest(spark, data_dir),
                                   read_event_log_lines(spark, data_dir),
                                   read_driver_log_lines(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.stage_counts(read_event_log_lines(spark, data_dir))


def task_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.task_totals(read_event_log_lines(spark, data_dir))


def task_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.task_span(read_event_log_lines(spark, data_dir))


def shuffle_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle megabytes read per run (local + remote)."""
    return events.shuffle_read(read_event_log_lines(spark, data_dir))


def shuffle_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle megabytes written per run."""
    return events.shuffle_write(read_event_log_lines(spark, data_dir))


def attach_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed run with event-log lines: its metrics and wall clock."""
    return runs.attach_run_times(events.run_metrics(read_event_log_lines(spark, data_dir)),
                                 read_run_manifest(spark, data_dir),
                                 runs.read_run_times(read_driver_log_lines(spark, data_dir)))


def run_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_idle_time(events.flatten_events(read_event_log_lines(spark, data_dir)))


def call_site_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.call_site_times(read_run_manifest(spark, data_dir), read_driver_log_lines(spark, data_dir))


def driver_log_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnosis.driver_log_patterns(read_driver_log_lines(spark, data_dir))


def setting_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnosis.setting_differences(read_run_manifest(spark, data_dir), read_event_log_lines(spark, data_dir))
