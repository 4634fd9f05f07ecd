"""Stored summary and run tables: re-delivery replaces, repeats change nothing."""
import os

import pytest
from pyspark.sql import functions as F

from fixtures import HAND_JOBS, job_record
from usagelens.operators.events import run_metrics
from usagelens.operators.jobs import enriched_job_rows
from usagelens.operators.usage import monthly_summary
from usagelens.plans import stores
from usagelens.plans.stores import (
    merge_monthly_summary, read_monthly_summary_store, read_run_metrics_store, upsert_run_metrics,
)
from usagelens.sources.tables import JOB_RECORDS_SCHEMA, SCHEMAS


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_replaces_a_files_contribution(spark, scratch):
    records = spark.createDataFrame([job_record(*j) for j in HAND_JOBS], JOB_RECORDS_SCHEMA)
    store = os.path.join(scratch, "store")
    expected = _rows(monthly_summary(enriched_job_rows(records)))
    april = records.filter(F.col("source_file").endswith("jobs_Apr.txt"))
    rest = records.filter(~F.col("source_file").endswith("jobs_Apr.txt"))

    merge_monthly_summary(rest, store)
    merge_monthly_summary(april, store)
    merge_monthly_summary(april, store)           # the same delivery twice
    assert _rows(read_monthly_summary_store(spark, store).select(*_cols())) == \
        [tuple(r) for r in expected]

    # A re-delivery of April with one job fewer replaces April's rows.
    smaller = april.filter(F.col("JobID") != "6")
    merge_monthly_summary(smaller, store)
    expected_smaller = _rows(monthly_summary(enriched_job_rows(rest.unionByName(smaller))))
    assert _rows(read_monthly_summary_store(spark, store).select(*_cols())) == expected_smaller

    # An emptied export has no rows, so it is named; its contribution goes.
    merge_monthly_summary(smaller.limit(0), store, ["2025/jobs_Apr.txt"])
    assert _rows(read_monthly_summary_store(spark, store).select(*_cols())) == \
        _rows(monthly_summary(enriched_job_rows(rest)))


def _cols():
    return ["period", "month_no", "agency", "cluster", "outcome", "job_count", "sum_seconds"]


def test_upsert_replaces_a_runs_row(spark, scratch):
    lines = spark.createDataFrame([
        ("spark-events/app-1", 1, '{"Event":"SparkListenerStageSubmitted","Stage Info":{"Number of Tasks":2}}'),
        ("spark-events/app-1", 2, '{"Event":"SparkListenerStageCompleted"}'),
        ("spark-events/app-2", 1, '{"Event":"SparkListenerStageSubmitted","Stage Info":{"Number of Tasks":7}}'),
    ], SCHEMAS["event_log_lines"])
    store = os.path.join(scratch, "runs")
    upsert_run_metrics(lines, store)
    upsert_run_metrics(lines, store)
    assert _rows(read_run_metrics_store(spark, store)) == _rows(run_metrics(lines))
    # app-1 delivered again with one more stage: only its row changes.
    more = lines.filter("log_path = 'spark-events/app-1'").unionByName(spark.createDataFrame(
        [("spark-events/app-1", 3, '{"Event":"SparkListenerStageSubmitted","Stage Info":{"Number of Tasks":1}}')],
        SCHEMAS["event_log_lines"]))
    upsert_run_metrics(more, store)
    got = {r.run_id: r for r in read_run_metrics_store(spark, store).collect()}
    assert (got["app-1"].stages_submitted, got["app-1"].total_tasks) == (2, 3)
    assert got["app-2"].total_tasks == 7 and len(got) == 2


def _metrics(spark, tasks):
    submitted = '{"Event":"SparkListenerStageSubmitted","Stage Info":{"Number of Tasks":%d}}'
    return run_metrics(spark.createDataFrame(
        [(f"spark-events/app-{i}", 1, submitted % n) for i, n in tasks.items()], SCHEMAS["event_log_lines"]))


def test_upserts_replace_exactly_the_delivered_runs(spark, scratch):
    store = os.path.join(scratch, "runs")
    stores.upsert_run_rows(_metrics(spark, {i: i for i in range(1, 21)}), store)
    before = read_run_metrics_store(spark, store)   # a reader of the earlier version
    stores.upsert_run_rows(_metrics(spark, {3: 103, 17: 117, 30: 30}), store)
    got = {r.run_id: r.total_tasks for r in read_run_metrics_store(spark, store).collect()}
    assert got == {f"app-{i}": {3: 103, 17: 117}.get(i, i) for i in [*range(1, 21), 30]}
    assert {r.run_id: r.total_tasks for r in before.collect()} == {f"app-{i}": i for i in range(1, 21)}


def test_an_upsert_that_stops_loses_no_run(spark, scratch, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt

    store = os.path.join(scratch, "runs")
    with pytest.raises(FileNotFoundError):
        read_run_metrics_store(spark, store)
    stores.upsert_run_rows(_metrics(spark, {i: i for i in range(1, 9)}), store)
    with monkeypatch.context() as patched:
        patched.setattr(stores, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            stores.upsert_run_rows(_metrics(spark, {3: 103}), store)
    assert {r.run_id: r.total_tasks for r in read_run_metrics_store(spark, store).collect()} == {f"app-{i}": i for i in range(1, 9)}
    stores.upsert_run_rows(_metrics(spark, {3: 103, 5: 105}), store)   # tried again, with another run
    got = {r.run_id: r.total_tasks for r in read_run_metrics_store(spark, store).collect()}
    assert got == {f"app-{i}": {3: 103, 5: 105}.get(i, i) for i in range(1, 9)}
