"""Usage reports against figures worked out by hand from a few made-up jobs."""
import pytest

from fixtures import hand_records, job_record, requests_frame
from usagelens.operators import audits, breakdowns, report, usage
from usagelens.operators.jobs import enriched_job_rows
from usagelens.sources.tables import JOB_RECORDS_SCHEMA


@pytest.fixture(scope="module")
def jobs(spark):
    """The jobs of ``fixtures.HAND_JOBS``; their billed seconds stand in ``HAND_EXPECTED``."""
    return enriched_job_rows(hand_records(spark)).checkpoint()


@pytest.fixture(scope="module")
def task_records(spark):
    """Array tasks and single jobs of two users, one node each."""
    common = dict(cpus=48, nodes=1, partition="normal-arm", tres=None)
    return spark.createDataFrame([
        job_record("Jan", "7_1", 3600, "f1", state="COMPLETED", **common, JobIDRaw=71, User="ann", Reservation="r1",
                   ExitCode="0:0", CPUTimeRAW=7200, TotalCPU="01:00:00"),
        job_record("Feb", "7_2", 1800, "f2", state="FAILED", **common, JobIDRaw=72, User="ann", Reservation="r1",
                   ExitCode="1:0", CPUTimeRAW=0, TotalCPU="30:00"),
        job_record("Feb", "7_2", 1800, "f1", state="COMPLETED", **common, JobIDRaw=72, User="bob", Reservation="r1",
                   ExitCode="0:0", CPUTimeRAW=3600, TotalCPU="1-00:00:10.5"),
        job_record("Feb", "8", None, "f1", state="FAILED", **common, User="bob", ExitCode="1:0"),
        job_record("Feb", "9", 3600, "f1", state="TIMEOUT", **common, User="bob", ExitCode="0:15",
                   CPUTimeRAW=10, TotalCPU="unreadable"),
    ], JOB_RECORDS_SCHEMA).checkpoint()


def rows(df, where="true"):
    return {tuple(r) for r in df.where(where).collect()}


def test_agencies_over_the_year(jobs):
    assert rows(usage.agency_job_counts(jobs, agency=None)) == {
        ("FCT", "ARM", 2), ("FCT", "GPU", 3), ("EHPC", "AMD", 2), ("EHPC", "GPU", 1), ("EHPC", "ARM", 2),
        ("LOCAL", "ARM", 1), ("LOCAL", "AMD", 2)}
    assert rows(usage.agency_hours(jobs, agency=None)) == {
        ("FCT", "ARM", 800002.0), ("FCT", "GPU", 12.75), ("EHPC", "AMD", 2.5), ("EHPC", "GPU", 4.0),
        ("EHPC", "ARM", 1.5), ("LOCAL", "ARM", 1.0), ("LOCAL", "AMD", 2.0)}


def test_agency_usage_comes_in_order(jobs):
    found = [(r.period, r.agency, r.cluster) for r in usage.agency_usage(jobs.repartition(3)).collect()]
    assert found == [
        ("Ago", "EHPC", "AMD"), ("Apr", "EHPC", "ARM"), ("Apr", "FCT", "GPU"), ("Apr", "LOCAL", "AMD"),
        ("Apr", "LOCAL", "ARM"), ("Feb", "EHPC", "GPU"), ("Jan", "EHPC", "AMD"), ("Jan", "FCT", "ARM"),
        ("Jul", "FCT", "ARM"), ("Mar", "FCT", "GPU")]


def test_monthly_totals(jobs):
    assert rows(usage.monthly_summary(jobs), "period = 'Apr'") == {
        ("Apr", 4, "FCT", "GPU", "FAILED", 1, 2700), ("Apr", 4, "FCT", "GPU", "COMPLETED", 1, 14400),
        ("Apr", 4, "EHPC", "ARM", "FAILED", 1, None), ("Apr", 4, "EHPC", "ARM", "COMPLETED", 1, 5400),
        ("Apr", 4, "LOCAL", "AMD", "FAILED", 1, 3600), ("Apr", 4, "LOCAL", "AMD", "COMPLETED", 1, 3600),
        ("Apr", 4, "LOCAL", "ARM", "COMPLETED", 1, 3600)}
    assert rows(usage.resource_totals(jobs), "period = 'Apr' AND cluster = 'ARM'") == {
        ("Apr", "ARM", 5400, 112, None, 3, None, 3.5, 9000)}


def test_billing_rules_side_by_side(jobs):
    assert rows(breakdowns.gpu_billing_audit(jobs)) == {
        ("Feb", "normal-a100", "gres_gpu", 1, 2, 4.0), ("Mar", "normal-a100", "fallback", 1, 8, 8.0),
        ("Apr", "dev-a100", "no_tres", 1, 3, 0.75), ("Apr", "arm-a100", "gres_gpu", 1, 3, 1.5),
        ("Apr", "normal-a100", "fallback", 1, 4, 4.0)}
    assert rows(breakdowns.typed_gpu_billing(jobs)) == {("Apr", "normal-a100", 1, 1, 4, 4.0, 1.0, 3.0)}
    assert rows(breakdowns.legacy_billing_comparison(jobs), "period = 'Apr' AND cluster = 'GPU'") == {
        ("Apr", "GPU", 4.75, 1.25, 3.5)}


def test_shares_of_a_cluster(jobs):
    assert rows(breakdowns.job_size_distribution(jobs), "cluster = 'GPU'") == {
        ("GPU", "1", 2, 8.0, 28800 / 60300), ("GPU", "2-4", 2, 8.75, 31500 / 60300)}
    assert rows(breakdowns.partition_hours(jobs), "month_no = 4 AND cluster = 'ARM'") == {
        (4, "ARM", "normal-arm", 2, 1.0, 0.4), (4, "ARM", "arm-a100", 1, 1.5, 0.6)}
    assert rows(breakdowns.partition_outcomes(jobs), "Partition LIKE '%l-a100' OR Partition LIKE 'dev%'") == {
        ("normal-a100", "COMPLETED", 2, 2 / 3), ("normal-a100", "TIMEOUT", 1, 1 / 3), ("dev-a100", "CANCELLED", 1, 1.0)}


def test_series_through_the_year(jobs):
    series = report.monthly_usage_series(jobs)
    assert series.count() == 36
    assert rows(series, "month_no IN (4, 5) AND cluster = 'ARM'") == {
        (4, "ARM", 2, 1, 2, 1.5, 2, 1.5), (5, "ARM", 0, 0, 0, 0.0, 0, 0.0)}
    assert rows(report.monthly_hours_change(jobs), "month_no < 5 AND cluster = 'ARM'") == {
        (1, "ARM", 2.0, None, None, None), (2, "ARM", 0.0, 2.0, -2.0, -1.0),
        (3, "ARM", 0.0, 0.0, 0.0, None), (4, "ARM", 1.5, 0.0, 1.5, None)}
    assert rows(breakdowns.account_cumulative_hours(jobs), "Account = 'f100'") == {
        ("f100", 1, 2.0, 2.0), ("f100", 4, 0.75, 2.75), ("f100", 7, 800000.0, 800002.75)}


def test_requested_windows(spark, jobs):
    requests = requests_frame(spark, [(1, 2025, 4, None)])
    assert rows(report.account_usage_report(jobs, requests), "window = 'month' AND Account LIKE '%100'") == {
        (1, "month", "f100", "GPU", "FCT", 1, 0, 0.75), (1, "month", "ee100", "ARM", "EHPC", 1, 0, 0.0)}
    used = report.utilisation_report(report.usage_report(jobs, requests), report.report_calendar(requests))
    assert rows(used, "window = 'month' AND cluster = 'GPU'") == {
        (1, "month", "GPU", 132, 95040.0, 4.75, 4.75 / 95040, 0.0)}   # 132 nodes for 720 hours


def test_users_array_jobs_and_reservations(task_records):
    tasks = enriched_job_rows(task_records)
    assert rows(breakdowns.user_usage(tasks)) == {("ann", "ARM", 2, 1, 1.5, 2), ("bob", "ARM", 3, 1, 1.5, 1)}
    assert rows(breakdowns.array_job_usage(tasks)) == {("7", 3, 2, 1, 2.0, 2)}
    assert rows(breakdowns.reservation_usage(tasks)) == {("r1", "ARM", 3, 2.0, 2)}


def test_failures_and_cpu_time(task_records):
    tasks = enriched_job_rows(task_records)
    assert rows(breakdowns.exit_code_summary(tasks)) == {
        ("ARM", "FAILED", "1:0", 2, 2 / 3), ("ARM", "TIMEOUT", "0:15", 1, 1 / 3)}
    assert rows(breakdowns.cpu_efficiency(tasks)) == {
        ("f1", 4, 2, 90010.5, 10800, 90010.5 / 10800), ("f2", 1, 0, None, None, None)}


def test_delivered_files(task_records):
    assert rows(audits.export_file_audit(task_records)) == {
        ("2025/jobs_Jan.txt", "jobs_Jan.txt", True, "Jan", 1, 1, 1, 0),
        ("2025/jobs_Feb.txt", "jobs_Feb.txt", True, "Feb", 2, 4, 3, 1)}
