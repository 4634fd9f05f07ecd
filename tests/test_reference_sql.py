"""Each job with reference SQL gives the same rows as DuckDB on the stored tables."""
import pytest

from reference import differences, duck
from usagelens.operators import audits as audit_sql
from usagelens.operators import breakdowns as breakdown_sql
from usagelens.operators import events as event_sql
from usagelens.operators import jobs as job_sql
from usagelens.operators import macros as macro_sql
from usagelens.operators import report as report_sql
from usagelens.operators import runs as run_sql
from usagelens.operators import usage as usage_sql
from usagelens.plans import audits, stores
from usagelens.plans import jobs as job_reports
from usagelens.plans import reports as macro_reports
from usagelens.plans import runs as run_reports

CASES = [
    (job_reports.outcome_counts, usage_sql.OUTCOME_COUNTS_SQL),
    (job_reports.funded_usage, usage_sql.FUNDED_USAGE_SQL),
    (job_reports.agency_usage, usage_sql.AGENCY_USAGE_SQL),
    (job_reports.resource_totals, usage_sql.RESOURCE_TOTALS_SQL),
    (job_reports.monthly_summary, usage_sql.MONTHLY_SUMMARY_SQL),
    (job_reports.read_jobs, job_sql.READ_JOBS_SQL),
    (job_reports.read_jobs_dir, job_sql.READ_JOBS_DIR_SQL),
    (audits.enrich_jobs, job_sql.ENRICH_JOBS_SQL),
    (job_reports.usage_report, report_sql.USAGE_REPORT_SQL),
    (job_reports.report_calendar, report_sql.REPORT_CALENDAR_SQL),
    (job_reports.report_windows, report_sql.REPORT_WINDOWS_SQL),
    (job_reports.utilisation_report, report_sql.UTILISATION_REPORT_SQL),
    (job_reports.monthly_usage_series, report_sql.MONTHLY_USAGE_SERIES_SQL),
    (job_reports.monthly_hours_change, report_sql.MONTHLY_HOURS_CHANGE_SQL),
    (job_reports.account_usage_report, report_sql.ACCOUNT_USAGE_REPORT_SQL),
    (job_reports.top_accounts_by_hours, breakdown_sql.TOP_ACCOUNTS_BY_HOURS_SQL),
    (job_reports.account_cumulative_hours, breakdown_sql.ACCOUNT_CUMULATIVE_HOURS_SQL),
    (job_reports.user_usage, breakdown_sql.USER_USAGE_SQL),
    (job_reports.partition_outcomes, breakdown_sql.PARTITION_OUTCOMES_SQL),
    (job_reports.gpu_billing_audit, breakdown_sql.GPU_BILLING_AUDIT_SQL),
    (job_reports.legacy_billing_comparison, breakdown_sql.LEGACY_BILLING_COMPARISON_SQL),
    (job_reports.job_size_distribution, breakdown_sql.JOB_SIZE_DISTRIBUTION_SQL),
    (job_reports.cpu_efficiency, breakdown_sql.CPU_EFFICIENCY_SQL),
    (job_reports.array_job_usage, breakdown_sql.ARRAY_JOB_USAGE_SQL),
    (job_reports.reservation_usage, breakdown_sql.RESERVATION_USAGE_SQL),
    (job_reports.exit_code_summary, breakdown_sql.EXIT_CODE_SUMMARY_SQL),
    (job_reports.largest_jobs, breakdown_sql.LARGEST_JOBS_SQL),
    (job_reports.partition_hours, breakdown_sql.PARTITION_HOURS_SQL),
    (job_reports.typed_gpu_billing, breakdown_sql.TYPED_GPU_BILLING_SQL),
    (audits.duplicate_job_ids, audit_sql.DUPLICATE_JOB_IDS_SQL),
    (audits.quarantine_job_records, audit_sql.QUARANTINE_JOB_RECORDS_SQL),
    (audits.export_file_audit, audit_sql.EXPORT_FILE_AUDIT_SQL),
    (run_reports.flatten_events, event_sql.FLATTEN_EVENTS_SQL),
    (run_reports.run_metrics, event_sql.RUN_METRICS_SQL),
    (run_reports.event_log_metrics_job, event_sql.EVENT_LOG_METRICS_SQL),
    (run_reports.event_log_quarantine, event_sql.EVENT_LOG_QUARANTINE_SQL),
    (run_reports.read_run_times, run_sql.READ_RUN_TIMES_SQL),
    (run_reports.driver_time, run_sql.DRIVER_TIME_SQL),
    (run_reports.run_statistics_job, run_sql.RUN_STATISTICS_SQL),
    (run_reports.config_speedup, run_sql.CONFIG_SPEEDUP_SQL),
    (run_reports.run_manifest_audit, run_sql.RUN_MANIFEST_AUDIT_SQL),
    (run_reports.attach_run_times, run_sql.ATTACH_RUN_TIMES_SQL),
    (macro_reports.parse_published_macros, macro_sql.PARSE_PUBLISHED_MACROS_SQL),
    (macro_reports.compare_reports, macro_sql.COMPARE_REPORTS_SQL),
    (stores.merge_monthly_summary_job, usage_sql.MONTHLY_SUMMARY_SQL),
    (stores.upsert_run_metrics_job, event_sql.RUN_METRICS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    result = job(spark, data_dir)
    expected = duck(data_dir).execute(sql)
    assert result.columns == [d[0] for d in expected.description]
    problems = differences(result.collect(), expected.fetchall())
    assert not problems, problems
