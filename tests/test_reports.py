"""Macro reports, approximate reports and plan shape on the stored tables."""
import collections
import math

import pytest

from pyspark.sql import functions as F

from reference import duck
from usagelens.operators.report import usage_report
from usagelens.operators.jobs import enriched_job_rows
from usagelens.plans import jobs as job_reports
from usagelens.plans import reports as macro_reports
from usagelens.plans import runs as run_reports
from usagelens.sources.tables import read_job_records, read_report_requests


def test_report_files_hold_seventy_macros(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    macros = macro_reports.usage_report_job(spark, data_dir)
    per_request = {r.request_id: r[1] for r in
                   macros.groupBy("request_id").agg(F.countDistinct("name")).collect()}
    requests = read_report_requests(spark, data_dir).count()
    assert len(per_request) == requests and set(per_request.values()) == {70}
    values = {(r.request_id, r.name): r.value for r in macros.collect()}
    usage = usage_report(enriched_job_rows(read_job_records(spark, data_dir)),
                         read_report_requests(spark, data_dir))
    tags = {"month": "", "trimester": "Trimester", "year": "Year"}
    for r in usage.collect():
        prefix, tag = r.cluster.lower(), tags[r.window]
        assert values[(r.request_id, f"{prefix}CompletedJobs{tag}")] == str(r.completed_jobs)
        hours = values[(r.request_id, f"{prefix}usedhours{tag}")]
        assert "E" not in hours and abs(float(hours) - r.used_hours) <= 1e-6
    assert values[(1, "monthhours")] == r"{\inteval{\ndays * 24}}"
    assert values[(1, "reportMonth")] == "January"


def test_windows_nest(spark, data_root):
    usage = job_reports.usage_report(spark, f"{data_root}/sf0.01").collect()
    cells = {(r.request_id, r.window, r.cluster): r for r in usage}
    for (req, window, cluster), r in cells.items():
        if window != "month":
            continue
        tri, year = cells[(req, "trimester", cluster)], cells[(req, "year", cluster)]
        for field in ("completed_jobs", "failed_jobs", "jobs", "ehpc_jobs"):
            assert r[field] <= tri[field] <= year[field]
        assert r.ehpc_jobs <= r.jobs


def test_compare_with_published_finds_edits(spark, data_root):
    rows = macro_reports.compare_with_published(spark, f"{data_root}/sf0.01").collect()
    names = {r.name for r in rows}
    assert "reportPeriod" in names      # the published files end on the 28th
    assert all(r.published_value != r.computed_value for r in rows)


def test_approximate_quantiles_within_rank_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {(r.cluster, r.outcome): r for r in job_reports.approx_elapsed_quantiles(spark, data_dir).collect()}
    values = collections.defaultdict(list)
    for r in enriched_job_rows(read_job_records(spark, data_dir)).select(
            "cluster", "outcome", "ElapsedRaw").collect():
        if r.ElapsedRaw is not None:
            values[(r.cluster, r.outcome)].append(r.ElapsedRaw)
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[key]
        assert row.n == n and row.max_s == vals[-1]
        for q, v in ((0.5, row.p50_s), (0.9, row.p90_s), (0.99, row.p99_s)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_approximate_distinct_users_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = dict(((r[0], r[1]), r[2]) for r in duck(data_dir).execute(
        "SELECT month_no, cluster, count(DISTINCT \"User\") FROM ("
        + _jobs_sql() + ") GROUP BY ALL").fetchall())
    for r in job_reports.approx_distinct_users(spark, data_dir).collect():
        true = exact[(r.month_no, r.cluster)]
        assert abs(r.users - true) <= 0.05 * true


def test_task_duration_quantiles_exact_max(spark, data_root):
    rows = run_reports.task_duration_quantiles(spark, f"{data_root}/sf0.01").collect()
    assert rows and all(r.p50_ms <= r.p95_ms <= r.max_ms for r in rows)


def test_flagship_plan_scans_once_and_stays_in_the_jvm(spark, data_root):
    df = job_reports.usage_report(spark, f"{data_root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("job_records.parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastExchange" in plan


def _jobs_sql():
    from usagelens.operators.jobs import ENRICHED_JOBS_SQL
    return ENRICHED_JOBS_SQL + " SELECT * FROM jobs WHERE month_no IS NOT NULL"


def test_report_params_equal_the_written_macro_files(spark, data_root):
    """The macros computed in memory are exactly those written to one file
    per request and read back, on the smallest tables and the odd ones."""
    for scale in ("sf0.001", "odd"):
        data_dir = f"{data_root}/{scale}"
        in_memory = job_reports.report_params(spark, data_dir)
        written = macro_reports.usage_report_job(spark, data_dir)
        assert in_memory.columns == written.columns == ["request_id", "name", "value"]
        rows = sorted(tuple(r) for r in in_memory.collect())
        assert rows == sorted(tuple(r) for r in written.collect())
        assert len(rows) == 70 * read_report_requests(spark, data_dir).count()


def test_reports_share_the_written_enriched_table(spark, data_root):
    """Reports run from the written enriched table give the same rows as from
    the raw table, and a month filter opens only that month's folder."""
    from usagelens.plans.audits import enrich_jobs, shared_enriched_jobs
    data_dir = f"{data_root}/sf0.001"
    enrich_jobs(spark, data_dir)
    shared = shared_enriched_jobs(spark, data_dir)
    requests = read_report_requests(spark, data_dir)
    from_table = sorted(tuple(r) for r in usage_report(shared, requests).collect())
    assert from_table == sorted(tuple(r) for r in job_reports.usage_report(spark, data_dir).collect())
    april = shared.filter(F.col("month_no") == 4)
    plan = april._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_no" in plan and "= 4)" in plan
    assert april.count() == job_reports.read_jobs_dir(spark, data_dir).filter("month_no = 4").count()


def test_period_reports_agree_with_the_report(spark, data_root):
    """For every requested month, the per-period outcome counts, funded usage
    and EHPC usage (summed over the period tokens of that month) equal the
    report's month window; and funded jobs never exceed completed + failed."""
    from usagelens.policy import DEFAULT_POLICY
    months = DEFAULT_POLICY.month_map()
    for scale in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{scale}"
        per_month = collections.defaultdict(float)
        for r in job_reports.outcome_counts(spark, data_dir).collect():
            if r.period in months:
                per_month[(months[r.period], r.cluster, r.outcome)] += r.job_count
        for r in job_reports.funded_usage(spark, data_dir).collect():
            if r.period in months:
                per_month[(months[r.period], r.cluster, "jobs")] += r.jobs
                per_month[(months[r.period], r.cluster, "hours")] += r.used_hours
        for r in job_reports.agency_usage(spark, data_dir).collect():
            if r.period in months and r.agency == "EHPC":
                per_month[(months[r.period], r.cluster, "ehpc_jobs")] += r.jobs
                per_month[(months[r.period], r.cluster, "ehpc_hours")] += r.hours
        requested = {r.request_id: r.month for r in read_report_requests(spark, data_dir).collect()}
        for r in job_reports.usage_report(spark, data_dir).filter("window = 'month'").collect():
            m = requested[r.request_id]
            assert r.completed_jobs == per_month[(m, r.cluster, "COMPLETED")]
            assert r.failed_jobs == per_month[(m, r.cluster, "FAILED")]
            assert r.jobs == per_month[(m, r.cluster, "jobs")]
            assert r.ehpc_jobs == per_month[(m, r.cluster, "ehpc_jobs")]
            assert math.isclose(r.used_hours, per_month[(m, r.cluster, "hours")], abs_tol=1e-6)
            assert math.isclose(r.ehpc_hours, per_month[(m, r.cluster, "ehpc_hours")], abs_tol=1e-6)
            assert r.ehpc_jobs <= r.jobs <= r.completed_jobs + r.failed_jobs


# Reports whose shuffles must only ever carry reduced rows, never raw job rows
# or log lines: a hot account, user, run or month is then pre-reduced inside
# each task, whatever share of the data it holds.
REDUCING_REPORTS = [
    "outcome_counts", "funded_usage", "agency_usage", "resource_totals", "monthly_summary",
    "usage_report", "utilisation_report", "monthly_usage_series", "monthly_hours_change",
    "account_usage_report", "top_accounts_by_hours", "account_cumulative_hours", "user_usage",
    "partition_outcomes", "gpu_billing_audit", "legacy_billing_comparison",
    "job_size_distribution", "cpu_efficiency", "array_job_usage", "reservation_usage",
    "exit_code_summary", "approx_elapsed_quantiles", "approx_distinct_users", "partition_hours",
    "typed_gpu_billing",
]
REDUCING_RUN_REPORTS = ["run_metrics", "event_log_metrics_job", "task_duration_quantiles",
                        "stage_skew_report", "run_statistics_job", "config_speedup"]

_REDUCERS = {"HashAggregateExec", "ObjectHashAggregateExec", "SortAggregateExec",
             "WindowGroupLimitExec"}
_BIG_TABLES = ("job_records.parquet", "event_log_lines.parquet")


def _raw_rows_reach_a_shuffle(df) -> list[str]:
    """Shuffles (hash exchanges) under which a scan of a big table is reached
    without passing an aggregate or a group limit first."""
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()

    def children(node):
        seq = node.children()
        return [seq.apply(i) for i in range(seq.size())]

    def unreduced_scan(node) -> bool:
        kind = node.getClass().getSimpleName()
        if kind in _REDUCERS or kind.endswith("ExchangeExec"):
            return False
        if kind == "FileSourceScanExec":
            return any(t in node.toString() for t in _BIG_TABLES)
        return any(unreduced_scan(c) for c in children(node))

    found = []

    def visit(node):
        if node.getClass().getSimpleName() == "ShuffleExchangeExec" \
                and "hashpartitioning" in node.toString():
            if any(unreduced_scan(c) for c in children(node)):
                found.append(node.toString().splitlines()[0])
        for c in children(node):
            visit(c)

    visit(plan)
    return found


@pytest.mark.parametrize("name", REDUCING_REPORTS + REDUCING_RUN_REPORTS)
def test_reports_shuffle_only_reduced_rows(spark, data_root, name):
    module = job_reports if name in REDUCING_REPORTS else run_reports
    df = getattr(module, name)(spark, f"{data_root}/sf0.001")
    assert not _raw_rows_reach_a_shuffle(df)
