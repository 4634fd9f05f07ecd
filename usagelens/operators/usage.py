"""Grouped totals of enriched job rows.

Every operator here is one grouped aggregate over the enriched rows. Spark
plans each as a partial aggregate in the scan's tasks, a shuffle of one row
per group and task, and a final aggregate, so a hot account or partition
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.operators.jobs import ENRICHED_JOBS_SQL, filter_periods, funded, hours_of
from usagelens.policy import DEFAULT_POLICY, SitePolicy


def _in_months(jobs: DataFrame, months) -> DataFrame:
    return jobs if months is None else filter_periods(jobs, months)


def monthly_summary(jobs: DataFrame) -> DataFrame:
    """Job count and billed seconds by period, agency, cluster and outcome:
    the one aggregate a usage report needs. ``sum_seconds`` skips NULLs and
    is NULL when every value is NULL."""
    # month_no follows from period, so grouping by it too adds no groups.
    return (jobs.groupBy("period", "month_no", "agency", "cluster", "outcome")
            .agg(F.count(F.lit(1)).alias("job_count"),
                 F.sum("billed_seconds").alias("sum_seconds")))


def outcome_counts(jobs: DataFrame, months=None) -> DataFrame:
    """Completed and failed jobs per period and cluster, every agency
    (LOCAL and unknown accounts included)."""
    return (_in_months(jobs, months).groupBy("period", "cluster", "outcome")
            .agg(F.count(F.lit(1)).alias("job_count")))


def funded_usage(jobs: DataFrame, months=None, policy: SitePolicy = DEFAULT_POLICY) -> DataFrame:
    """Jobs and billed hours of externally funded work per period and
    cluster; failed jobs are billed too."""
    return (_in_months(jobs, months).filter(funded(policy))
            .groupBy("period", "cluster")
            .agg(F.count(F.lit(1)).alias("jobs"),
                 hours_of(F.sum("billed_seconds")).alias("used_hours")))


def funded_hours(jobs: DataFrame, months=None, policy: SitePolicy = DEFAULT_POLICY) -> DataFrame:
    """Billed hours per period and cluster without LOCAL jobs."""
    return funded_usage(jobs, months, policy).select("period", "cluster", "used_hours")


def funded_job_counts(jobs: DataFrame, months=None,
                      policy: SitePolicy = DEFAULT_POLICY) -> DataFrame:
    """Jobs per period and cluster without LOCAL jobs."""
    return funded_usage(jobs, months, policy).select("period", "cluster", "jobs")


def agency_usage(jobs: DataFrame, months=None) -> DataFrame:
    """Jobs and billed hours per period, agency and cluster, ordered by
    period, agency and cluster."""
    totals = (_in_months(jobs, months).groupBy("period", "agency", "cluster")
              .agg(F.count(F.lit(1)).alias("jobs"),
                   hours_of(F.sum("billed_seconds")).alias("hours")))
    return order_by_agency(totals)


def agency_job_counts(jobs: DataFrame, months=None, agency: str | None = "EHPC") -> DataFrame:
    """Jobs per agency and cluster; one agency only unless ``agency`` is None."""
    rows = _in_months(jobs, months)
    if agency is not None:
        rows = rows.filter(F.col("agency") == agency)
    return rows.groupBy("agency", "cluster").agg(F.count(F.lit(1)).alias("jobs"))


def agency_hours(jobs: DataFrame, months=None, agency: str | None = "EHPC") -> DataFrame:
    """Billed hours per agency and cluster; one agency only unless None."""
    rows = _in_months(jobs, months)
    if agency is not None:
        rows = rows.filter(F.col("agency") == agency)
    return (rows.groupBy("agency", "cluster")
            .agg(hours_of(F.sum("billed_seconds")).alias("hours")))


def order_by_agency(counts: DataFrame) -> DataFrame:
    """Sort grouped rows by period (when present), agency and cluster."""
    keys = [k for k in ("period", "agency", "cluster") if k in counts.columns]
    return counts.orderBy(*keys)


# Numeric job measures summed by resource_totals.
TOTALLED_COLUMNS = ("ElapsedRaw", "AllocCPUS", "CPUTimeRAW", "NNodes", "NCPUS",
                    "old_units", "billed_seconds")


def resource_totals(jobs: DataFrame, by=("period", "cluster"),
                    columns=TOTALLED_COLUMNS) -> DataFrame:
    """Sum of every numeric job measure per group, one aliased sum each;
    NULLs are skipped and an all-NULL group sums to NULL."""
    return (jobs.groupBy(*by)
            .agg(*[F.sum(c).alias(f"sum_{c}") for c in columns]))


# --- reference SQL -----------------------------------------------------------

MONTHLY_SUMMARY_SQL = ENRICHED_JOBS_SQL + """
SELECT period, any_value(month_no) AS month_no, agency, cluster, outcome,
       count(*) AS job_count, CAST(sum(billed_seconds) AS BIGINT) AS sum_seconds
FROM jobs GROUP BY period, agency, cluster, outcome
"""

OUTCOME_COUNTS_SQL = ENRICHED_JOBS_SQL + """
SELECT period, cluster, outcome, count(*) AS job_count
FROM jobs GROUP BY period, cluster, outcome
"""

FUNDED_USAGE_SQL = ENRICHED_JOBS_SQL + """
SELECT period, cluster, count(*) AS jobs,
       coalesce(sum(billed_seconds), 0) / 3600.0 AS used_hours
FROM jobs WHERE agency IN ('FCT', 'EHPC') GROUP BY period, cluster
"""

AGENCY_USAGE_SQL = ENRICHED_JOBS_SQL + """
SELECT period, agency, cluster, count(*) AS jobs,
       coalesce(sum(billed_seconds), 0) / 3600.0 AS hours
FROM jobs GROUP BY period, agency, cluster
ORDER BY period, agency, cluster
"""

RESOURCE_TOTALS_SQL = ENRICHED_JOBS_SQL + """
SELECT period, cluster,
       CAST(sum(ElapsedRaw) AS BIGINT) AS sum_ElapsedRaw,
       CAST(sum(AllocCPUS) AS BIGINT) AS sum_AllocCPUS,
       CAST(sum(CPUTimeRAW) AS BIGINT) AS sum_CPUTimeRAW,
       CAST(sum(NNodes) AS BIGINT) AS sum_NNodes,
       CAST(sum(NCPUS) AS BIGINT) AS sum_NCPUS,
       sum(old_units) AS sum_old_units,
       CAST(sum(billed_seconds) AS BIGINT) AS sum_billed_seconds
FROM jobs GROUP BY period, cluster
"""

FUNDED_HOURS_SQL = ENRICHED_JOBS_SQL + """
SELECT period, cluster, coalesce(sum(billed_seconds), 0) / 3600.0 AS used_hours
FROM jobs WHERE agency IN ('FCT', 'EHPC') GROUP BY period, cluster
"""

FUNDED_JOB_COUNTS_SQL = ENRICHED_JOBS_SQL + """
SELECT period, cluster, count(*) AS jobs
FROM jobs WHERE agency IN ('FCT', 'EHPC') GROUP BY period, cluster
"""

AGENCY_JOB_COUNTS_SQL = ENRICHED_JOBS_SQL + """
SELECT agency, cluster, count(*) AS jobs FROM jobs GROUP BY agency, cluster
"""

AGENCY_HOURS_SQL = ENRICHED_JOBS_SQL + """
SELECT agency, cluster, coalesce(sum(billed_seconds), 0) / 3600.0 AS hours
FROM jobs GROUP BY agency, cluster
"""
