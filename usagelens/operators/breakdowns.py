"""Breakdowns of enriched job rows for billing, capacity planning and audits.

Each is one grouped aggregate (partial aggregation before the shuffle, so a
hot account or user is pre-reduced in every task). Shares and running totals
are windows over the *aggregated* rows, never over job rows. Top-k reports
rank with ``row_number() <= k``, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle so each task ships at most k rows per
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions.jobs import (
    GPU_COUNT_PATTERN, array_master, duration_seconds, gpu_billing_rule, is_gpu_partition,
    size_band, typed_gpu_count,
)
from usagelens.operators.jobs import ENRICHED_JOBS_SQL, hours_of
from usagelens.policy import DEFAULT_POLICY, SitePolicy
from usagelens.sources.jobs import ACCOUNTING_COLUMNS

ROW_COLUMNS = ACCOUNTING_COLUMNS + ("source_file",)


def _count():
    return F.count(F.lit(1))


def top_accounts_by_hours(jobs: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with most billed hours per month and cluster; ties go
    to the account name in byte order. Accounts are exact text."""
    per_account = (jobs.filter(F.col("month_no").isNotNull() & F.col("Account").isNotNull())
                   .groupBy("month_no", "cluster", "Account")
                   .agg(F.coalesce(F.sum("billed_seconds"), F.lit(0)).alias("seconds"),
                        _count().alias("jobs")))
    order = Window.partitionBy("month_no", "cluster").orderBy(F.desc("seconds"), "Account")
    return (per_account.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("month_no", "cluster", F.col("rank").cast("int").alias("rank"), "Account",
                    hours_of(F.col("seconds")).alias("hours"), "jobs"))


def account_cumulative_hours(jobs: DataFrame) -> DataFrame:
    """Billed hours per account and month, with the account's running total
    through the year (a window over at most 12 rows per account)."""
    monthly = (jobs.filter(F.col("month_no").isNotNull() & F.col("Account").isNotNull())
               .groupBy("Account", "month_no")
               .agg(F.coalesce(F.sum("billed_seconds"), F.lit(0)).alias("seconds")))
    running = (Window.partitionBy("Account").orderBy("month_no")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("Account", "month_no", hours_of(F.col("seconds")).alias("hours"),
                          hours_of(F.sum("seconds").over(running)).alias("cumulative_hours"))


def user_usage(jobs: DataFrame) -> DataFrame:
    """Per user and cluster: jobs, completed jobs, billed hours and the number
    of accounts used."""
    return (jobs.groupBy("User", "cluster")
            .agg(_count().alias("jobs"),
                 F.count(F.when(F.col("outcome") == "COMPLETED", 1)).alias("completed_jobs"),
                 hours_of(F.sum("billed_seconds")).alias("hours"),
                 F.countDistinct("Account").alias("accounts")))


def partition_outcomes(jobs: DataFrame) -> DataFrame:
    """How jobs end on each partition: count and share of each normalised state."""
    counts = jobs.groupBy("Partition", "estate").agg(_count().alias("job_count"))
    total = F.sum("job_count").over(Window.partitionBy("Partition"))
    return counts.withColumn("share", F.col("job_count") / total)


def gpu_billing_audit(jobs: DataFrame, policy: SitePolicy = DEFAULT_POLICY) -> DataFrame:
    """Per period and GPU partition, jobs billed from the GPU count, by node
    count (no AllocTRES) or by the four-GPU fallback."""
    return (jobs.filter(is_gpu_partition("Partition", policy))
            .groupBy("period", "Partition", gpu_billing_rule("AllocTRES").alias("rule"))
            .agg(_count().alias("jobs"), F.sum("units").alias("units"),
                 hours_of(F.sum("billed_seconds")).alias("hours")))


def typed_gpu_billing(jobs: DataFrame, policy: SitePolicy = DEFAULT_POLICY) -> DataFrame:
    """GPU jobs whose AllocTRES states the GPU count only with a type
    ('gres/gpu:a100=4', no plain 'gres/gpu=N'), which the billing rule bills
    by the four-GPU fallback: per period and partition, how many such jobs,
    the GPUs stated against the GPUs billed, and the hours billed against
    the hours their stated count would give."""
    tres = F.col("AllocTRES")
    typed = (jobs.filter(is_gpu_partition("Partition", policy) & tres.isNotNull()
                         & ~tres.rlike(GPU_COUNT_PATTERN))
             .select("period", "Partition", "ElapsedRaw", "units", "billed_seconds",
                     typed_gpu_count("AllocTRES").alias("stated"))
             .filter(F.col("stated").isNotNull()))
    stated_seconds = F.try_multiply(F.col("ElapsedRaw"), F.col("stated"))
    zero = F.lit(0).cast("bigint")
    totals = (typed.groupBy("period", "Partition")
              .agg(_count().alias("jobs"),
                   F.sum("stated").alias("gpus_stated"), F.sum("units").alias("gpus_billed"),
                   F.coalesce(F.sum("billed_seconds"), zero).alias("_billed"),
                   F.coalesce(F.sum(stated_seconds), zero).alias("_stated")))
    return totals.select(
        "period", "Partition", "jobs", "gpus_stated", "gpus_billed",
        (F.col("_billed") / 3600.0).alias("billed_hours"),
        (F.col("_stated") / 3600.0).alias("stated_hours"),
        ((F.col("_billed") - F.col("_stated")) / 3600.0).alias("difference_hours"))


def legacy_billing_comparison(jobs: DataFrame) -> DataFrame:
    """Billed hours under the current GPU rule against the older CPU-based
    rule, per period and cluster."""
    legacy = F.col("ElapsedRaw").cast("double") * F.col("old_units")
    return (jobs.groupBy("period", "cluster")
            .agg(hours_of(F.sum("billed_seconds")).alias("hours"),
                 (F.coalesce(F.sum(legacy), F.lit(0.0)) / 3600.0).alias("legacy_hours"))
            .withColumn("difference", F.col("hours") - F.col("legacy_hours")))


def job_size_distribution(jobs: DataFrame) -> DataFrame:
    """Jobs and billed hours per cluster by job size in nodes, with each
    size's share of the cluster's hours."""
    sized = (jobs.groupBy("cluster", size_band("NNodes").alias("size"))
             .agg(_count().alias("jobs"),
                  F.coalesce(F.sum("billed_seconds"), F.lit(0)).alias("seconds")))
    cluster_seconds = F.sum("seconds").over(Window.partitionBy("cluster"))
    return sized.select("cluster", "size", "jobs", hours_of(F.col("seconds")).alias("hours"),
                        F.when(cluster_seconds != 0, F.col("seconds") / cluster_seconds)
                        .alias("share_of_hours"))


def partition_hours(jobs: DataFrame) -> DataFrame:
    """Jobs and billed hours per month and partition, with the partition's
    share of its cluster's billed hours that month: which queues drive each
    cluster's usage. The share is a window over the aggregated rows."""
    per_partition = (jobs.filter(F.col("month_no").isNotNull())
                     .groupBy("month_no", "cluster", "Partition")
                     .agg(_count().alias("jobs"),
                          F.coalesce(F.sum("billed_seconds"), F.lit(0)).alias("seconds")))
    cluster_seconds = F.sum("seconds").over(Window.partitionBy("month_no", "cluster"))
    return per_partition.select(
        "month_no", "cluster", "Partition", "jobs", hours_of(F.col("seconds")).alias("hours"),
        F.when(cluster_seconds != 0, F.col("seconds") / cluster_seconds)
        .alias("share_of_cluster_hours"))


def cpu_efficiency(jobs: DataFrame) -> DataFrame:
    """Per account, CPU time used (TotalCPU) against CPU time allocated
    (CPUTimeRAW) over rows where both are usable."""
    # Parsed once per row in a projection, then read by three aggregates.
    parsed = jobs.select("Account", "CPUTimeRAW", duration_seconds("TotalCPU").alias("_used"))
    used = F.col("_used")
    counted = used.isNotNull() & (F.col("CPUTimeRAW") > 0)
    return (parsed.groupBy("Account")
            .agg(_count().alias("jobs"),
                 F.count(F.when(counted, 1)).alias("counted"),
                 F.sum(F.when(counted, used)).alias("used_s"),
                 F.sum(F.when(counted, F.col("CPUTimeRAW"))).alias("alloc_s"))
            .withColumn("efficiency",
                        F.when(F.col("counted") > 0, F.col("used_s") / F.col("alloc_s"))))


def array_job_usage(jobs: DataFrame) -> DataFrame:
    """Per array job (task ids 'master_index'): task rows, distinct tasks,
    failed rows, billed hours and periods it ran in."""
    return (jobs.withColumn("master", array_master("JobID"))
            .filter(F.col("master").isNotNull())
            .groupBy("master")
            .agg(_count().alias("task_rows"),
                 F.countDistinct("JobID").alias("distinct_tasks"),
                 F.count(F.when(F.col("outcome") == "FAILED", 1)).alias("failed"),
                 hours_of(F.sum("billed_seconds")).alias("hours"),
                 F.countDistinct("period").alias("periods")))


def reservation_usage(jobs: DataFrame) -> DataFrame:
    """Jobs, billed hours and distinct users inside each reservation, per cluster."""
    return (jobs.filter(F.col("Reservation").isNotNull())
            .groupBy("Reservation", "cluster")
            .agg(_count().alias("jobs"), hours_of(F.sum("billed_seconds")).alias("hours"),
                 F.countDistinct("User").alias("users")))


def exit_code_summary(jobs: DataFrame) -> DataFrame:
    """Failed jobs per cluster, normalised state and exit code, with each
    code's share of the cluster's failed jobs."""
    counts = (jobs.filter(F.col("outcome") == "FAILED")
              .groupBy("cluster", "estate", "ExitCode").agg(_count().alias("jobs")))
    total = F.sum("jobs").over(Window.partitionBy("cluster"))
    return counts.withColumn("share", F.col("jobs") / total)


def largest_jobs(jobs: DataFrame, k: int = 20) -> DataFrame:
    """The k jobs with most billed seconds; rows equal in all 18 columns
    count once.

    Plan: the k largest distinct ``billed_seconds`` values are found first
    (a shuffle of single longs, copies collapsed in each task), so only rows
    at or above the k-th value are de-duplicated and ranked. At least k
    distinct rows reach that value, so no candidate is lost."""
    candidates = jobs.filter(F.col("billed_seconds").isNotNull())
    top_values = (candidates.select("billed_seconds").distinct()
                  .orderBy(F.desc("billed_seconds")).limit(k))
    floor = top_values.agg(F.min("billed_seconds")).scalar()
    # cluster and billed_seconds follow from the 18 row columns, so a plain
    # distinct over all of them de-duplicates rows with a hash aggregate.
    survivors = (candidates.filter(F.col("billed_seconds") >= floor)
                 .select(*ROW_COLUMNS, "cluster", "billed_seconds").distinct())
    tie_breakers = [c for c in ROW_COLUMNS if c not in ("JobIDRaw", "source_file", "JobID")]
    order = Window.orderBy(F.desc("billed_seconds"), "JobIDRaw", "source_file", "JobID",
                           *tie_breakers)
    return (survivors.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select(F.col("rank").cast("int").alias("rank"), "JobIDRaw", "JobID", "source_file",
                    "Account", "Partition", "cluster", "billed_seconds",
                    (F.col("billed_seconds") / 3600.0).alias("billed_hours")))


def approx_elapsed_quantiles(jobs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile run time per cluster and
    outcome (rank error at most n / accuracy), with exact counts and maxima."""
    q = F.percentile_approx("ElapsedRaw", [0.5, 0.9, 0.99], accuracy)
    return (jobs.filter(F.col("ElapsedRaw").isNotNull())
            .groupBy("cluster", F.col("outcome"))
            .agg(_count().alias("n"), q.alias("q"), F.max("ElapsedRaw").alias("max_s"))
            .select("cluster", "outcome", "n",
                    F.col("q")[0].cast("bigint").alias("p50_s"),
                    F.col("q")[1].cast("bigint").alias("p90_s"),
                    F.col("q")[2].cast("bigint").alias("p99_s"), "max_s"))


def approx_distinct_users(jobs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per month and cluster (HyperLogLog++,
    relative standard deviation ``rsd``), with exact job counts."""
    return (jobs.filter(F.col("month_no").isNotNull())
            .groupBy("month_no", "cluster")
            .agg(_count().alias("jobs"),
                 F.approx_count_distinct("User", rsd).alias("users")))


# --- reference SQL -----------------------------------------------------------

TOP_ACCOUNTS_BY_HOURS_SQL = ENRICHED_JOBS_SQL + """,
per AS (
  SELECT month_no, cluster, Account, coalesce(sum(billed_seconds), 0) AS seconds,
         count(*) AS jobs
  FROM jobs WHERE month_no IS NOT NULL AND Account IS NOT NULL
  GROUP BY month_no, cluster, Account
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month_no, cluster
                               ORDER BY seconds DESC, Account) AS rank
  FROM per
)
SELECT month_no, cluster, CAST(rank AS INTEGER) AS rank, Account, seconds / 3600.0 AS hours, jobs
FROM ranked WHERE rank <= 10
"""

ACCOUNT_CUMULATIVE_HOURS_SQL = ENRICHED_JOBS_SQL + """,
monthly AS (
  SELECT Account, month_no, coalesce(sum(billed_seconds), 0) AS seconds
  FROM jobs WHERE month_no IS NOT NULL AND Account IS NOT NULL
  GROUP BY Account, month_no
)
SELECT Account, month_no, seconds / 3600.0 AS hours,
       sum(seconds) OVER (PARTITION BY Account ORDER BY month_no) / 3600.0 AS cumulative_hours
FROM monthly
"""

USER_USAGE_SQL = ENRICHED_JOBS_SQL + """
SELECT "User", cluster, count(*) AS jobs,
       count(CASE WHEN outcome = 'COMPLETED' THEN 1 END) AS completed_jobs,
       coalesce(sum(billed_seconds), 0) / 3600.0 AS hours,
       count(DISTINCT Account) AS accounts
FROM jobs GROUP BY "User", cluster
"""

PARTITION_OUTCOMES_SQL = ENRICHED_JOBS_SQL + """,
counts AS (SELECT Partition, estate, count(*) AS job_count FROM jobs GROUP BY Partition, estate)
SELECT Partition, estate, job_count,
       job_count / sum(job_count) OVER (PARTITION BY Partition) AS share
FROM counts
"""

GPU_BILLING_AUDIT_SQL = ENRICHED_JOBS_SQL + """
SELECT period, Partition,
       CASE WHEN AllocTRES IS NULL THEN 'no_tres'
            WHEN regexp_matches(AllocTRES, 'gres/gpu=\\d+') THEN 'gres_gpu'
            ELSE 'fallback' END AS rule,
       count(*) AS jobs, CAST(sum(units) AS BIGINT) AS units,
       coalesce(sum(billed_seconds), 0) / 3600.0 AS hours
FROM jobs WHERE contains(Partition, 'a100')
GROUP BY ALL
"""

LEGACY_BILLING_COMPARISON_SQL = ENRICHED_JOBS_SQL + """,
sums AS (
  SELECT period, cluster, coalesce(sum(billed_seconds), 0) / 3600.0 AS hours,
         coalesce(sum(ElapsedRaw * old_units), 0) / 3600.0 AS legacy_hours
  FROM jobs GROUP BY period, cluster
)
SELECT period, cluster, hours, legacy_hours, hours - legacy_hours AS difference FROM sums
"""

JOB_SIZE_DISTRIBUTION_SQL = ENRICHED_JOBS_SQL + """,
sized AS (
  SELECT cluster,
    CASE WHEN NNodes IS NULL OR NNodes < 1 THEN 'unknown' WHEN NNodes = 1 THEN '1'
         WHEN NNodes <= 4 THEN '2-4' WHEN NNodes <= 16 THEN '5-16'
         WHEN NNodes <= 64 THEN '17-64' WHEN NNodes <= 512 THEN '65-512' ELSE '513+' END
      AS size,
    count(*) AS jobs, coalesce(sum(billed_seconds), 0) AS seconds
  FROM jobs GROUP BY ALL
)
SELECT cluster, size, jobs, seconds / 3600.0 AS hours,
       CASE WHEN sum(seconds) OVER (PARTITION BY cluster) <> 0
            THEN seconds / sum(seconds) OVER (PARTITION BY cluster) END AS share_of_hours
FROM sized
"""

CPU_EFFICIENCY_SQL = ENRICHED_JOBS_SQL + r""",
parsed AS (
  SELECT Account, CPUTimeRAW,
    CASE WHEN regexp_matches(TotalCPU, '^(?:(\d+)-)?(\d+):(\d+):(\d+(?:\.\d+)?)$') THEN
           coalesce(TRY_CAST(NULLIF(regexp_extract(TotalCPU,
             '^(?:(\d+)-)?(\d+):(\d+):(\d+(?:\.\d+)?)$', 1), '') AS DOUBLE), 0) * 86400
           + CAST(regexp_extract(TotalCPU, '^(?:(\d+)-)?(\d+):(\d+):(\d+(?:\.\d+)?)$', 2) AS DOUBLE) * 3600
           + CAST(regexp_extract(TotalCPU, '^(?:(\d+)-)?(\d+):(\d+):(\d+(?:\.\d+)?)$', 3) AS DOUBLE) * 60
           + CAST(regexp_extract(TotalCPU, '^(?:(\d+)-)?(\d+):(\d+):(\d+(?:\.\d+)?)$', 4) AS DOUBLE)
         WHEN regexp_matches(TotalCPU, '^(\d+):(\d+(?:\.\d+)?)$') THEN
           CAST(regexp_extract(TotalCPU, '^(\d+):(\d+(?:\.\d+)?)$', 1) AS DOUBLE) * 60
           + CAST(regexp_extract(TotalCPU, '^(\d+):(\d+(?:\.\d+)?)$', 2) AS DOUBLE)
    END AS used
  FROM jobs
)
SELECT Account, count(*) AS jobs,
       count(CASE WHEN used IS NOT NULL AND CPUTimeRAW > 0 THEN 1 END) AS counted,
       sum(CASE WHEN used IS NOT NULL AND CPUTimeRAW > 0 THEN used END) AS used_s,
       CAST(sum(CASE WHEN used IS NOT NULL AND CPUTimeRAW > 0 THEN CPUTimeRAW END) AS BIGINT)
         AS alloc_s,
       sum(CASE WHEN used IS NOT NULL AND CPUTimeRAW > 0 THEN used END)
         / sum(CASE WHEN used IS NOT NULL AND CPUTimeRAW > 0 THEN CPUTimeRAW END) AS efficiency
FROM parsed GROUP BY Account
"""

ARRAY_JOB_USAGE_SQL = ENRICHED_JOBS_SQL + r"""
SELECT regexp_extract(JobID, '^(\d+)_', 1) AS master, count(*) AS task_rows,
       count(DISTINCT JobID) AS distinct_tasks,
       count(CASE WHEN outcome = 'FAILED' THEN 1 END) AS failed,
       coalesce(sum(billed_seconds), 0) / 3600.0 AS hours,
       count(DISTINCT period) AS periods
FROM jobs WHERE regexp_matches(JobID, '^\d+_\d+$')
GROUP BY 1
"""

RESERVATION_USAGE_SQL = ENRICHED_JOBS_SQL + """
SELECT Reservation, cluster, count(*) AS jobs,
       coalesce(sum(billed_seconds), 0) / 3600.0 AS hours, count(DISTINCT "User") AS users
FROM jobs WHERE Reservation IS NOT NULL GROUP BY Reservation, cluster
"""

EXIT_CODE_SUMMARY_SQL = ENRICHED_JOBS_SQL + """,
counts AS (
  SELECT cluster, estate, ExitCode, count(*) AS jobs FROM jobs WHERE outcome = 'FAILED'
  GROUP BY cluster, estate, ExitCode
)
SELECT cluster, estate, ExitCode, jobs, jobs / sum(jobs) OVER (PARTITION BY cluster) AS share
FROM counts
"""

LARGEST_JOBS_SQL = ENRICHED_JOBS_SQL + """,
distinct_rows AS (
  SELECT DISTINCT JobID, JobIDRaw, ElapsedRaw, Account, AllocCPUS, CPUTimeRAW, NNodes,
         AllocNodes, NCPUS, Partition, TotalCPU, "User", ExitCode, State, Reservation,
         ReservationId, AllocTRES, source_file, cluster, billed_seconds
  FROM jobs WHERE billed_seconds IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY billed_seconds DESC, JobIDRaw, source_file,
                               JobID) AS rank
  FROM distinct_rows
)
SELECT CAST(rank AS INTEGER) AS rank, JobIDRaw, JobID, source_file, Account, Partition, cluster,
       billed_seconds, billed_seconds / 3600.0 AS billed_hours
FROM ranked WHERE rank <= 20
"""

PARTITION_HOURS_SQL = ENRICHED_JOBS_SQL + """,
per AS (
  SELECT month_no, cluster, Partition, count(*) AS jobs,
         coalesce(sum(billed_seconds), 0) AS seconds
  FROM jobs WHERE month_no IS NOT NULL
  GROUP BY month_no, cluster, Partition
)
SELECT month_no, cluster, Partition, jobs, seconds / 3600.0 AS hours,
       CASE WHEN sum(seconds) OVER (PARTITION BY month_no, cluster) <> 0
            THEN seconds / sum(seconds) OVER (PARTITION BY month_no, cluster) END
         AS share_of_cluster_hours
FROM per
"""

TYPED_GPU_BILLING_SQL = ENRICHED_JOBS_SQL + r""",
typed AS (
  SELECT period, Partition, ElapsedRaw, units, billed_seconds,
         TRY_CAST(NULLIF(regexp_extract(AllocTRES, 'gres/gpu:[^=,]+=(\d+)', 1), '') AS BIGINT)
           AS stated
  FROM jobs
  WHERE contains(Partition, 'a100') AND AllocTRES IS NOT NULL
    AND NOT regexp_matches(AllocTRES, 'gres/gpu=(\d+)')
)
SELECT period, Partition, count(*) AS jobs, CAST(sum(stated) AS BIGINT) AS gpus_stated,
       CAST(sum(units) AS BIGINT) AS gpus_billed,
       coalesce(sum(billed_seconds), 0) / 3600.0 AS billed_hours,
       coalesce(sum(ElapsedRaw * stated), 0) / 3600.0 AS stated_hours,
       (coalesce(sum(billed_seconds), 0) - coalesce(sum(ElapsedRaw * stated), 0)) / 3600.0
         AS difference_hours
FROM typed WHERE stated IS NOT NULL
GROUP BY period, Partition
"""
