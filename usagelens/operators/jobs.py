"""Job rows, their enrichment, and the filters the report applies.

``job_rows`` turns a stored accounting table (one row per export line, with
the export's path in ``source_file``) into the same shape the file readers
produce: only rows of job exports, tagged with ``period`` and ``month_no``.
``enrich_jobs`` then adds every derived column in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions.jobs import (
    billed_seconds, billing_units, classify_agency, classify_cluster, is_job_file,
    job_outcome, legacy_units, month_number, normalize_state, period_of,
)
from usagelens.policy import DEFAULT_POLICY, SitePolicy
from usagelens.sources.jobs import ACCOUNTING_COLUMNS

# Columns enrich_jobs adds, in order.
DERIVED_COLUMNS = ("estate", "outcome", "cluster", "agency", "old_units", "units",
                   "billed_seconds")


def job_rows(records: DataFrame, policy: SitePolicy = DEFAULT_POLICY,
             prefix: str = "jobs") -> DataFrame:
    """Rows of job exports only (base name starts with ``prefix``), every
    row kept, repeated rows too, with ``period`` and ``month_no`` added."""
    path = F.col("source_file")
    period = period_of(path)
    return (records.filter(is_job_file(path, prefix))
            .withColumns({"period": period, "month_no": month_number(period, policy)}))


def enrich_jobs(jobs: DataFrame, policy: SitePolicy = DEFAULT_POLICY) -> DataFrame:
    """Add outcome, cluster, agency, normalised state, legacy and current
    billing units and billed seconds; input columns are kept."""
    derived = jobs.withColumns({
        "estate": normalize_state("State"),
        "outcome": job_outcome("State"),
        "cluster": classify_cluster("Partition", policy),
        "agency": classify_agency("Account", policy),
        "old_units": legacy_units("Partition", "AllocCPUS", "NNodes", policy=policy),
        "units": billing_units("Partition", "AllocTRES", "NNodes", policy),
    })
    # Billed seconds read the units column, so the GPU-count pattern is
    # matched once per row even where a report needs both.
    return derived.withColumn("billed_seconds", billed_seconds("ElapsedRaw", "units"))


def enriched_job_rows(records: DataFrame, policy: SitePolicy = DEFAULT_POLICY) -> DataFrame:
    """``job_rows`` then ``enrich_jobs``: the input of every job report."""
    return enrich_jobs(job_rows(records, policy), policy)


# --- filters ------------------------------------------------------------------

def filter_periods(jobs: DataFrame, months: list[int] | list[str]) -> DataFrame:
    """Jobs of the listed months: month numbers, or period tokens as text."""
    months = list(months)
    column = "period" if months and isinstance(months[0], str) else "month_no"
    return jobs.filter(F.col(column).isin(months))


def funded(policy: SitePolicy = DEFAULT_POLICY) -> Column:
    return F.col("agency").isin(list(policy.funded_agencies))


def hours_of(seconds: Column) -> Column:
    """Hours from a sum of seconds, an empty sum counting as zero."""
    return F.coalesce(seconds, F.lit(0)).cast("double") / F.lit(3600.0)


# --- reference SQL -----------------------------------------------------------
# DuckDB SQL over the stored tables, registered as views under their names.
# ENRICHED_JOBS_SQL is the shared prefix: the enriched job rows as "jobs".

ENRICHED_JOBS_SQL = r"""
WITH named AS (
  SELECT *, regexp_extract(source_file, '[^/]*$', 0) AS base_name FROM job_records
), tagged AS (
  SELECT * EXCLUDE (base_name),
    CASE WHEN strpos(base_name, '_') > 0
         THEN regexp_extract(base_name, '^[^_]*_([^.]*)', 1) END AS period
  FROM named WHERE starts_with(base_name, 'jobs')
), derived AS (
  SELECT *,
    CAST(CASE period WHEN 'Jan' THEN 1 WHEN 'Feb' THEN 2 WHEN 'Mar' THEN 3 WHEN 'Apr' THEN 4
      WHEN 'May' THEN 5 WHEN 'Jun' THEN 6 WHEN 'Jul' THEN 7 WHEN 'Ago' THEN 8 WHEN 'Aug' THEN 8
      WHEN 'Sep' THEN 9 WHEN 'Oct' THEN 10 WHEN 'Nov' THEN 11 WHEN 'Dec' THEN 12 END AS INTEGER)
      AS month_no,
    regexp_replace(State, 'CANCELLED.*', 'CANCELLED') AS estate,
    CASE WHEN State = 'COMPLETED' THEN 'COMPLETED' ELSE 'FAILED' END AS outcome,
    CASE WHEN contains(Partition, 'arm') THEN 'ARM'
         WHEN contains(Partition, 'a100') THEN 'GPU' ELSE 'AMD' END AS cluster,
    CASE WHEN starts_with(Account, 'f') THEN 'FCT'
         WHEN starts_with(Account, 'ee') THEN 'EHPC' ELSE 'LOCAL' END AS agency,
    CASE WHEN contains(Partition, 'a100')
         THEN AllocCPUS / 32.0 + CASE WHEN AllocCPUS % 32 <> 0 THEN 1.0 ELSE 0.0 END
         ELSE CAST(NNodes AS DOUBLE) END AS old_units,
    CASE WHEN contains(Partition, 'a100') THEN
         CASE WHEN AllocTRES IS NULL THEN NNodes
              ELSE coalesce(TRY_CAST(NULLIF(regexp_extract(AllocTRES, 'gres/gpu=(\d+)', 1), '')
                                     AS BIGINT), NNodes * 4) END
         ELSE NNodes END AS units
  FROM tagged
), jobs AS (
  SELECT *, ElapsedRaw * units AS billed_seconds FROM derived
)
"""

ENRICH_JOBS_SQL = ENRICHED_JOBS_SQL + """
SELECT JobID, JobIDRaw, source_file, period, estate, outcome, cluster, agency,
       old_units, units, billed_seconds
FROM jobs
"""

READ_JOBS_DIR_SQL = ENRICHED_JOBS_SQL + """
SELECT JobID, JobIDRaw, ElapsedRaw, Account, AllocCPUS, CPUTimeRAW, NNodes, AllocNodes,
       NCPUS, Partition, TotalCPU, "User", ExitCode, State, Reservation, ReservationId,
       AllocTRES, source_file, period, month_no
FROM jobs
"""

READ_JOBS_SQL = """
SELECT JobID, JobIDRaw, ElapsedRaw, Account, AllocCPUS, CPUTimeRAW, NNodes, AllocNodes,
       NCPUS, Partition, TotalCPU, "User", ExitCode, State, Reservation, ReservationId,
       AllocTRES
FROM job_records WHERE source_file = '2025/jobs_Apr.txt'
"""


