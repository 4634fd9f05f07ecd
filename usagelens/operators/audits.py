"""Data-quality audits of accounting exports.

Exports are dirty: re-exported files repeat rows, some files are not job
exports at all, and fields go missing. These operators make such rows
visible instead of letting them silently change a report.

Repeated rows are found without ever gathering a group of copies in one
task: copies are first collapsed inside each task by partial aggregation,
and the quarantine then only looks up a per-row id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions.jobs import base_name, is_job_file, month_number, period_of
from usagelens.operators.jobs import ENRICHED_JOBS_SQL
from usagelens.policy import DEFAULT_POLICY, SitePolicy
from usagelens.sources.jobs import ACCOUNTING_COLUMNS

ROW_COLUMNS = ACCOUNTING_COLUMNS + ("source_file",)

# Quarantine checks in the order they are tried; the first failing one is the reason.
QUARANTINE_REASONS = ("unknown_period", "missing_elapsed", "missing_partition",
                      "missing_state", "missing_account", "negative_value", "repeated_row")

# Where a row belongs; undecided rows are settled once all copies are known.
CLEAN, QUARANTINED, UNDECIDED = "clean", "quarantined", "undecided"


def repeated_job_ids(jobs: DataFrame) -> DataFrame:
    """Non-NULL JobIDRaw values found in two or more job rows. One long per
    row is shuffled, reduced inside each task first."""
    return (jobs.filter(F.col("JobIDRaw").isNotNull())
            .groupBy("JobIDRaw").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= 2).select("JobIDRaw"))


def duplicate_job_ids(jobs: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Job ids found in two or more rows: how many rows, files and periods,
    and whether all copies are equal in the 17 accounting columns.

    Each row is reduced to its id, file, period and a SHA-256 digest of the
    accounting columns before anything is joined or grouped, so no full row
    ever travels. ``repeated`` is ``repeated_job_ids(jobs)``, passed in when
    the caller has written it and checked its size (then marked for
    broadcast); computed here otherwise."""
    if repeated is None:
        repeated = repeated_job_ids(jobs)
    content = F.unhex(F.sha2(F.to_json(F.struct(*ACCOUNTING_COLUMNS)), 256))
    narrow = jobs.filter(F.col("JobIDRaw").isNotNull()).select(
        "JobIDRaw", "source_file", "period", content.alias("content"))
    # An inner join (ids are unique in the list), as Spark moves a semi join
    # below the projection and would then shuffle the full rows.
    per_file = (narrow.join(repeated, "JobIDRaw")
                .groupBy("JobIDRaw", "source_file", "period")
                .agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("lo"),
                     F.max("content").alias("hi")))
    return (per_file.groupBy("JobIDRaw")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"),
                 F.countDistinct("period").alias("periods"),
                 F.min("lo").alias("lo"), F.max("hi").alias("hi"))
            .select("JobIDRaw", "rows", "files", "periods", (F.col("lo") == F.col("hi")).alias("identical")))


def export_file_audit(records: DataFrame, policy: SitePolicy = DEFAULT_POLICY,
                      prefix: str = "jobs") -> DataFrame:
    """Per delivered file: whether it is read as job data, its period and
    month, its rows, distinct job ids and rows without a run time."""
    per_file = (records.groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.countDistinct("JobIDRaw").alias("distinct_ids"),
                     F.count(F.when(F.col("ElapsedRaw").isNull(), 1)).alias("null_elapsed")))
    period = period_of("source_file")
    return per_file.select(
        "source_file", base_name("source_file").alias("base_name"),
        is_job_file("source_file", prefix).alias("is_job_file"),
        period.alias("period"), month_number(period, policy).alias("month_no"),
        "rows", "distinct_ids", "null_elapsed")


def first_failed_check(policy: SitePolicy = DEFAULT_POLICY) -> Column:
    """The first row-level check a job row fails, NULL when it passes all."""
    negative = (F.col("ElapsedRaw") < 0) | (F.col("AllocCPUS") < 0) | \
        (F.col("NNodes") < 0) | (F.col("NCPUS") < 0)
    return (F.when(month_number(F.col("period"), policy).isNull(), F.lit("unknown_period"))
            .when(F.col("ElapsedRaw").isNull(), F.lit("missing_elapsed"))
            .when(F.col("Partition").isNull(), F.lit("missing_partition"))
            .when(F.col("State").isNull(), F.lit("missing_state"))
            .when(F.col("Account").isNull(), F.lit("missing_account"))
            .when(negative, F.lit("negative_value")))


def _with_hash(jobs: DataFrame, policy: SitePolicy) -> DataFrame:
    """The 18 row columns, ``reason`` (first failing check) and ``_hash``, a
    64-bit hash of the row columns."""
    return jobs.select(*ROW_COLUMNS, first_failed_check(policy).alias("reason"),
                       F.xxhash64(*ROW_COLUMNS).alias("_hash"))


def repeated_hashes(jobs: DataFrame, policy: SitePolicy = DEFAULT_POLICY) -> DataFrame:
    """``_hash`` values that more than one row passing every check has:
    copies, and the rare collision. One 8-byte key per row is shuffled,
    reduced inside each task first; the result has one row per repeated hash,
    usually few."""
    return (_with_hash(jobs, policy).filter(F.col("reason").isNull())
            .groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1).select("_hash"))


def sort_out_rows(jobs: DataFrame, repeated: DataFrame,
                  policy: SitePolicy = DEFAULT_POLICY) -> DataFrame:
    """The 18 columns of every job row with its ``reason`` and ``status``:
    quarantined (a check fails), clean (it passes and is unique) or undecided
    (it passes, but another such row has the same hash).

    ``repeated`` is ``repeated_hashes(jobs)``. Marked for broadcast, no job row
    is shuffled; otherwise each is shuffled once, by its own hash, so failed
    rows spread like all others."""
    shared = repeated.select("_hash", F.lit(True).alias("_shared"))
    status = (F.when(F.col("reason").isNotNull(), F.lit(QUARANTINED))
              .when(F.col("_shared"), F.lit(UNDECIDED)).otherwise(F.lit(CLEAN)))
    return (_with_hash(jobs, policy).join(shared, "_hash", "left")
            .select(*ROW_COLUMNS, "reason", status.alias("status")))


def settle_copies(undecided: DataFrame, row_id: tuple[str, ...]) -> DataFrame:
    """Undecided rows with their final ``reason`` and ``status``: of each group
    of equal rows one is clean, the others are quarantined as repeated_row.

    ``row_id`` names columns that identify a row stably and uniquely, such as
    its Parquet file and row index. The clean row of a group is chosen by a
    grouped ``min`` (copies collapse inside each task first) and found again
    by its id, so no group of copies is ever gathered in one task."""
    keepers = (undecided.groupBy(*ROW_COLUMNS).agg(F.min(F.struct(*row_id)).alias("_id"))
               .select("_id.*", F.lit(True).alias("_keeper")))
    repeated = F.col("_keeper").isNull()
    return undecided.join(keepers, list(row_id), "left").select(
        *ROW_COLUMNS, F.when(repeated, F.lit("repeated_row")).alias("reason"),
        F.when(repeated, F.lit(QUARANTINED)).otherwise(F.lit(CLEAN)).alias("status"))


# --- reference SQL -----------------------------------------------------------

DUPLICATE_JOB_IDS_SQL = ENRICHED_JOBS_SQL + """
SELECT JobIDRaw, count(*) AS rows, count(DISTINCT source_file) AS files,
       count(DISTINCT period) AS periods,
       count(DISTINCT (JobID, JobIDRaw, ElapsedRaw, Account, AllocCPUS, CPUTimeRAW, NNodes,
                       AllocNodes, NCPUS, Partition, TotalCPU, "User", ExitCode, State,
                       Reservation, ReservationId, AllocTRES)) = 1 AS identical
FROM jobs WHERE JobIDRaw IS NOT NULL
GROUP BY JobIDRaw HAVING count(*) >= 2
"""

EXPORT_FILE_AUDIT_SQL = """
WITH files AS (
  SELECT source_file, regexp_extract(source_file, '[^/]*$', 0) AS base_name, count(*) AS rows,
         count(DISTINCT JobIDRaw) AS distinct_ids,
         count(CASE WHEN ElapsedRaw IS NULL THEN 1 END) AS null_elapsed
  FROM job_records GROUP BY source_file
), tagged AS (
  SELECT *, starts_with(base_name, 'jobs') AS is_job_file,
         CASE WHEN strpos(base_name, '_') > 0
              THEN regexp_extract(base_name, '^[^_]*_([^.]*)', 1) END AS period
  FROM files
)
SELECT source_file, base_name, is_job_file, period,
       CAST(CASE period WHEN 'Jan' THEN 1 WHEN 'Feb' THEN 2 WHEN 'Mar' THEN 3 WHEN 'Apr' THEN 4
         WHEN 'May' THEN 5 WHEN 'Jun' THEN 6 WHEN 'Jul' THEN 7 WHEN 'Ago' THEN 8 WHEN 'Aug' THEN 8
         WHEN 'Sep' THEN 9 WHEN 'Oct' THEN 10 WHEN 'Nov' THEN 11 WHEN 'Dec' THEN 12 END AS INTEGER)
         AS month_no,
       rows, distinct_ids, null_elapsed
FROM tagged
"""

QUARANTINE_JOB_RECORDS_SQL = ENRICHED_JOBS_SQL + """,
checked AS (
  SELECT *, CASE WHEN month_no IS NULL THEN 'unknown_period'
                 WHEN ElapsedRaw IS NULL THEN 'missing_elapsed'
                 WHEN Partition IS NULL THEN 'missing_partition'
                 WHEN State IS NULL THEN 'missing_state'
                 WHEN Account IS NULL THEN 'missing_account'
                 WHEN ElapsedRaw < 0 OR AllocCPUS < 0 OR NNodes < 0 OR NCPUS < 0
                   THEN 'negative_value' END AS first_reason,
         row_number() OVER (PARTITION BY JobID, JobIDRaw, ElapsedRaw, Account, AllocCPUS,
           CPUTimeRAW, NNodes, AllocNodes, NCPUS, Partition, TotalCPU, "User", ExitCode, State,
           Reservation, ReservationId, AllocTRES, source_file) AS copy_no
  FROM jobs
)
SELECT JobID, JobIDRaw, ElapsedRaw, Account, AllocCPUS, CPUTimeRAW, NNodes, AllocNodes, NCPUS,
       Partition, TotalCPU, "User", ExitCode, State, Reservation, ReservationId, AllocTRES,
       source_file, coalesce(first_reason, 'repeated_row') AS reason
FROM checked WHERE first_reason IS NOT NULL OR copy_no > 1
"""
