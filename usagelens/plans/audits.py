"""Data-quality jobs and shared written tables over the stored accounting
table: the enriched job table, duplicate ids, file audit and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.operators import audits
from usagelens.operators.jobs import enriched_job_rows, job_rows
from usagelens.operators.sizing import broadcast_if_written_small
from usagelens.sources.tables import JOB_RECORDS_SCHEMA, read_job_records
from usagelens.workspace import (current_version, fresh_path, path_exists, publish, remove_staging,
                                 table_path, version_path)

ENRICHED_COLUMNS = ("JobID", "JobIDRaw", "source_file", "period", "estate", "outcome",
                    "cluster", "agency", "old_units", "units", "billed_seconds")


def write_enriched_jobs(jobs: DataFrame, path: str) -> None:
    """Write enriched job rows partitioned by month, so reports over a window
    read only that window's folders."""
    jobs.write.mode("overwrite").partitionBy("month_no").parquet(path)


# The written enriched table: job rows, period, derived columns and month_no
# (the partition column, last).
ENRICHED_SCHEMA = T.StructType(JOB_RECORDS_SCHEMA.fields + [
    T.StructField("period", T.StringType(), True),
    T.StructField("estate", T.StringType(), True),
    T.StructField("outcome", T.StringType(), True),
    T.StructField("cluster", T.StringType(), True),
    T.StructField("agency", T.StringType(), True),
    T.StructField("old_units", T.DoubleType(), True),
    T.StructField("units", T.LongType(), True),
    T.StructField("billed_seconds", T.LongType(), True),
    T.StructField("month_no", T.IntegerType(), True),
])


def read_enriched_jobs(spark: SparkSession, path: str) -> DataFrame:
    """The written enriched table, ready for any job report operator; a
    filter on month_no opens only those months' folders."""
    return spark.read.schema(ENRICHED_SCHEMA).parquet(path)


def enrich_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched job table that later reports share, and return it
    as written. ``shared_enriched_jobs`` finds it again, in any session."""
    path = version_path(table_path(spark, "enriched_jobs", data_dir))
    write_enriched_jobs(enriched_job_rows(read_job_records(spark, data_dir)), path)
    publish(spark, path)
    return read_enriched_jobs(spark, path).select(*ENRICHED_COLUMNS)


def shared_enriched_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched table last written for ``data_dir``; an error if there is none."""
    path = current_version(spark, table_path(spark, "enriched_jobs", data_dir))
    if path is None:
        raise FileNotFoundError(f"enrich_jobs has not been run for {data_dir}")
    return read_enriched_jobs(spark, path)


def duplicate_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated job ids. The list of repeated ids is written first, so its
    exact size is known: under the bound it is broadcast and only rows of
    repeated ids are ever shuffled; above it every row is, reduced to its id,
    file and digest."""
    jobs = job_rows(read_job_records(spark, data_dir))
    ids_path = fresh_path(spark, "repeated_job_ids")
    audits.repeated_job_ids(jobs).write.mode("overwrite").parquet(ids_path)
    repeated = broadcast_if_written_small(
        spark.read.schema("JobIDRaw bigint").parquet(ids_path), ids_path)
    return audits.duplicate_job_ids(jobs, repeated)


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.export_file_audit(read_job_records(spark, data_dir))


def quarantine_job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split job rows into a clean table and a quarantined table (rows with
    the reason they were set aside), and return the quarantined table.

    The tables are the ``status=clean`` and ``status=quarantined`` folders of
    ``job_record_quality``: each folder is a table of its own, read with
    ``read_clean`` and ``read_quarantined``, and together they hold every job
    row exactly once.

    The job table is scanned twice. The first pass lists the hashes that
    several rows share; as a written table its exact size is known, and under
    the bound it is broadcast. The second pass writes every row whose place is
    certain, and the rows sharing a hash as undecided. Only these are then
    compared exactly and appended to the two tables."""
    rows = job_rows(read_job_records(spark, data_dir))
    repeated_path = fresh_path(spark, "repeated_row_hashes")
    audits.repeated_hashes(rows).write.parquet(repeated_path)
    repeated = broadcast_if_written_small(
        spark.read.schema("_hash bigint").parquet(repeated_path), repeated_path)
    path = version_path(table_path(spark, "job_record_quality", data_dir))
    audits.sort_out_rows(rows, repeated).write.partitionBy("status").parquet(path)
    undecided = f"{path}/status={audits.UNDECIDED}"
    if path_exists(spark, undecided):
        copies = spark.read.schema(JOB_RECORDS_SCHEMA).parquet(undecided).select(
            "*", F.col("_metadata.file_path").alias("row_file"),
            F.col("_metadata.row_index").alias("row_index"))
        audits.settle_copies(copies, ("row_file", "row_index")).write.mode("append").partitionBy(
            "status").parquet(path)
        remove_staging(spark, undecided)
    publish(spark, path)
    return read_quarantined(spark, path)


# The written quality table: job rows, their reason, and the partition column.
QUALITY_SCHEMA = T.StructType(JOB_RECORDS_SCHEMA.fields + [
    T.StructField("reason", T.StringType(), True),
    T.StructField("status", T.StringType(), True)])


def quality_path(spark: SparkSession, data_dir: str) -> str | None:
    """Where ``quarantine_job_records`` last wrote the clean and quarantined tables."""
    return current_version(spark, table_path(spark, "job_record_quality", data_dir))


def read_quality(spark: SparkSession, path: str, status: str) -> DataFrame:
    """The ``status`` table of the quality folder; the filter on the
    partition column opens only that table's folder, and a table with no rows
    (no folder written) reads as empty."""
    return (spark.read.schema(QUALITY_SCHEMA).parquet(path)
            .filter(F.col("status") == F.lit(status)))


def read_quarantined(spark: SparkSession, path: str) -> DataFrame:
    """Rows set aside by ``quarantine_job_records``, with their reason."""
    return read_quality(spark, path, audits.QUARANTINED).select(*audits.ROW_COLUMNS, "reason")


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """Rows that passed every check of ``quarantine_job_records``."""
    return read_quality(spark, path, audits.CLEAN).select(*audits.ROW_COLUMNS)
