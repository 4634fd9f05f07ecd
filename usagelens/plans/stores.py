"""Stored tables kept current as new files are delivered.

Re-delivering a key (an export file, or a run) replaces its earlier contribution;
delivering the same data twice leaves the store unchanged.

The summary store has one partition per delivered export file (a few per month), named by a
hash of the file, and a merge rewrites only the partitions of the files it delivers.
The run store has one small row per run: an upsert writes the whole table as a new version and
then publishes it, so readers always see a complete table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.operators.events import run_metrics
from usagelens.operators.jobs import enrich_jobs, job_rows
from usagelens.sources.tables import read_event_log_lines, read_job_records
from usagelens.workspace import current_version, fresh_path, publish, version_path

SUMMARY_KEYS = ("period", "month_no", "agency", "cluster", "outcome")

_CONTRIBUTION_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("is_marker", T.BooleanType()),
    T.StructField("period", T.StringType()), T.StructField("month_no", T.IntegerType()),
    T.StructField("agency", T.StringType()), T.StructField("cluster", T.StringType()),
    T.StructField("outcome", T.StringType()), T.StructField("job_count", T.LongType()),
    T.StructField("sum_seconds", T.LongType()), T.StructField("delivery_key", T.StringType()),
])

RUN_METRICS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("stages_submitted", T.LongType()),
    T.StructField("stages_completed", T.LongType()), T.StructField("total_tasks", T.LongType()),
    T.StructField("shuffle_read_mb", T.DoubleType()),
    T.StructField("shuffle_read_legacy_mb", T.DoubleType()),
    T.StructField("shuffle_write_mb", T.DoubleType()), T.StructField("task_span_s", T.DoubleType()),
])


def _key(column: str):
    return F.sha2(F.col(column), 256)


def _overwrite_partitions(df: DataFrame, path: str, key: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(key).parquet(path))


# --- monthly summary store ----------------------------------------------------

def merge_monthly_summary(records: DataFrame, store: str,
                          delivered_files: list[str] | None = None) -> None:
    """Merge delivered export lines (``job_records`` shape) into the store
    under ``store``: each delivered file's contribution replaces its earlier
    one, then the summary table is rebuilt from all contributions. Name the delivered
    files in ``delivered_files``, so that one without any rows left clears its earlier
    contribution; by default they are those with rows."""
    jobs = enrich_jobs(job_rows(records))
    contributions = (jobs.groupBy("source_file", *SUMMARY_KEYS)
                     .agg(F.count(F.lit(1)).alias("job_count"),
                          F.sum("billed_seconds").alias("sum_seconds"))
                     .withColumn("is_marker", F.lit(False)))
    # One marker row per delivered file, so a file that now brings no job
    # rows still clears its earlier contribution.
    files = records.select("source_file")
    if delivered_files:
        names = F.array(*[F.lit(name) for name in delivered_files])
        files = files.union(records.sparkSession.range(1).select(F.explode(names)))
    markers = (files.distinct()
               .select("source_file", F.lit(True).alias("is_marker"),
                       *[F.lit(None).cast(f.dataType).alias(f.name)
                         for f in _CONTRIBUTION_SCHEMA.fields
                         if f.name in SUMMARY_KEYS + ("job_count", "sum_seconds")]))
    delivered = (contributions.unionByName(markers)
                 .withColumn("delivery_key", _key("source_file")))
    _overwrite_partitions(delivered, f"{store}/contributions", "delivery_key")
    spark = records.sparkSession
    stored = spark.read.schema(_CONTRIBUTION_SCHEMA).parquet(f"{store}/contributions")
    summary = (stored.filter(~F.col("is_marker"))
               .groupBy(*SUMMARY_KEYS)
               .agg(F.sum("job_count").cast("bigint").alias("job_count"),
                    F.sum("sum_seconds").cast("bigint").alias("sum_seconds")))
    summary.write.mode("overwrite").parquet(f"{store}/summary")


def read_monthly_summary_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/summary")


def merge_monthly_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver every export file of the stored accounting table into a new
    summary store and return the stored summary."""
    store = fresh_path(spark, "monthly_summary_store")
    merge_monthly_summary(read_job_records(spark, data_dir), store)
    return read_monthly_summary_store(spark, store).select(
        "period", "month_no", "agency", "cluster", "outcome", "job_count", "sum_seconds")


# --- run metrics store -----------------------------------------------------------

def upsert_run_rows(metrics: DataFrame, store: str) -> None:
    """Upsert per-run rows (``run_metrics`` shape) into the store keyed by
    run_id: a delivered run's row replaces its stored one, other runs are
    untouched.

    The delivered rows and the current version are reduced to the newest row of each run,
    written as the next version and published. An upsert that stops before leaves the
    current version as it was. One upsert at a time may write to a store."""
    spark = metrics.sparkSession
    columns = RUN_METRICS_SCHEMA.fieldNames()
    rows = metrics.select(*columns, F.lit(1).alias("_delivered"))
    if current_version(spark, store):
        rows = rows.union(read_run_metrics_store(spark, store).select(*columns, F.lit(0)))
    version = version_path(store)
    (rows.groupBy("run_id").agg(F.max_by(F.struct(*columns[1:]), "_delivered").alias("newest"))
     .select("run_id", "newest.*").write.parquet(version))
    publish(spark, version)


def upsert_run_metrics(lines: DataFrame, store: str) -> None:
    """Upsert the metrics of delivered runs; each run's delivery is its
    complete set of event-log lines."""
    upsert_run_rows(run_metrics(lines), store)


def read_run_metrics_store(spark: SparkSession, store: str) -> DataFrame:
    """The last complete version of the run-metrics store."""
    path = current_version(spark, store)
    if path is None:
        raise FileNotFoundError(f"no run metrics have been delivered to {store}")
    return spark.read.schema(RUN_METRICS_SCHEMA).parquet(path)


def upsert_run_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver every run of the stored event-log lines into a new run-metrics
    store and return the stored table."""
    store = fresh_path(spark, "run_metrics_store")
    upsert_run_metrics(read_event_log_lines(spark, data_dir), store)
    return read_run_metrics_store(spark, store)
