"""Reports kept current while accounting exports and event-log lines arrive.

Both streams are Structured Streaming file sources over Parquet files in a
folder. Progress and aggregation state are checkpointed, so a query stopped
at any point resumes from its last committed batch without losing or
double-counting rows. No watermark is set: a late line (a task end written
after its stage completed, or a log delivered days later) is never dropped.

* The monthly summary has a small, bounded number of groups, so each batch
  rewrites the whole summary table (complete mode), which is idempotent if a
  batch is replayed.
* Run metrics grow with the number of runs, so each batch upserts only the
  runs it changed (update mode) into a store keyed by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from usagelens.operators.events import MB, run_aggregates
from usagelens.operators.jobs import enriched_job_rows
from usagelens.operators.usage import monthly_summary
from usagelens.plans.stores import read_run_metrics_store, upsert_run_rows
from usagelens.sources.tables import SCHEMAS
from usagelens.workspace import fresh_path, is_folder


# Files taken per micro-batch by default, so a backlog of deliveries is
# worked through in bounded batches rather than one batch of everything.
FILES_PER_BATCH = 1000


def file_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None,
                 max_files_per_trigger: int | None) -> DataFrame:
    reader = (spark.readStream.schema(SCHEMAS[table])
              .option("pathGlobFilter", file_glob or "*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_monthly_summary_stream(spark: SparkSession, folder: str, summary_path: str,
                                 checkpoint: str, file_glob: str | None = None,
                                 max_files_per_trigger: int | None = FILES_PER_BATCH,
                                 available_now: bool = True) -> StreamingQuery:
    """Keep the monthly job summary at ``summary_path`` current over export
    lines (``job_records`` shape) arriving as Parquet files in ``folder``."""
    lines = file_stream(spark, folder, "job_records", file_glob, max_files_per_trigger)
    summary = monthly_summary(enriched_job_rows(lines))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(summary_path)

    writer = (summary.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_run_metrics_stream(spark: SparkSession, folder: str, store: str, checkpoint: str,
                             file_glob: str | None = None,
                             max_files_per_trigger: int | None = FILES_PER_BATCH,
                             available_now: bool = True) -> StreamingQuery:
    """Keep per-run metrics in the run store at ``store`` current over
    event-log lines (``event_log_lines`` shape) arriving as Parquet files."""
    lines = file_stream(spark, folder, "event_log_lines", file_glob, max_files_per_trigger)
    totals = run_aggregates(lines)
    metrics = totals.select(
        "run_id", "stages_submitted", "stages_completed", "total_tasks",
        (F.col("read_bytes") / MB).alias("shuffle_read_mb"),
        (F.col("legacy_read_bytes") / MB).alias("shuffle_read_legacy_mb"),
        (F.col("written_bytes") / MB).alias("shuffle_write_mb"),
        F.when(F.col("last_finish_ms") > 0,
               (F.col("last_finish_ms") - F.col("first_launch_ms")) / 1000.0)
        .otherwise(F.lit(0.0)).alias("task_span_s"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        upsert_run_rows(batch, store)

    writer = (metrics.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_home(spark: SparkSession, data_dir: str, table: str, name: str) -> tuple[str, str, str]:
    """The folder to stream for a stored table, its file-name filter, and a new folder for
    the stream's state. A table is a folder of part files or one file; either may have been
    rewritten since an earlier call, so no state is taken over from one."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    if is_folder(spark, path):
        return path, "*", fresh_path(spark, name)
    return data_dir, f"{table}.parquet", fresh_path(spark, name)


def streaming_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored export lines of ``data_dir`` through the monthly
    summary and return the summary table once everything has arrived. Every call
    reads the whole table; ``start_monthly_summary_stream`` resumes from a checkpoint."""
    folder, files, home = stream_home(spark, data_dir, "job_records", "monthly_summary_stream")
    start_monthly_summary_stream(spark, folder, f"{home}/summary", f"{home}/checkpoint",
                                 file_glob=files).awaitTermination()
    return spark.read.parquet(f"{home}/summary").select(
        "period", "month_no", "agency", "cluster", "outcome", "job_count", "sum_seconds")


def streaming_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored event-log lines of ``data_dir`` through the run
    metrics and return the run store once everything has arrived. Every call
    reads the whole table; ``start_run_metrics_stream`` resumes from a checkpoint."""
    folder, files, home = stream_home(spark, data_dir, "event_log_lines", "run_metrics_stream")
    start_run_metrics_stream(spark, folder, f"{home}/store", f"{home}/checkpoint",
                             file_glob=files).awaitTermination()
    return read_run_metrics_store(spark, f"{home}/store")
