"""Streams over files that keep arriving: stop, restart, no loss, no double count."""
import os
import shutil

from fixtures import HAND_JOBS, job_record
from usagelens.operators.events import run_metrics
from usagelens.operators.jobs import enriched_job_rows
from usagelens.operators.usage import monthly_summary
from usagelens.plans.stores import read_run_metrics_store
from usagelens.sources.tables import JOB_RECORDS_SCHEMA, SCHEMAS
from usagelens.streaming.reports import (start_monthly_summary_stream, start_run_metrics_stream,
                                         streaming_monthly_summary, streaming_run_metrics)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _deliver(spark, rows, schema, inbox, tag, scratch):
    """Write rows as Parquet files into the inbox folder, as one delivery."""
    staged = os.path.join(scratch, "staged-" + tag)
    spark.createDataFrame(rows, schema).coalesce(2).write.parquet(staged)
    os.makedirs(inbox, exist_ok=True)
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(staged, name), os.path.join(inbox, f"{tag}-{name}"))


def test_summary_stream_resumes_after_stop(spark, scratch):
    records = [job_record(*j) for j in HAND_JOBS]
    records.append(records[0])  # a repeated row counts each time it arrives
    records.append(job_record("Feb", "30", 5, "f1", 1, 1, "x", "COMPLETED", None,
                              source_file="2025/summary_Feb.txt"))
    inbox = os.path.join(scratch, "inbox")
    out, ckpt = os.path.join(scratch, "summary"), os.path.join(scratch, "ckpt")

    def run():
        start_monthly_summary_stream(spark, inbox, out, ckpt).awaitTermination()

    _deliver(spark, records[:7], JOB_RECORDS_SCHEMA, inbox, "a", scratch)
    run()
    _deliver(spark, records[7:], JOB_RECORDS_SCHEMA, inbox, "b", scratch)
    run()   # restart from the checkpoint: only the new files are read
    run()   # nothing new: the summary stays the same
    expected = monthly_summary(enriched_job_rows(spark.createDataFrame(records, JOB_RECORDS_SCHEMA)))
    got = spark.read.parquet(out).select(*expected.columns)
    assert _rows(got) == _rows(expected)


def test_run_metrics_stream_takes_late_lines(spark, scratch):
    schema = SCHEMAS["event_log_lines"]
    early = [("spark-events/app-1", 1, '{"Event":"SparkListenerStageSubmitted","Stage Info":{"Number of Tasks":2}}'),
             ("spark-events/app-1", 2, '{"Event":"SparkListenerTaskEnd","Task Info":{"Launch Time":1000,"Finish Time":3000}}'),
             ("spark-events/app-1", 3, '{"Event":"SparkListenerStageCompleted"}')]
    late = [("spark-events/app-1", 4, '{"Event":"SparkListenerTaskEnd","Task Info":{"Launch Time":500,"Finish Time":9000}}'),
            ("spark-events/app-2", 1, "not json")]
    inbox = os.path.join(scratch, "lines")
    spark.createDataFrame(early, schema).coalesce(1).write.parquet(inbox)
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    start_run_metrics_stream(spark, inbox, store, ckpt).awaitTermination()
    first = {r.run_id: r.task_span_s for r in read_run_metrics_store(spark, store).collect()}
    assert first == {"app-1": 2.0}
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(inbox)
    start_run_metrics_stream(spark, inbox, store, ckpt).awaitTermination()
    expected = run_metrics(spark.createDataFrame(early + late, schema))
    assert _rows(read_run_metrics_store(spark, store).select(*expected.columns)) == _rows(expected)


def test_rewritten_table_folders_are_read_anew(spark, scratch):
    jobs, lines = os.path.join(scratch, "job_records.parquet"), os.path.join(scratch, "event_log_lines.parquet")
    records = [job_record(*j) for j in HAND_JOBS]
    event = '{"Event":"SparkListenerStageSubmitted","Stage Info":{"Number of Tasks":2}}'
    for n in (len(records), 3):   # the second time, parts with new names replace the old ones
        spark.createDataFrame(records[:n], JOB_RECORDS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(jobs)
        spark.createDataFrame([("spark-events/app-1", i, event) for i in range(n)], SCHEMAS["event_log_lines"]).coalesce(
            1).write.mode("overwrite").parquet(lines)
        expected = monthly_summary(enriched_job_rows(spark.read.parquet(jobs)))
        assert _rows(streaming_monthly_summary(spark, scratch).select(*expected.columns)) == _rows(expected)
        assert [r.stages_submitted for r in streaming_run_metrics(spark, scratch).collect()] == [n]
