"""Written results stay whole across calls and sessions, and odd files are read as they are."""
import datetime as dt

import pytest

from usagelens.functions.events import has_text_event, parse_event
from usagelens.operators.macros import compare_reports, parse_macro_lines, values_differ
from usagelens.plans import audits, jobs, reports
from usagelens.sources.jobs import JOB_SCHEMA, read_jobs_dir, union_jobs
from usagelens.streaming import reports as streams
from pyspark.sql import functions as F


def rows(df):
    return sorted(map(str, df.collect()))


def test_results_of_two_tables_do_not_disturb_each_other(spark, data_root):
    small, odd = f"{data_root}/sf0.001", f"{data_root}/odd"
    for job in (audits.enrich_jobs, audits.quarantine_job_records, reports.usage_report_job):
        first = job(spark, small)
        before = rows(first)
        job(spark, odd)
        job(spark, small)
        assert rows(first) == before


def test_report_files_have_fixed_names(spark, data_root):
    data = f"{data_root}/sf0.001"
    written = reports.default_report_job(spark, data, today=dt.date(2025, 9, 15))
    folder = reports.report_folder(spark, data)
    lines = {r.value for r in spark.read.text(f"{folder}/params.tex").collect()}
    assert lines == {f"\\def\\{r['name']}{{{r['value']}}}" for r in written.collect()} and len(lines) == 70
    reports.usage_report_job(spark, data)
    assert spark.read.text(f"{folder}/1.tex").count() == 70


def test_streams_read_folders_of_part_files_and_resume(spark, data_root, scratch):
    for table in ("job_records", "event_log_lines"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    first = rows(streams.streaming_monthly_summary(spark, scratch))
    assert first == rows(jobs.monthly_summary(spark, scratch).select(
        "period", "month_no", "agency", "cluster", "outcome", "job_count", "sum_seconds"))
    assert rows(streams.streaming_monthly_summary(spark, scratch)) == first
    again = rows(streams.streaming_run_metrics(spark, scratch))
    assert again and rows(streams.streaming_run_metrics(spark, scratch)) == again


def test_only_lines_that_are_one_json_object_are_events(spark):
    good = ['{"Event":"x"}', ' {"Event":"x","Stage Info":{"Number of Tasks":"many"}} ']
    # made up broken lines
    bad = ['{"Event":"x"} trailing', '{"Event":"x"}{"Event":"y"}', '{"Event":"x"},{"Event":"y"}', "{'Event':'x'}",
           '[{"Event":"x"}]', '{"Event":"x"', "", "3", '{"Event":"x"}] {}']
    found = {r.line: r.event for r in spark.createDataFrame([(x,) for x in good + bad], "line string").select(
        "line", parse_event(F.col("line"))["Event"].alias("event")).collect()}
    assert [found[x] for x in good] == ["x", "x"] and [found[x] for x in bad] == [None] * len(bad)
    kinds = spark.createDataFrame([('{"Event":5,"x":{"Event":"a"}}',), ('{"Event":"a"}',)], "line string")
    assert [r[0] for r in kinds.select(has_text_event(F.col("line"))).collect()] == [False, True]


def test_paths_with_spaces_and_plus_signs(spark, scratch):
    spark.createDataFrame([], JOB_SCHEMA)
    path = spark._jvm.java.io.File(f"{scratch}/2025 b+c")
    path.mkdirs()
    with open(f"{scratch}/2025 b+c/jobs_Apr x.txt", "w") as file:
        file.write("|".join(JOB_SCHEMA.fieldNames()) + "\n" + "1|1" + "|" * 15 + "\n")
    found = read_jobs_dir(spark, scratch, relative=True).select("source_file", "period").collect()
    assert [tuple(r) for r in found] == [("2025 b+c/jobs_Apr x.txt", "Apr x")]


def test_drifted_types_become_null(spark):
    drifted = spark.createDataFrame([("1", "2K")], "JobID string, NNodes string")
    assert union_jobs(drifted, drifted).select("NNodes").collect() == [(None,), (None,)]


def test_a_published_file_without_macros_is_compared(spark):
    lines = spark.createDataFrame([("r/a.tex", 1, "\\def\\x{1}"), ("r/b.tex", 1, "% empty")],
                                  "report_file string, line_no long, line string")
    assert [tuple(r) for r in compare_reports(parse_macro_lines(lines), lines).collect()] == [("r/b.tex", "r/a.tex", "x", "1", None)]
    assert spark.range(1).select(values_differ(F.lit("12d"), F.lit("12"))).first()[0]


def test_a_reordered_table_is_an_error(spark, data_root, scratch):
    table = spark.read.parquet(f"{data_root}/sf0.001/job_records.parquet")
    table.select(*reversed(table.columns)).write.parquet(f"{scratch}/job_records.parquet")
    with pytest.raises(ValueError):
        jobs.read_jobs(spark, scratch)
