"""Export files and macro files written to disk and read back through Spark."""
import os

import pytest
from pyspark.sql import functions as F

from fixtures import HAND_JOBS
from usagelens.operators.jobs import enrich_jobs
from usagelens.operators.macros import parse_macro_lines
from usagelens.sources.jobs import ACCOUNTING_COLUMNS, read_jobs, read_jobs_dir, union_jobs
from usagelens.sources.macros import read_macro_files, write_macros


def _export(folder, name, rows, columns=ACCOUNTING_COLUMNS):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("|".join(columns) + "\n")
        for row in rows:
            f.write("|".join("" if v is None else str(v) for v in row) + "\n")
    return path


def _line(job):
    period, job_id, elapsed, account, cpus, nodes, partition, state, tres = job
    values = dict(JobID=job_id, JobIDRaw=job_id, ElapsedRaw=elapsed, Account=account,
                  AllocCPUS=cpus, NNodes=nodes, Partition=partition, State=state, AllocTRES=tres,
                  AllocNodes="1.6K" if job_id == "12" else nodes)
    return [values.get(c) for c in ACCOUNTING_COLUMNS]


@pytest.fixture()
def exports(scratch):
    root = os.path.join(scratch, "2025")
    by_period = {}
    for job in HAND_JOBS:
        by_period.setdefault(job[0], []).append(_line(job))
    for period, rows in by_period.items():
        ext = "csv" if period == "Feb" else "txt"
        folder = "archive/" if period == "Jul" else ""
        _export(root, f"{folder}jobs_{period}.{ext}", rows)
    _export(root, "jobs_Dec.txt", [])                       # header only
    _export(root, "jobs_Jan_b.txt", [_line(HAND_JOBS[0])])  # late re-export
    with open(os.path.join(root, "notes.txt"), "w") as f:
        f.write("not a job export\n")
    return root


def test_read_dir_reads_every_export_once(spark, exports):
    jobs = read_jobs_dir(spark, exports)
    rows = jobs.select("JobID", "period", "month_no", "AllocNodes").collect()
    assert len(rows) == len(HAND_JOBS) + 1
    periods = {(r.JobID, r.period) for r in rows}
    assert ("12", "Jul") in periods and ("3", "Feb") in periods and ("1", "Jan_b") in periods
    assert {r.month_no for r in rows if r.period == "Jan_b"} == {None}
    assert {r.AllocNodes for r in rows if r.JobID == "12"} == {"1.6K"}


def test_file_rows_enrich_like_table_rows(spark, exports):
    jobs = enrich_jobs(read_jobs_dir(spark, exports)).filter("period <> 'Jan_b'")
    got = {r.JobID: r.billed_seconds for r in jobs.collect()}
    assert got["4"] == 28800 and got["7"] is None and got["12"] == 2880000000


def test_one_month_opens_one_file(spark, exports):
    jobs = read_jobs_dir(spark, exports).filter(F.col("period") == "Apr")
    assert jobs.count() == 7
    assert jobs.select(F.col("source_file")).distinct().count() == 1


def test_header_only_file_gives_no_rows(spark, exports):
    assert read_jobs(spark, os.path.join(exports, "jobs_Dec.txt")).count() == 0


def test_reordered_columns_are_an_error(spark, scratch):
    cols = list(ACCOUNTING_COLUMNS)
    cols[1], cols[2] = cols[2], cols[1]
    path = _export(scratch, "jobs_Jan.txt", [["1"] * 17], columns=cols)
    with pytest.raises(Exception):
        read_jobs(spark, path).collect()


def test_union_widens_drifting_types(spark):
    a = spark.createDataFrame([("1", "2")], "JobID string, AllocNodes string")
    b = spark.createDataFrame([(2, 3)], "JobID long, AllocNodes long")
    got = union_jobs(a, b).select("JobID", "AllocNodes").collect()
    assert sorted(tuple(r) for r in got) == [("1", "2"), ("2", "3")]


def test_macro_files_round_trip(spark, scratch):
    macros = spark.createDataFrame(
        [(1, "armJobs", "3", 1), (1, "monthhours", r"{\inteval{\ndays * 24}}", 2),
         (2, "armJobs", "5", 1)], "request_id long, name string, value string, position int")
    out = os.path.join(scratch, "macros")
    write_macros(macros, out)
    write_macros(macros, out)  # a rerun replaces the files with the same content
    folders = sorted(f for f in os.listdir(out) if f.startswith("request_id="))
    assert folders == ["request_id=1", "request_id=2"]
    files = [f for f in os.listdir(os.path.join(out, "request_id=1")) if not f.startswith(".")]
    assert len(files) == 1
    with open(os.path.join(out, "request_id=1", files[0])) as f:
        assert f.read().splitlines() == ["\\def\\armJobs{3}", "\\def\\monthhours{{\\inteval{\\ndays * 24}}}"]
    back = sorted(tuple(r) for r in read_macro_files(spark, out).collect())
    assert back == [(1, "armJobs", "3"), (1, "monthhours", r"{\inteval{\ndays * 24}}"),
                    (2, "armJobs", "5")]


def test_macro_line_parsing(spark):
    lines = spark.createDataFrame([
        ("r.tex", 1, "% a comment"),
        ("r.tex", 2, "\\def\\armJobs{3}   "),
        ("r.tex", 3, "\\def\\armJobs{4}"),
        ("r.tex", 4, "\\def\\hoursYear{{\\inteval{\\ndaysYear * 24}}}"),
        ("r.tex", 5, "\\def\\bad2{1}"),
        ("r.tex", 6, "\\def\\ArmJobs{9}\t"),
    ], "report_file string, line_no long, line string")
    got = {r.name: (r.value, r.line_no) for r in parse_macro_lines(lines).collect()}
    assert got == {"armJobs": ("4", 3), "hoursYear": ("{\\inteval{\\ndaysYear * 24}}", 4),
                   "ArmJobs": ("9", 6)}


def test_relative_source_paths(spark, exports):
    files = {r.source_file for r in read_jobs_dir(spark, exports, relative=True)
             .select("source_file").distinct().collect()}
    assert "archive/jobs_Jul.txt" in files and "jobs_Feb.csv" in files
    assert not any(f.startswith(("file:", "/")) for f in files)


def test_report_job_from_export_files(spark, exports, scratch):
    from fixtures import requests_frame
    from usagelens.plans.reports import usage_report_from_exports
    requests = requests_frame(spark, [(1, 2025, 4, None)])
    out = os.path.join(scratch, "report")
    macros = {r.name: r.value for r in usage_report_from_exports(spark, exports, requests, out).collect()}
    assert len(macros) == 70
    assert macros["gpuusedhoursTrimester"] == "16.75" and macros["armCompletedJobsYear"] == "3"
    assert macros["reportPeriodTrimester"] == "01/02/2025 - 30/04/2025"
    assert macros["amdusedhours"] == "0.0" and macros["reportMonth"] == "April"


def test_compare_values_between_versions(spark):
    from usagelens.operators.macros import compare_values
    old = spark.createDataFrame([("a", "1.0"), ("b", "x"), ("c", "5"), (None, "7")], "name string, value string")
    new = spark.createDataFrame([("a", "1.0000001"), ("b", "y"), ("d", "5"), (None, "7")], "name string, value string")
    got = sorted(tuple(r) for r in compare_values(old, new, "name").collect())
    assert got == [("b", "x", "y"), ("c", "5", None), ("d", None, "5")]


def test_report_opens_only_requested_months(spark, exports, scratch):
    """An April report lists only January to April exports: a November file
    whose header is in the wrong order (an error whenever it is read) is
    never opened, and the macros equal those without it."""
    from fixtures import requests_frame
    from usagelens.plans.reports import usage_report_from_exports
    requests = requests_frame(spark, [(1, 2025, 4, None)])
    before = sorted(tuple(r) for r in usage_report_from_exports(
        spark, exports, requests, os.path.join(scratch, "before")).collect())
    cols = list(ACCOUNTING_COLUMNS)
    cols[1], cols[2] = cols[2], cols[1]
    broken = _export(exports, "jobs_Nov.txt", [["1"] * 17], columns=cols)
    with pytest.raises(Exception):
        read_jobs(spark, broken).collect()
    after = sorted(tuple(r) for r in usage_report_from_exports(
        spark, exports, requests, os.path.join(scratch, "after")).collect())
    assert after == before and len(after) == 70
