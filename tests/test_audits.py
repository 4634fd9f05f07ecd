"""Audits and top-k reports checked against brute-force Python on built rows."""
import collections

from pyspark.sql import functions as F

from fixtures import job_record
from usagelens.operators.audits import ROW_COLUMNS, duplicate_job_ids, repeated_hashes, sort_out_rows
from usagelens.operators.breakdowns import largest_jobs, top_accounts_by_hours
from usagelens.operators.jobs import enriched_job_rows, job_rows
from usagelens.plans.audits import quality_path, quarantine_job_records, read_clean
from usagelens.sources.tables import JOB_RECORDS_SCHEMA, read_job_records


def _records(spark):
    base = [
        job_record("Jan", "10", 100, "f1", 4, 2, "normal-arm", "COMPLETED", None),
        job_record("Jan", "11", 300, "f1", 4, 2, "normal-arm", "COMPLETED", None),
        job_record("Feb", "12", 300, "ee1", 4, 2, "normal-x86", "FAILED", None),
        job_record("Feb", "13", None, "ee1", 4, 2, "normal-x86", "FAILED", None),
        job_record("Feb", "14", 50, None, 4, 2, "normal-x86", "FAILED", None),
        job_record("Mar_b", "15", 50, "f2", 4, 2, "normal-x86", "FAILED", None),
        job_record("Mar", "16", -5, "f2", 4, 2, "normal-x86", "FAILED", None),
        job_record("Mar", "17", 70, "f2", 4, 2, None, None, None),
        job_record("Apr", "18", 900, "f3", 4, 5, "normal-a100", "COMPLETED", "gres/gpu=2"),
    ]
    # Copies: row 10 three times in all, row 11 twice, plus the same job id
    # re-exported with another state (a different row).
    rows = base + [base[0], base[0], base[1],
                   job_record("Jan", "10", 100, "f1", 4, 2, "normal-arm", "FAILED", None)]
    return spark.createDataFrame(rows, JOB_RECORDS_SCHEMA), rows


def test_quarantine_matches_brute_force(spark, scratch):
    df, rows = _records(spark)
    df.write.parquet(f"{scratch}/job_records.parquet")
    quarantined = quarantine_job_records(spark, scratch)
    clean = read_clean(spark, quality_path(spark, scratch)).withColumn("reason", F.lit(None))
    got = collections.Counter((tuple(r[c] for c in ROW_COLUMNS), r.reason)
                              for part in (quarantined, clean) for r in part.collect())
    expected = collections.Counter()
    seen = collections.Counter()
    months = {"Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Ago", "Aug", "Sep", "Oct", "Nov", "Dec"}
    names = [f.name for f in JOB_RECORDS_SCHEMA.fields]
    for row in rows:
        d = dict(zip(names, row))
        period = d["source_file"].split("/")[-1].split("_", 1)[1].split(".")[0]
        if period not in months:
            reason = "unknown_period"
        elif d["ElapsedRaw"] is None:
            reason = "missing_elapsed"
        elif d["Partition"] is None:
            reason = "missing_partition"
        elif d["State"] is None:
            reason = "missing_state"
        elif d["Account"] is None:
            reason = "missing_account"
        elif min(v for v in (d["ElapsedRaw"], d["AllocCPUS"], d["NNodes"], d["NCPUS"] or 0)) < 0:
            reason = "negative_value"
        else:
            seen[row] += 1
            reason = "repeated_row" if seen[row] > 1 else None
        expected[(row, reason)] += 1
    assert got == expected
    assert sum(got.values()) == len(rows)


def test_duplicate_ids(spark):
    df, _ = _records(spark)
    got = {r.JobIDRaw: r for r in duplicate_job_ids(job_rows(df)).collect()}
    assert set(got) == {10, 11}
    assert (got[10].rows, got[10].files, got[10].periods, got[10].identical) == (4, 1, 1, False)
    assert (got[11].rows, got[11].identical) == (2, True)


def test_identical_copies_with_nulls(spark):
    a = job_record("Jan", "20", 1, None, 1, 1, None, None, None)
    b = job_record("Jan", "20", 1, None, 1, 1, None, None, None, folder="2025/archive")
    df = spark.createDataFrame([a, b], JOB_RECORDS_SCHEMA)
    row = duplicate_job_ids(job_rows(df)).first()
    assert (row.rows, row.files, row.periods, row.identical) == (2, 2, 1, True)


def test_largest_jobs_brute_force(spark):
    df, _ = _records(spark)
    jobs = enriched_job_rows(df)
    got = [(r.rank, r.JobIDRaw, r.billed_seconds) for r in largest_jobs(jobs, k=4).collect()]
    distinct = {tuple(r[c] for c in ROW_COLUMNS) + (r.billed_seconds,)
                for r in jobs.filter("billed_seconds IS NOT NULL").collect()}
    ordered = sorted(distinct, key=lambda t: (-t[-1], t[1], t[17], t[0]))
    assert [(i + 1, t[1], t[-1]) for i, t in enumerate(ordered[:4])] == sorted(got)
    # Copies count once: job 10 (three copies) appears once among its equals.
    assert len({g[1] for g in got}) >= 3


def test_top_accounts_ties_by_name(spark):
    rows = [job_record("Jan", str(i), 10, acct, 1, 1, "normal-arm", "COMPLETED", None)
            for i, acct in enumerate(["b", "a", " a", "A", "c"], start=1)]
    rows.append(job_record("Jan", "9", 20, "z", 1, 1, "normal-arm", "COMPLETED", None))
    jobs = enriched_job_rows(spark.createDataFrame(rows, JOB_RECORDS_SCHEMA))
    got = [(r.rank, r.Account) for r in top_accounts_by_hours(jobs, k=4).orderBy("rank").collect()]
    assert got == [(1, "z"), (2, " a"), (3, "A"), (4, "a")]


def test_quarantine_table_splits_every_row_once(spark, data_root):
    """On the odd tables (nulls, repeated rows and keys), the clean and the
    quarantined parts of the written table together hold each job row once,
    and the clean part holds each distinct clean row exactly once."""
    data_dir = f"{data_root}/odd"
    quarantined = quarantine_job_records(spark, data_dir)
    clean = read_clean(spark, quality_path(spark, data_dir))
    jobs = job_rows(read_job_records(spark, data_dir)).select(*ROW_COLUMNS)
    key = lambda r: tuple(r[c] for c in ROW_COLUMNS)
    everything = collections.Counter(key(r) for r in jobs.collect())
    split = collections.Counter(key(r) for r in quarantined.collect())
    split.update(key(r) for r in clean.collect())
    assert split == everything
    clean_rows = collections.Counter(key(r) for r in clean.collect())
    assert max(clean_rows.values()) == 1
    repeated = quarantined.filter(F.col("reason") == "repeated_row").collect()
    assert all(clean_rows[key(r)] == 1 for r in repeated)
    # Each status folder is a table a reader can open on its own.
    folder = quality_path(spark, data_dir)
    assert spark.read.parquet(f"{folder}/status=clean").count() == clean.count()
    assert spark.read.parquet(f"{folder}/status=quarantined").count() == quarantined.count()


def _shuffled_columns(df) -> list[int]:
    """Of every hash exchange right above a scan's own rows, how many columns it carries."""
    plan = df._jdf.queryExecution().executedPlan()
    plan, found = plan.executedPlan(), []

    def visit(node, above):
        kind = node.getClass().getSimpleName()
        if kind == "ShuffleExchangeExec":
            above = node.output().size()
        elif "Aggregate" in kind:
            above = None
        elif kind == "FileSourceScanExec" and above:
            found.append(above)
        for i in range(node.children().size()):
            visit(node.children().apply(i), above)

    visit(plan, None)
    return found


def test_large_tables_are_shuffled_once_at_most(spark, data_root):
    """Without broadcasting, as for long lists of repeated rows, the quarantine
    shuffles each job row once, and the id report only narrow rows."""
    jobs = job_rows(read_job_records(spark, f"{data_root}/sf0.001"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert _shuffled_columns(sort_out_rows(jobs, repeated_hashes(jobs))) == [len(ROW_COLUMNS) + 2]
        assert _shuffled_columns(duplicate_job_ids(jobs)) == [4]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_quarantine_table_without_bad_rows(spark, scratch):
    """A table with no quarantined row still reads both halves."""
    from usagelens.plans.audits import QUALITY_SCHEMA, read_clean, read_quarantined
    spark.createDataFrame([], QUALITY_SCHEMA).write.mode("overwrite").partitionBy(
        "status").parquet(f"{scratch}/empty")
    assert read_quarantined(spark, f"{scratch}/empty").count() == 0
    assert read_clean(spark, f"{scratch}/empty").count() == 0


def test_written_side_is_broadcast_only_under_its_byte_bound(spark, scratch):
    """The broadcast hint is added when the written table's files are within
    the byte bound, and left off above it."""
    from usagelens.operators.sizing import broadcast_if_written_small
    path = f"{scratch}/keys"
    spark.range(1000).withColumnRenamed("id", "_hash").write.parquet(path)
    keys = spark.read.parquet(path)

    def hinted(df):
        return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert hinted(broadcast_if_written_small(keys, path))
    assert not hinted(broadcast_if_written_small(keys, path, max_bytes=10))
