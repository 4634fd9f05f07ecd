"""Classification and billing rules on hand-worked jobs."""
import datetime

from pyspark.sql import functions as F

from fixtures import HAND_EXPECTED, hand_records, requests_frame
from usagelens.functions.jobs import (
    base_name, duration_seconds, legacy_units, month_number, normalize_state, period_of, size_band,
)
from usagelens.operators.jobs import enriched_job_rows, job_rows
from usagelens.operators.report import usage_report
from usagelens.policy import SitePolicy


def test_enrichment_matches_hand_worked_values(spark):
    rows = enriched_job_rows(hand_records(spark)).collect()
    assert len(rows) == len(HAND_EXPECTED)
    for r in rows:
        outcome, cluster, agency, old_units, units, seconds = HAND_EXPECTED[r.JobID]
        assert (r.outcome, r.cluster, r.agency, r.units, r.billed_seconds) == \
            (outcome, cluster, agency, units, seconds), r.JobID
        assert abs(r.old_units - old_units) < 1e-9, r.JobID
        expected_state = "CANCELLED" if r.JobID == "5" else r.State
        assert r.estate == expected_state


def test_products_beyond_32_bits_are_exact(spark):
    row = enriched_job_rows(hand_records(spark)).filter("JobID = '12'").first()
    assert row.billed_seconds == 1_800_000 * 1600


def test_april_report_by_hand(spark):
    jobs = enriched_job_rows(hand_records(spark))
    requests = requests_frame(spark, [(1, 2025, 4, None)])
    got = {(r.window, r.cluster): tuple(r)[3:] for r in usage_report(jobs, requests).collect()}
    expected = {
        ("month", "ARM"): (2, 1, 2, 1.5, 2, 1.5),
        ("month", "AMD"): (1, 1, 0, 0.0, 0, 0.0),
        ("month", "GPU"): (1, 1, 2, 4.75, 0, 0.0),
        ("trimester", "ARM"): (2, 1, 2, 1.5, 2, 1.5),
        ("trimester", "AMD"): (1, 1, 0, 0.0, 0, 0.0),
        ("trimester", "GPU"): (2, 2, 4, 16.75, 1, 4.0),
        ("year", "ARM"): (3, 1, 3, 3.5, 2, 1.5),
        ("year", "AMD"): (1, 2, 1, 0.5, 1, 0.5),
        ("year", "GPU"): (2, 2, 4, 16.75, 1, 4.0),
    }
    assert got == expected


def test_august_token_and_aliases(spark):
    requests = requests_frame(spark, [(8, 2025, 8, None)])
    jobs = enriched_job_rows(hand_records(spark))
    month = {r.cluster: r for r in usage_report(jobs, requests).filter("window = 'month'").collect()}
    assert month["AMD"].jobs == 1 and month["AMD"].used_hours == 2.0
    assert month["ARM"].jobs == 0 and month["GPU"].completed_jobs == 0
    # Without the export token for August the month is unknown and joins no window.
    strict = SitePolicy(month_aliases={})
    df = spark.createDataFrame([("Ago",), ("Aug",), ("Mar_b",), (None,)], "p string")
    got = [r[0] for r in df.select(month_number("p")).collect()]
    assert got == [8, 8, None, None]
    got_strict = [r[0] for r in df.select(month_number("p", strict)).collect()]
    assert got_strict == [8, None, None, None]


def test_period_from_file_names(spark):
    paths = ["2025/jobs_Jan.txt", "2025/archive/jobs_Jan.csv", "jobs_Mar_b.txt", "x/jobs_Feb",
             "a.b/jobs.txt", "2025/summary_Feb.txt", "jobs_.txt"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r[0] for r in df.select(period_of("p")).collect()]
    assert got == ["Jan", "Jan", "Mar_b", "Feb", None, "Feb", ""]


def test_file_name_rules_on_odd_paths(spark):
    """Base name and period on paths with dots before the '_', trailing
    slashes, empty names and line breaks."""
    cases = [("a.b_c.txt", "a.b_c.txt", "c"), ("x/y/", "", None), ("nodir", "nodir", None),
             ("a/b_", "b_", ""), ("a/b_.", "b_.", ""), ("d/e_f", "e_f", "f"),
             ("", "", None), ("/", "", None), ("a//b_c", "b_c", "c"),
             ("r\n_x.y", "r\n_x.y", "x"), ("a/j_o_b.s.t", "j_o_b.s.t", "o_b")]
    df = spark.createDataFrame([(p,) for p, _, _ in cases] + [(None,)], "p string")
    got = [tuple(r) for r in df.select(base_name("p"), period_of("p")).collect()]
    assert got == [(n, t) for _, n, t in cases] + [(None, None)]


def test_only_job_exports_are_job_rows(spark):
    from fixtures import job_record
    from usagelens.sources.tables import JOB_RECORDS_SCHEMA
    rows = [job_record("Feb", "1", 1, "f1", 1, 1, "normal-arm", "COMPLETED", None),
            job_record("Feb", "2", 1, "f1", 1, 1, "normal-arm", "COMPLETED", None,
                       source_file="2025/summary_Feb.txt"),
            job_record("Jan", "3", 1, "f1", 1, 1, "normal-arm", "COMPLETED", None,
                       source_file="2025/archive/jobs_Jan.csv")]
    got = job_rows(spark.createDataFrame(rows, JOB_RECORDS_SCHEMA)).select("JobID", "month_no")
    assert sorted(tuple(r) for r in got.collect()) == [("1", 2), ("3", 1)]


def test_state_legacy_units_sizes_and_durations(spark):
    df = spark.createDataFrame(
        [("CANCELLED by 1001", "normal-a100", 48, 2, 1, "1-02:03:04", None),
         ("CANCELLED", "x86", 48, 2, 0, "02:03:04.5", None),
         (None, None, None, 3, None, "03:04.250", None),
         ("COMPLETED", "a100", 64, 1, 513, "bad", None)],
        "s string, p string, c long, n long, nodes long, t string, unused string")
    rows = df.select(normalize_state("s").alias("e"), legacy_units("p", "c", "n").alias("u"),
                     legacy_units("p", "c", "n", whole=True).alias("w"),
                     size_band("nodes").alias("b"), duration_seconds("t").alias("d")).collect()
    assert [r.e for r in rows] == ["CANCELLED", "CANCELLED", None, "COMPLETED"]
    assert [r.u for r in rows] == [2.5, 2.0, 3.0, 2.0]
    assert [r.w for r in rows] == [2.0, 2.0, 3.0, 2.0]
    assert [r.b for r in rows] == ["1", "unknown", "unknown", "513+"]
    assert rows[0].d == 86400 + 2 * 3600 + 3 * 60 + 4
    assert abs(rows[1].d - (2 * 3600 + 3 * 60 + 4.5)) < 1e-9
    assert abs(rows[2].d - (3 * 60 + 4.25)) < 1e-9
    assert rows[3].d is None


def test_requests_may_repeat_a_month(spark):
    jobs = enriched_job_rows(hand_records(spark))
    requests = requests_frame(spark, [(1, 2025, 4, None), (2, 2025, 4, datetime.date(2025, 1, 15))])
    out = usage_report(jobs, requests)
    a = sorted(tuple(r)[1:] for r in out.filter("request_id = 1").collect())
    b = sorted(tuple(r)[1:] for r in out.filter("request_id = 2").collect())
    assert a == b and len(a) == 9
    assert out.select(F.countDistinct("request_id")).first()[0] == 2


def test_durations_on_odd_text(spark):
    """CPU-time text of every accepted shape, and shapes that are refused."""
    cases = [("1-02:03:04.5", 93784.5), ("02:03:04", 7384.0), ("03:04.25", 184.25),
             ("5:5", 305.0), ("99-23:59:59.999", 99 * 86400 + 86399.999),
             ("1-03:04", None), ("1:2:3:4", None), ("12:", None), ("abc", None), ("", None),
             ("7", None), ("1.5:00", None), ("00:01:23.", None), ("-1:00", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases] + [(None,)], "t string")
    got = [r[0] for r in df.select(duration_seconds("t")).collect()]
    expected = [v for _, v in cases] + [None]
    assert all((g is None and e is None) or (g is not None and e is not None and abs(g - e) < 1e-6)
               for g, e in zip(got, expected)), got


def test_typed_gpu_billing_by_hand(spark):
    """Only GPU rows stating their count solely as gres/gpu:<type>=N count;
    they are billed nodes x 4 and would be billed N."""
    from fixtures import job_record
    from usagelens.operators.breakdowns import typed_gpu_billing
    from usagelens.sources.tables import JOB_RECORDS_SCHEMA
    rows = [
        job_record("Apr", "1", 3600, "f1", 32, 2, "large-a100", "COMPLETED",
                   "cpu=32,gres/gpu:a100=1,node=2"),               # billed 8, states 1
        job_record("Apr", "2", 1800, "f1", 32, 1, "large-a100", "FAILED",
                   "gres/gpu:a100=2"),                             # billed 4, states 2
        job_record("Apr", "3", 3600, "f1", 32, 1, "large-a100", "COMPLETED",
                   "gres/gpu=2,gres/gpu:a100=2"),                  # plain form: not counted
        job_record("Apr", "4", 3600, "f1", 32, 1, "large-a100", "COMPLETED", None),
        job_record("Apr", "5", 3600, "f1", 32, 1, "large-a100", "COMPLETED",
                   "gres/gpu:a100=x"),                             # no count stated
        job_record("Apr", "6", 3600, "f1", 32, 1, "normal-x86", "COMPLETED",
                   "gres/gpu:a100=3"),                             # not a GPU partition
        job_record("May", "7", None, "f1", 32, 3, "arm-a100", "COMPLETED",
                   "gres/gpu:h100=4"),                             # no run time
    ]
    jobs = enriched_job_rows(spark.createDataFrame(rows, JOB_RECORDS_SCHEMA))
    got = {(r.period, r.Partition): tuple(r)[2:] for r in typed_gpu_billing(jobs).collect()}
    assert got == {
        ("Apr", "large-a100"): (2, 3, 12, (3600 * 8 + 1800 * 4) / 3600, (3600 + 1800 * 2) / 3600,
                                (3600 * 8 + 1800 * 4 - 3600 - 3600) / 3600),
        ("May", "arm-a100"): (1, 4, 12, 0.0, 0.0, 0.0),
    }
