"""Run statistics: wall clocks from driver logs, pairing through the manifest."""
from usagelens.operators.runs import (
    config_speedup, driver_time, read_run_times, run_manifest_audit, run_statistics,
)


def test_published_runtimes_reproduced(spark):
    runs = spark.createDataFrame(
        [("a", 48.53), ("a", 49.33), ("a", 49.27), ("b", 10.0), ("c", None)],
        "config string, wall_clock_s double")
    got = {(r.config, r.measure): r for r in run_statistics(runs, measures=["wall_clock_s"]).collect()}
    a = got[("a", "wall_clock_s")]
    assert a.runs == 3 and round(a.mean, 4) == 49.0433 and round(a.stddev, 4) == 0.4456
    assert got[("b", "wall_clock_s")].stddev == 0.0
    c = got[("c", "wall_clock_s")]
    assert c.runs == 0 and c.mean is None and c.stddev is None


def test_run_times_from_driver_logs(spark):
    # Made-up driver log lines.
    lines = spark.createDataFrame([
        ("run1.out", 1, "INFO starting"),
        ("run1.out", 9, "[METRICS] Total Wall-Clock Runtime: 48.53 seconds"),
        ("run2.out", 3, "[METRICS] Total Wall-Clock Runtime: 10.5 seconds"),
        ("run2.out", 7, "[METRICS] Total Wall-Clock Runtime: n/a seconds"),
        ("run3.out", 1, "no metrics here"),
        ("run4.out", 2, "[METRICS] Total Wall-Clock Runtime: 1.0 seconds"),
        ("run4.out", 5, "[METRICS] Total Wall-Clock Runtime: 2.0 seconds"),
    ], "log_file string, line_no long, line string")
    got = {r.log_file: r.wall_s for r in read_run_times(lines).collect()}
    assert got == {"run1.out": 48.53, "run2.out": 10.5, "run3.out": None, "run4.out": 2.0}


def test_driver_time_clamps_and_keeps_missing(spark):
    manifest = spark.createDataFrame(
        [("a", "app-1", "run1.out"), ("a", "app-1", "run1.out"), ("a", "app-2", "run2.out"),
         ("b", "app-3", "gone.out")], "config string, run_id string, driver_log string")
    times = spark.createDataFrame([("run1.out", 8.0), ("run2.out", 5.0)],
                                  "log_file string, wall_s double")
    metrics = spark.createDataFrame([("app-1", 5.5), ("app-2", 5.5), ("app-3", 1.0)],
                                    "run_id string, task_span_s double")
    got = {r.run_id: r.driver_time_s for r in driver_time(manifest, times, metrics).collect()}
    assert got == {"app-1": 2.5, "app-2": 0.0, "app-3": None}


def test_speedup_over_baseline(spark):
    runs = spark.createDataFrame(
        [("baseline", 73.12), ("fast", 48.0), ("fast", 50.0), ("none", None)],
        "config string, wall_clock_s double")
    got = {r.config: r for r in config_speedup(runs).collect()}
    assert got["baseline"].speedup == 1.0
    assert abs(got["fast"].speedup - 73.12 / 49.0) < 1e-12
    assert got["none"].runs == 0 and got["none"].speedup is None
    no_base = config_speedup(runs.filter("config <> 'baseline'")).collect()
    assert all(r.speedup is None for r in no_base)


def test_manifest_audit(spark):
    manifest = spark.createDataFrame(
        [("a", "app-1", "run1.out"), ("a", "app-1", "run1.out"), ("b", "app-1", "run1.out"),
         ("a", "app-9", "missing.out")], "config string, run_id string, driver_log string")
    events = spark.createDataFrame(
        [("spark-events/app-1", 1, "{}"), ("spark-events/eventlog_v2_app-5/events_1_app-5", 1, "{}")],
        "log_path string, line_no long, line string")
    drivers = spark.createDataFrame([("run1.out", 1, "x")], "log_file string, line_no long, line string")
    got = sorted(tuple(r) for r in run_manifest_audit(manifest, events, drivers).collect())
    assert got == [("app-1", "listed_twice"), ("app-1", "several_configs"),
                   ("app-5", "not_in_manifest"), ("app-9", "no_driver_log"),
                   ("app-9", "no_event_log")]
