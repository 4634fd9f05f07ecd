"""Hand-worked queue waits, daily load, allocation use, idle time and call sites."""
import datetime as dt
import random
from collections import Counter, defaultdict

from usagelens.operators import capacity, runs


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_queue_wait(spark):
    jobs = spark.createDataFrame([(4, "ARM", 1), (4, "ARM", 2), (4, "ARM", 2), (4, "GPU", 9), (None, "ARM", 1)],
                                 "month_no int, cluster string, JobIDRaw long")
    times = spark.createDataFrame([(1, 0, 10, 50), (2, 0, 40, None), (9, 5, None, None)],
                                  "JobIDRaw long, Submit long, Start long, End long")
    assert rows(capacity.cluster_queue_wait(jobs, times)) == {
        (4, "ARM", 3, 3, 30.0, 40, 40, 40), (4, "GPU", 1, 0, None, None, None, None)}


def test_daily_load_cuts_jobs_at_midnight(spark):
    day = 86400
    jobs = spark.createDataFrame([(1, "GPU", 2), (1, "GPU", 3), (2, "GPU", 10), (3, "GPU", 5), (4, "GPU", None)],
                                 "JobIDRaw long, cluster string, NNodes long")
    times = spark.createDataFrame([(1, 0, day - 3600, day + 7200), (2, 0, day, day + 3600), (3, 0, day + 3600, day + 7200),
                                   (4, 0, 1, 2)], "JobIDRaw long, Submit long, Start long, End long")
    found = {r.day: tuple(r)[2:5] for r in capacity.daily_cluster_load(jobs, times).collect()}
    assert found == {dt.date(1970, 1, 1): (1, 3.0, 3), dt.date(1970, 1, 2): (3, 21.0, 13)}


def test_daily_load_equals_counting_every_second(spark):
    rng, day = random.Random(4), 86400
    jobs = [(rng.choice([None, *range(60)]), rng.choice(["ARM", "GPU"]), rng.choice([None, 0, 1, 2, 7])) for _ in range(150)]
    starts = [rng.choice([-day, -5000, 0, 3599, 3600, day - 1, day, rng.randrange(2 * day)]) for _ in range(60)]
    times = [(i, 0, start, start + rng.choice([-1, 0, 1, 3600, day, rng.randrange(2 * day)])) for i, start in enumerate(starts)]
    times += times[:9] + [(10, 0, None, 5), (11, 0, 5, None)]   # repeated times count each time
    most = {}
    for job_id, cluster, nodes in jobs:
        most[job_id, cluster] = max(nodes or 0, most.get((job_id, cluster), 0))
    in_use, count = Counter(), Counter()
    for (job_id, cluster), nodes in most.items():
        for start, end in [t[2:] for t in times if t[0] == job_id and nodes and None not in t]:
            in_use.update({(cluster, second): nodes for second in range(start, end)})
            count.update({(cluster, d) for d in range(start // day, (end - 1) // day + 1) if end > start})
    by_day = defaultdict(list)
    for (cluster, at), nodes in in_use.items():
        by_day[cluster, at // day].append(nodes)
    report = capacity.daily_cluster_load(
        spark.createDataFrame(jobs, "JobIDRaw long, cluster string, NNodes long"),
        spark.createDataFrame(times, "JobIDRaw long, Submit long, Start long, End long"))
    # jobs, their times, the changes by hour and the hours by day are each shuffled once
    assert report._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 4
    assert {((r.cluster, (r.day - dt.date(1970, 1, 1)).days), r.jobs, round(r.node_hours * 3600), r.peak_nodes)
            for r in report.collect()} == {(k, count[k], sum(v), max(v)) for k, v in by_day.items()}


def test_allocation_use_starts_with_the_earliest_grant_in_force(spark):
    jobs = spark.createDataFrame([("a", m, 3600) for m in (1, 2, 3, 4)] + [("b", 1, 3600)],
                                 "Account string, month_no int, billed_seconds long")
    grants = spark.createDataFrame(
        [(1, "a", 10.0, dt.date(2025, 2, 20), dt.date(2025, 3, 5)), (2, "a", 5.0, dt.date(2025, 3, 1), dt.date(2025, 4, 1))],
        "grant_id long, Account string, granted_hours double, valid_from date, valid_to date")
    assert rows(capacity.allocation_burn(jobs, grants)) == {
        ("a", 2, 10.0, 1.0, 1.0, 0.1), ("a", 3, 15.0, 1.0, 2.0, 2 / 15), ("a", 4, 5.0, 1.0, 2.0, 0.4)}


def test_idle_time_across_minutes(spark):
    tasks = [("r", 0, 130_000), ("r", 10, 20), ("r", 61_000, 62_000), ("r", 131_000, 132_000), ("r", 131_000, 132_000),
             ("r", 200_000, 201_000), ("r", 5, 5)]
    events = spark.createDataFrame([(r, "SparkListenerTaskEnd", a, b) for r, a, b in tasks],
                                   "run_id string, event string, launch_ms long, finish_ms long")
    assert rows(runs.run_idle_time(events)) == {("r", 201.0, 132.0, 69.0, 2, 68.0)}


def test_call_sites(spark):
    lines = [("l1", 1, "INFO Job 0 finished: collect at a.py:1, took 2.0 s"), ("l1", 2, "Job 0 finished: collect at a.py:1, took 3.0 s"),
             ("l1", 3, "Job 1 finished: save at b.py:2, took 1.0 s"), ("l2", 1, "Job 0 finished: save at b.py:2, took 1.5 s")]
    found = runs.call_site_times(
        spark.createDataFrame([("base", "l1"), ("base", "l1"), ("base", "l2")], "config string, driver_log string"),
        spark.createDataFrame(lines, "log_file string, line_no long, line string"))
    assert rows(found) == {("base", "collect at a.py:1", 1, 1, 3.0, 3.0, 3 / 5.5), ("base", "save at b.py:2", 2, 2, 2.5, 1.5, 2.5 / 5.5)}
