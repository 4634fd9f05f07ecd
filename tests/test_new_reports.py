"""Reports on grants, users, run times and running applications against plain versions over the stored tables."""
import json
import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import duckdb
import pytest

from fixtures import job_record
from reference import differences
from usagelens.operators import change_points, diagnosis, grants
from usagelens.operators.jobs import enriched_job_rows
from usagelens.plans import jobs as job_reports
from usagelens.plans import report_set
from usagelens.plans import runs as run_reports
from usagelens.sources.tables import JOB_RECORDS_SCHEMA, SCHEMAS
from usagelens.streaming import live_runs

SCALES = ["sf0.001", "odd"]


def table(data_root, scale, name):
    found = duckdb.sql(f"SELECT * FROM read_parquet('{data_root}/{scale}/{name}.parquet')")
    return [dict(zip(found.columns, row)) for row in found.fetchall()]


def job_table(data_root, scale):
    return [r for r in table(data_root, scale, "job_records") if os.path.basename(r["source_file"]).startswith("jobs")]


def utc_day(seconds):
    return datetime.fromtimestamp(seconds, timezone.utc).date()


def test_grants_of_jobs_with_several_accounts(spark):
    jobs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "A"), (1, None), (1, None), (2, "b"), (3, "a"), (4, "a"), (None, "a")],
                                 "JobIDRaw long, Account string")
    times = spark.createDataFrame([(1, 86400), (2, 0), (2, 0), (3, None)], "JobIDRaw long, Submit long")
    first, second = date(1970, 1, 1), date(1970, 1, 2)
    granted = spark.createDataFrame([(7, "a", first, second), (8, "a", second, second), (9, "a", first, first), (10, None, first, second)],
                                    "grant_id long, Account string, valid_from date, valid_to date")
    report = grants.grant_at_submission(jobs, times, granted)
    # the jobs and their times are each shuffled once
    assert report._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(JobIDRaw") == 2
    assert Counter(map(tuple, report.collect())) == {
        (1, "a", second, 7): 1, (1, "a", second, 8): 1, (1, "A", second, None): 1, (1, None, second, None): 1, (2, "b", first, None): 2}


@pytest.mark.parametrize("scale", SCALES)
def test_ledger_equals_charging_row_by_row(spark, data_root, scale):
    submit = {r["JobIDRaw"]: r["Submit"] for r in table(data_root, scale, "job_times")}
    granted = table(data_root, scale, "account_grants")
    left = {g["grant_id"]: max(0, g["granted_hours"] * 3600) for g in granted}
    by_account, paid, jobs, ended = defaultdict(list), Counter(), Counter(), {}
    for g in sorted(granted, key=lambda g: (g["valid_to"], g["grant_id"])):
        by_account[g["Account"]].append(g)
    rows = job_reports.enriched_jobs(spark, f"{data_root}/{scale}").where("billed_seconds > 0").select(
        "JobIDRaw", "Account", "billed_seconds").collect()
    for job_id, account, seconds in sorted(((submit[r[0]], r[0], r[2]), r[1], r[2]) for r in rows if submit.get(r[0]) and r[1]):
        day = utc_day(job_id[0])
        for g in by_account[account]:
            part = min(seconds, left[g["grant_id"]]) if g["valid_from"] <= day <= g["valid_to"] else 0
            if part > 1e-6:
                left[g["grant_id"]] -= part
                seconds -= part
                paid[g["grant_id"]] += part
                jobs[g["grant_id"]] += 1
                if left[g["grant_id"]] <= 1e-6:
                    ended[g["grant_id"]] = day
    expected = [(g["grant_id"], g["Account"], g["granted_hours"], paid[g["grant_id"]] / 3600, jobs[g["grant_id"]],
                 ended.get(g["grant_id"])) for g in granted]
    assert not differences(job_reports.grant_ledger_job(spark, f"{data_root}/{scale}").collect(), expected)


def test_charges_add_up_to_every_row(spark):
    # made up: two jobs of five hours on one day, one grant of seven hours
    records = [job_record("Jan", str(i), 18000, "f1", 1, 1, "x", "COMPLETED", None) for i in (1, 2)] * 2
    jobs = enriched_job_rows(spark.createDataFrame(records[:2], JOB_RECORDS_SCHEMA))
    times = spark.createDataFrame([(1, 100, None, None), (2, 50, None, None)], SCHEMAS["job_times"])
    grant = spark.createDataFrame([(9, "f1", 7.0, date(1970, 1, 1), date(1970, 1, 1))], SCHEMAS["account_grants"])
    charges = grants.grant_charges(jobs, times, grant)
    assert sorted((r.JobIDRaw, r.grant_id or 0, round(r.hours, 6)) for r in charges.collect()) == [(1, 0, 3.0), (1, 9, 2.0), (2, 9, 5.0)]
    assert tuple(grants.grant_ledger(charges, grant).first()) == (9, "f1", 7.0, 7.0, 2, date(1970, 1, 1))


@pytest.mark.parametrize("scale", SCALES)
def test_project_groups_equal_comparing_all_accounts(spark, data_root, scale):
    team = defaultdict(set)
    for r in job_table(data_root, scale):
        if r["Account"] is not None:
            team[r["Account"]] |= {r["User"]} - {None}
    group = {a: a for a in team}
    for a in team:
        for b in team:
            shared = len(team[a] & team[b])
            if shared and 2 * shared >= min(len(team[a]), len(team[b])) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]), key=str.encode)
                group = {k: low if v == high else v for k, v in group.items()}
    members = defaultdict(list)
    for account, first in group.items():
        members[first].append(account)
    expected = [(a, g, len(members[g]), len(set().union(*(team[m] for m in members[g])))) for a, g in group.items()]
    assert not differences(job_reports.project_groups(spark, f"{data_root}/{scale}").collect(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_turnover_equals_sets_of_users(spark, data_root, scale):
    seen = defaultdict(set)
    for r in job_reports.enriched_jobs(spark, f"{data_root}/{scale}").select("month_no", "cluster", "User").distinct().collect():
        seen[r["month_no"], r["cluster"]] |= {r["User"]} - {None}
    expected = [(m, c, len(seen[m, c] - seen[m - 1, c]), len(seen[m, c] & seen[m - 1, c]), len(seen[m - 1, c] - seen[m, c]))
                for m in range(2, 13) for c in ("ARM", "AMD", "GPU")]
    assert sorted(map(tuple, job_reports.user_turnover(spark, f"{data_root}/{scale}").collect())) == sorted(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_rank_is_within_one_hundredth(spark, data_root, scale):
    jobs = {(r["JobIDRaw"], r["Partition"], r["ElapsedRaw"]) for r in job_table(data_root, scale) if None not in (r["JobIDRaw"], r["ElapsedRaw"])}
    elapsed = defaultdict(list)
    for _, partition, seconds in jobs:
        elapsed[partition].append(seconds)
    found = job_reports.run_time_rank(spark, f"{data_root}/{scale}").collect()
    assert {tuple(r)[:3] for r in found} == jobs and len(found) == len(jobs)
    for r in found:
        others = elapsed[r["Partition"]]
        assert r["partition_jobs"] == len(others)
        assert abs(r["rank_share"] - sum(o <= r["ElapsedRaw"] for o in others) / len(others)) <= 0.01


def test_cuts_equal_trying_all(spark):
    def all_cuts(size, least, begin=0):
        yield []
        for cut in range(begin + least, size - least + 1):
            for rest in all_cuts(size, least, cut):
                yield [cut, *rest]

    def price(values, cuts):
        def error(part):
            return sum((v - sum(part) / len(part)) ** 2 for v in part)
        stretches = [values[a:b] for a, b in zip([0, *cuts], [*cuts, len(values)])]
        return round(sum(map(error, stretches)) + len(cuts) * 0.05 * error(values), 9), len(cuts), cuts

    for values in ([1, 1, 9, 9, 9, 1, 1, 1], [5] * 8, [0, 0, 4, 4, 8, 8, 8, 0], [3, 1, 4, 1, 5, 9, 2, 6], [2], [1, 9, 9]):
        ways = [c for c in all_cuts(len(values), 2)] if len(values) >= 4 else [[]]
        assert change_points.best_cuts(values, least=2) == min(ways, key=lambda c: price(values, c))
    days = [("ARM", date(2025, 1, 1) + timedelta(d), 10.0 if d < 40 else 50.0) for d in range(90) if d != 3]
    load = spark.createDataFrame([*days, ("GPU", date(2025, 1, 1), 7.0)], "cluster string, day date, node_hours double")
    assert [tuple(r) for r in change_points.load_change_points(load).collect()] == [("ARM", date(2025, 2, 10), 9.75, 50.0)]


@pytest.mark.parametrize("scale", SCALES)
def test_log_patterns_equal_plain_rule(spark, data_root, scale):
    lines = table(data_root, scale, "driver_log_lines")
    ended = {r["log_file"] for r in run_reports.read_run_times(spark, f"{data_root}/{scale}").where("wall_s IS NOT NULL").collect()}
    counts, logs, examples = Counter(), defaultdict(set), defaultdict(set)
    for r in lines:
        words = [w for w in r["line"].replace("\t", " ").split(" ") if w]
        pattern = " ".join("*" if any(c in "0123456789" for c in w) else w for w in words)
        if words:
            counts[pattern] += 1
            logs[pattern].add(r["log_file"])
            examples[pattern].add(r["line"])
    found = run_reports.driver_log_patterns(spark, f"{data_root}/{scale}").collect()
    assert sorted(tuple(r)[:4] for r in found) == sorted((p, n, len(logs[p]), len(logs[p] - ended)) for p, n in counts.items())
    assert all(r["example"] in examples[r["pattern"]] for r in found)


def events_of(data_root, scale):
    for r in table(data_root, scale, "event_log_lines"):
        try:
            event = json.loads(r["line"])
        except ValueError:
            continue
        if isinstance(event, dict):
            *folders, name = r["log_path"].split("/")
            yield folders[-1][12:] if folders and folders[-1].startswith("eventlog_v2_") else name, event


@pytest.mark.parametrize("scale", [*SCALES, "sf0.01"])
def test_settings_equal_plain_rule(spark, data_root, scale):
    settings = defaultdict(lambda: defaultdict(set))
    for run, event in events_of(data_root, scale):
        if event.get("Event") == diagnosis.ENVIRONMENT_UPDATE:
            settings[run]
            for name, value in event["Spark Properties"].items():
                settings[run][name].add(value)
    runs = {(r["config"], r["run_id"]) for r in table(data_root, scale, "run_manifest") if r["run_id"] in settings}
    counts = Counter()
    for name in {n for _, run in runs for n in settings[run]}:
        for config, run in runs:
            counts.update((name, config, value) for value in settings[run].get(name, {None}))
    expected = []
    for (name, config, value), n in counts.items():
        values = {(c, v) for m, c, v in counts if m == name}
        if len({v for _, v in values}) > 1:
            expected.append((name, config, value, n, sum(c == config for c, _ in values) == 1))
    assert not differences(run_reports.setting_differences(spark, f"{data_root}/{scale}").collect(), expected)


def plain_live_reports(events):
    last, ended, opened, closed, tasks = {}, set(), defaultdict(set), defaultdict(set), {}
    for run, e in events:
        task, stage, kind = e.get("Task Info") or {}, e.get("Stage Info") or {}, e.get("Event")
        times = [e.get(k) for k in ("Timestamp", "Submission Time", "Completion Time")]
        times += [info.get(k) for info in (task, stage) for k in ("Launch Time", "Finish Time", "Submission Time", "Completion Time")]
        times = [t for t in times if isinstance(t, int)]
        if times:
            last[run] = max(last.get(run, 0), *times)
        if kind == "SparkListenerApplicationEnd":
            ended.add(run)
        for name, number in (("Job", e.get("Job ID")), ("Task", task.get("Task ID"))):
            if number is not None and kind == f"SparkListener{name}Start":
                opened[run].add((name, number))
                if name == "Task":
                    tasks[run, number] = (e.get("Stage ID"), task.get("Launch Time"), task.get("Executor ID"), task.get("Host"))
            if number is not None and kind == f"SparkListener{name}End":
                closed[run].add((name, number))
    left = {run: opened[run] - closed[run] for run in opened}
    latest = max(last.values(), default=0)
    stalled = [(run, t, (latest - t) / 1000, *(sum(kind == k for kind, _ in left.get(run, ())) for k in ("Job", "Task")))
               for run, t in last.items() if run not in ended and latest - t >= 600_000]
    return stalled, [(run, n, *tasks[run, n], run in ended) for run in left for kind, n in left[run] if kind == "Task"]


@pytest.mark.parametrize("scale", [*SCALES, "sf0.01"])
def test_live_reports_equal_plain_rule(spark, data_root, scale):
    stalled, unended = plain_live_reports(events_of(data_root, scale))
    assert not differences(live_runs.stalled_runs_job(spark, f"{data_root}/{scale}").collect(), stalled)
    assert not differences(live_runs.unended_tasks_job(spark, f"{data_root}/{scale}").collect(), unended)


def test_live_reports_follow_the_stream(spark, scratch):
    def event(kind, **fields):
        return json.dumps({"Event": f"SparkListener{kind}", **fields})

    def task(number, time):
        return {"Stage ID": 4, "Task Info": {"Task ID": number, "Launch Time": time, "Executor ID": "1", "Host": "node7"}}

    def deliver(*lines):
        rows = [(f"spark-events/{run}", i, line) for i, (run, line) in enumerate(lines)]
        spark.createDataFrame(rows, SCHEMAS["event_log_lines"]).coalesce(1).write.mode("append").parquet(f"{scratch}/inbox")
        live_runs.start_run_facts_stream(spark, f"{scratch}/inbox", f"{scratch}/facts", f"{scratch}/checkpoint").awaitTermination()
        facts = live_runs.read_run_facts(spark, f"{scratch}/facts")
        return ([tuple(r)[0::2] for r in live_runs.stalled_runs(facts).collect()],
                sorted(tuple(r) for r in live_runs.unended_tasks(facts).collect()))

    # made up: run a falls silent, speaks again and ends; the end of its task 2 arrives before the start
    hanging = ("a", 1, 4, 1000, "1", "node7")
    assert deliver(("a", event("JobStart", **{"Job ID": 0, "Submission Time": 900})), ("a", event("TaskStart", **task(1, 1000))),
                   ("a", event("TaskEnd", **task(2, 1000))), ("a", "{cut")) == ([], [(*hanging, False)])
    assert deliver(("b", event("TaskStart", **task(1, 700_000))), ("a", event("TaskStart", **task(2, 1000))))[0] == [("a", 699.0, 1)]
    assert deliver(("a", event("JobEnd", **{"Job ID": 0, "Completion Time": 650_000})))[0] == []
    assert deliver(("a", event("ApplicationEnd", Timestamp=651_000)), ("a", event("TaskStart", **task(1, 1000))))[1] == [
        (*hanging, True), ("b", 1, 4, 700_000, "1", "node7", False)]


@pytest.mark.parametrize("scale", SCALES)
def test_report_set_agrees_and_reads_the_exports_once(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    totals = {r["report"]: r for r in report_set.report_set_job(spark, data_dir).collect()}
    assert list(totals) == list(report_set.REPORTS)
    rows = len(job_table(data_root, scale))
    whole = [r for name, r in totals.items() if name not in ("usage_report", "account_usage_report")]
    assert {r["jobs"] for r in whole} == {rows}
    hours = [r["hours"] for r in whole if r["report"] != "partition_outcomes"]
    assert totals["partition_outcomes"]["hours"] is None and max(hours) - min(hours) < 1e-6 * max(hours)
    for name, single in (("user_usage", job_reports.user_usage), ("usage_report", job_reports.usage_report)):
        assert not differences(report_set.read_report(spark, data_dir, name).collect(), single(spark, data_dir).collect())
