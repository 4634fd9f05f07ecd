"""Statistics over measured Spark runs.

Each measured run leaves an event log (stage, task and shuffle figures) and
a driver log whose ``[METRICS]`` line holds its wall-clock time. A manifest
``(config, run_id, driver_log)`` ties the two together and names the
configuration measured, so runs are paired by key, never by list position,
and any number of runs per configuration is summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions.events import TASK_END
from usagelens.functions.events import run_id_of
from usagelens.operators.events import EVENTS_SQL, _RUN_AGG_SQL, run_metrics

# A driver log's wall-clock line, e.g. "[METRICS] Total Wall-Clock Runtime: 48.53 seconds".
METRICS_LINE = r"\[METRICS\] Total Wall-Clock Runtime: ([+-]?(?:\d+(?:\.\d*)?|\.\d+)) seconds"

# Measures summarised per configuration, in report order.
RUN_MEASURES = ("wall_clock_s", "stages", "tasks", "shuffle_read_mb", "shuffle_write_mb",
                "driver_time_s")


def read_run_times(driver_lines: DataFrame) -> DataFrame:
    """Each driver log's wall-clock seconds from its last METRICS line whose
    number parses; NULL for logs without one."""
    value = F.regexp_extract("line", METRICS_LINE, 1).try_cast("double")
    # The substring test comes first, so most lines never reach the regex.
    valid = (F.col("line").contains("[METRICS]") & F.col("line").rlike(METRICS_LINE)
             & value.isNotNull())
    # max_by keeps a fixed-width buffer, so the aggregate stays hash-based.
    latest = F.max_by(F.when(valid, value), F.when(valid, F.col("line_no")))
    return driver_lines.groupBy("log_file").agg(latest.alias("wall_s"))


def attach_run_times(metrics: DataFrame, manifest: DataFrame, times: DataFrame) -> DataFrame:
    """Pair each listed run's metrics with its wall-clock time through the
    manifest's driver log."""
    listed = manifest.select("config", "run_id", "driver_log").distinct()
    figures = [c for c in metrics.columns if c != "run_id"]
    return (listed.join(metrics, "run_id")
            .join(times.withColumnRenamed("log_file", "driver_log"), "driver_log", "left")
            .select("config", "run_id", "driver_log", *figures, "wall_s"))


def driver_seconds(wall, span):
    """max(0, wall - span); NULL when either is NULL, never 0 for a missing
    wall clock."""
    wall = F.col(wall) if isinstance(wall, str) else wall
    span = F.col(span) if isinstance(span, str) else span
    return F.when(wall.isNotNull() & span.isNotNull(), F.greatest(F.lit(0.0), wall - span))


def driver_time(manifest: DataFrame, times: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per listed (run_id, driver_log): wall clock, task span and driver time
    (the time before the first task and after the last)."""
    pairs = manifest.select("run_id", "driver_log").distinct()
    joined = (pairs.join(times.withColumnRenamed("log_file", "driver_log"), "driver_log", "left")
              .join(metrics.select("run_id", "task_span_s"), "run_id", "left"))
    return joined.select("run_id", "driver_log", "wall_s", "task_span_s",
                         driver_seconds("wall_s", "task_span_s").alias("driver_time_s"))


def measured_runs(manifest: DataFrame, event_lines: DataFrame,
                  driver_lines: DataFrame) -> DataFrame:
    """Listed runs that have event-log lines, with the six measures."""
    runs = attach_run_times(run_metrics(event_lines), manifest, read_run_times(driver_lines))
    return runs.select(
        "config", "run_id", "driver_log",
        F.col("wall_s").alias("wall_clock_s"),
        F.col("stages_completed").cast("double").alias("stages"),
        F.col("total_tasks").cast("double").alias("tasks"),
        "shuffle_read_mb", "shuffle_write_mb",
        driver_seconds("wall_s", "task_span_s").alias("driver_time_s"))


def run_statistics(runs: DataFrame, by: str = "config", measures=RUN_MEASURES) -> DataFrame:
    """Mean and sample standard deviation of each measure per configuration,
    over its non-NULL values; the deviation of a single value is 0, and both
    are NULL when there is none."""
    long = runs.unpivot(by, list(measures), "measure", "value")
    n = F.count("value")
    return (long.groupBy(by, "measure")
            .agg(n.alias("runs"), F.avg("value").alias("mean"),
                 F.when(n == 1, F.lit(0.0)).otherwise(F.stddev_samp("value")).alias("stddev")))


def config_speedup(runs: DataFrame, baseline: str = "baseline") -> DataFrame:
    """Mean wall clock of each configuration and its speed-up over the
    baseline configuration's mean.

    The baseline mean is read with a window over the per-configuration rows
    (one row per configuration, however many runs), so the run metrics
    underneath are computed once rather than once more for the baseline."""
    per_config = (runs.groupBy("config")
                  .agg(F.count("wall_clock_s").alias("runs"),
                       F.avg("wall_clock_s").alias("mean_wall_s")))
    baseline_mean = F.max(F.when(F.col("config") == baseline, F.col("mean_wall_s"))) \
        .over(Window.partitionBy())
    return per_config.select("config", "runs", "mean_wall_s",
                             (baseline_mean / F.col("mean_wall_s")).alias("speedup"))


def run_manifest_audit(manifest: DataFrame, event_lines: DataFrame,
                       driver_lines: DataFrame) -> DataFrame:
    """Runs the manifest and the logs disagree on, one row per run and
    problem: no_event_log, no_driver_log, not_in_manifest, listed_twice,
    several_configs.

    Every check is a column of one row per run, built from one scan of each
    table, and the failing checks are exploded into rows."""
    logged = (event_lines.select("log_path").distinct()
              .select(run_id_of("log_path").alias("run_id")).distinct()
              .withColumn("_logged", F.lit(True)))
    driver_logs = (driver_lines.select(F.col("log_file").alias("driver_log")).distinct()
                   .withColumn("_has_driver_log", F.lit(True)))
    entries = (manifest.groupBy("config", "run_id", "driver_log")
               .agg(F.count(F.lit(1)).alias("copies"))
               .join(driver_logs, "driver_log", "left"))
    listed = (entries.groupBy("run_id")
              .agg(F.max("copies").alias("max_copies"),
                   F.countDistinct("config").alias("configs"),
                   F.count(F.when(F.col("_has_driver_log").isNull(), 1)).alias("missing_driver_logs"))
              .withColumn("_listed", F.lit(True)))
    runs = listed.join(logged, "run_id", "full_outer")
    checks = F.array_compact(F.array(
        F.when(F.col("_listed") & F.col("_logged").isNull(), F.lit("no_event_log")),
        F.when(F.col("missing_driver_logs") > 0, F.lit("no_driver_log")),
        F.when(F.col("_listed").isNull(), F.lit("not_in_manifest")),
        F.when(F.col("max_copies") > 1, F.lit("listed_twice")),
        F.when(F.col("configs") > 1, F.lit("several_configs")),
    ))
    return runs.select("run_id", F.explode(checks).alias("kind"))


IDLE_BUCKET_MS = 60_000
JOB_LINE = r"Job (\d+) finished: (.*), took (\d+(?:\.\d+)?(?:[eE][-+]?\d+)?) s"


def run_idle_time(events: DataFrame) -> DataFrame:
    """How long no task ran between a run's first launch and last finish, from
    ``flatten_events`` rows.

    Tasks are first reduced to one row per launch time. What earlier minutes of a run
    still keep busy is worked out from one row per minute, so a long run is
    spread over its minutes instead of being sorted in one place."""
    tasks = (events.where((F.col("event") == TASK_END) & (F.col("finish_ms") > F.col("launch_ms")))
             .groupBy("run_id", "launch_ms").agg(F.max("finish_ms").alias("finish_ms"))
             .withColumn("minute", F.floor(F.col("launch_ms") / IDLE_BUCKET_MS)))
    earlier = Window.partitionBy("run_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (tasks.groupBy("run_id", "minute").agg(F.max("finish_ms").alias("last"))
               .withColumn("busy_until", F.max("last").over(earlier)).drop("last"))
    before = Window.partitionBy("run_id", "minute").orderBy("launch_ms").rowsBetween(Window.unboundedPreceding, -1)
    gap = F.greatest(F.col("launch_ms") - F.greatest(F.max("finish_ms").over(before), F.col("busy_until")), F.lit(0))
    span = F.max("finish_ms") - F.min("launch_ms")
    return (tasks.join(minutes, ["run_id", "minute"]).withColumn("gap", F.coalesce(gap, F.lit(0)))
            .groupBy("run_id").agg(
                (span / 1000.0).alias("span_s"), ((span - F.sum("gap")) / 1000.0).alias("busy_s"),
                (F.sum("gap") / 1000.0).alias("idle_s"), F.count(F.when(F.col("gap") > 0, 1)).alias("gaps"),
                (F.max("gap") / 1000.0).alias("longest_gap_s")))


def call_site_times(manifest: DataFrame, driver_lines: DataFrame) -> DataFrame:
    """Per configuration and code location, how often and how long its Spark jobs ran.
    Of several lines for one job of a log, the last counts."""
    found = driver_lines.where(F.col("line").rlike(JOB_LINE)).select(
        "log_file", "line_no", F.regexp_extract("line", JOB_LINE, 1).cast("decimal(38,0)").alias("job"),
        F.regexp_extract("line", JOB_LINE, 2).alias("call_site"),
        F.regexp_extract("line", JOB_LINE, 3).cast("double").alias("took"))
    jobs = (found.groupBy("log_file", "job").agg(F.max(F.struct("line_no", "call_site", "took")).alias("last"))
            .select(F.col("log_file").alias("driver_log"), "last.call_site", "last.took"))
    sites = (manifest.select("config", "driver_log").distinct().join(jobs, "driver_log")
             .groupBy("config", "call_site", "driver_log").agg(
                 F.count(F.lit(1)).alias("jobs"), F.sum("took").alias("total"), F.max("took").alias("longest"))
             .groupBy("config", "call_site").agg(
                 F.count(F.lit(1)).alias("runs"), F.sum("jobs").alias("jobs"),
                 F.sum("total").alias("total_s"), F.max("longest").alias("max_s")))
    whole = F.sum("total_s").over(Window.partitionBy("config"))
    return sites.withColumn("share", F.try_divide("total_s", whole))


# --- reference SQL -----------------------------------------------------------

_RUN_TIMES_SQL = r"""
timed AS (
  SELECT log_file, line_no,
         TRY_CAST(regexp_extract(line, '\[METRICS\] Total Wall-Clock Runtime: ([+-]?(?:\d+(?:\.\d*)?|\.\d+)) seconds', 1) AS DOUBLE) AS wall
  FROM driver_log_lines
  WHERE regexp_matches(line, '\[METRICS\] Total Wall-Clock Runtime: ([+-]?(?:\d+(?:\.\d*)?|\.\d+)) seconds')
), times AS (
  SELECT f.log_file, (SELECT t.wall FROM timed t WHERE t.log_file = f.log_file AND t.wall IS NOT NULL
                      ORDER BY t.line_no DESC LIMIT 1) AS wall_s
  FROM (SELECT DISTINCT log_file FROM driver_log_lines) f
)"""

READ_RUN_TIMES_SQL = "WITH" + _RUN_TIMES_SQL + "\nSELECT log_file, wall_s FROM times\n"

_METRICS_CTE = EVENTS_SQL + _RUN_AGG_SQL + """,
metrics AS (
  SELECT run_id, stages_completed, total_tasks, read_bytes / 1048576.0 AS shuffle_read_mb,
         written_bytes / 1048576.0 AS shuffle_write_mb,
         CASE WHEN last_finish > 0 THEN (last_finish - first_launch) / 1000.0 ELSE 0.0 END
           AS task_span_s
  FROM agg
),""" + _RUN_TIMES_SQL

DRIVER_TIME_SQL = _METRICS_CTE + """
SELECT p.run_id, p.driver_log, t.wall_s, m.task_span_s,
       CASE WHEN t.wall_s IS NOT NULL AND m.task_span_s IS NOT NULL
            THEN greatest(0.0, t.wall_s - m.task_span_s) END AS driver_time_s
FROM (SELECT DISTINCT run_id, driver_log FROM run_manifest) p
LEFT JOIN times t ON t.log_file = p.driver_log
LEFT JOIN metrics m ON m.run_id = p.run_id
"""

ATTACH_RUN_TIMES_SQL = EVENTS_SQL + _RUN_AGG_SQL + "," + _RUN_TIMES_SQL + """
SELECT p.config, p.run_id, p.driver_log, a.stages_submitted, a.stages_completed,
       a.total_tasks, a.read_bytes / 1048576.0 AS shuffle_read_mb,
       a.legacy_bytes / 1048576.0 AS shuffle_read_legacy_mb,
       a.written_bytes / 1048576.0 AS shuffle_write_mb,
       CASE WHEN a.last_finish > 0 THEN (a.last_finish - a.first_launch) / 1000.0 ELSE 0.0 END
         AS task_span_s,
       t.wall_s
FROM (SELECT DISTINCT config, run_id, driver_log FROM run_manifest) p
JOIN agg a ON a.run_id = p.run_id
LEFT JOIN times t ON t.log_file = p.driver_log
"""

_RUNS_CTE = _METRICS_CTE + """,
runs AS (
  SELECT p.config, p.run_id, t.wall_s AS wall_clock_s,
         CAST(m.stages_completed AS DOUBLE) AS stages, CAST(m.total_tasks AS DOUBLE) AS tasks,
         m.shuffle_read_mb, m.shuffle_write_mb,
         CASE WHEN t.wall_s IS NOT NULL THEN greatest(0.0, t.wall_s - m.task_span_s) END
           AS driver_time_s
  FROM (SELECT DISTINCT config, run_id, driver_log FROM run_manifest) p
  JOIN metrics m ON m.run_id = p.run_id
  LEFT JOIN times t ON t.log_file = p.driver_log
)"""

RUN_STATISTICS_SQL = _RUNS_CTE + """,
long AS (
  UNPIVOT runs ON wall_clock_s, stages, tasks, shuffle_read_mb, shuffle_write_mb, driver_time_s
  INTO NAME measure VALUE value
), all_measures AS (
  SELECT DISTINCT r.config, m.measure
  FROM runs r, (VALUES ('wall_clock_s'), ('stages'), ('tasks'), ('shuffle_read_mb'),
                       ('shuffle_write_mb'), ('driver_time_s')) m(measure)
)
SELECT a.config, a.measure, count(l.value) AS runs, avg(l.value) AS mean,
       CASE WHEN count(l.value) = 1 THEN 0.0 ELSE stddev_samp(l.value) END AS stddev
FROM all_measures a LEFT JOIN long l ON l.config = a.config AND l.measure = a.measure
GROUP BY a.config, a.measure
"""

CONFIG_SPEEDUP_SQL = _RUNS_CTE + """,
per AS (
  SELECT config, count(wall_clock_s) AS runs, avg(wall_clock_s) AS mean_wall_s
  FROM runs GROUP BY config
)
SELECT p.config, p.runs, p.mean_wall_s,
       (SELECT b.mean_wall_s FROM per b WHERE b.config = 'baseline') / p.mean_wall_s AS speedup
FROM per p
"""

RUN_MANIFEST_AUDIT_SQL = r"""
WITH logged AS (
  SELECT DISTINCT CASE WHEN regexp_matches(log_path, '(^|/)eventlog_v2_[^/]+/[^/]+$')
                       THEN regexp_extract(log_path, '(^|/)eventlog_v2_([^/]+)/[^/]+$', 2)
                       ELSE regexp_extract(log_path, '[^/]*$', 0) END AS run_id
  FROM event_log_lines
)
SELECT DISTINCT run_id, kind FROM (
  SELECT run_id, 'no_event_log' AS kind FROM run_manifest
  WHERE run_id NOT IN (SELECT run_id FROM logged)
  UNION ALL
  SELECT run_id, 'no_driver_log' FROM run_manifest
  WHERE driver_log NOT IN (SELECT log_file FROM driver_log_lines)
  UNION ALL
  SELECT run_id, 'not_in_manifest' FROM logged WHERE run_id NOT IN (SELECT run_id FROM run_manifest)
  UNION ALL
  SELECT run_id, 'listed_twice' FROM run_manifest GROUP BY config, run_id, driver_log
  HAVING count(*) > 1
  UNION ALL
  SELECT run_id, 'several_configs' FROM run_manifest GROUP BY run_id
  HAVING count(DISTINCT config) > 1
)
"""
