"""Spark event logs as run statistics.

Input is a line table ``(log_path, line_no, line)``: the stored log lines or
``sources.logs.read_event_logs`` over raw files. A run is named after its
file, or after its ``eventlog_v2_<run>`` folder when the log is rolled into
numbered files, so all parts of a run count together.

A line is an event when it is one JSON object; other lines (blank, cut off
at the end of a log, arrays, text) are skipped, never an error. Everything
per run is one grouped aggregate over all lines of the run, so runs without
any stage or task still get a row, and a long run is pre-reduced inside each
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions.events import (
    METRIC_EVENTS, STAGE_COMPLETED, STAGE_SUBMITTED, TASK_END, TASK_STAGE_SCHEMA, event_fields,
    has_text_event, parse_event, run_id_of,
)

MB = 1024 * 1024
KB = 1024


def might_be(kinds, line: Column | None = None) -> Column:
    """True for lines that can hold an event of one of ``kinds``: the kind's
    name appears literally, or the line has a JSON escape that could spell it."""
    line = F.col("line") if line is None else line
    test = line.contains("\\u")
    for kind in kinds:
        test = test | line.contains(kind)
    return test


def parsed_once(parsed: Column) -> Column:
    """``parsed`` as a generated column: one row per input row, always (a
    one-element array, NULL element included).

    Used where rows are filtered on parsed fields and the parsed fields are
    then projected: filters on a generated column stay above the generator,
    so the optimizer cannot copy the JSON parse into a filter pushed below
    the projection, which would parse every kept line twice. Aggregates over
    all lines need no such guard (one operator evaluates a repeated
    expression once), and the generator would only add work there."""
    return F.explode(F.array(parsed))


def parse_event_lines(lines: DataFrame, kinds=None, filtered: bool = False) -> DataFrame:
    """Lines with ``run_id``, ``is_event``, ``event`` (the Event field of
    events, NULL otherwise) and the flat metric fields.

    With ``kinds`` given, only lines that can hold those kinds are parsed (a
    cheap substring test skips environment dumps, task starts and the like);
    other lines keep their run but carry no event. ``filtered=True`` guards
    the parse for callers that filter on parsed fields (``parsed_once``)."""
    parsed = parse_event(F.col("line"))
    if kinds:
        parsed = F.when(might_be(kinds), parsed)
    staged = lines.select("log_path", "line_no", "line",
                          (parsed_once(parsed) if filtered else parsed).alias("_ev"))
    event_ok = F.col("_ev").isNotNull()
    fields = event_fields(F.col("_ev"))
    return staged.select(
        run_id_of("log_path").alias("run_id"), "log_path", "line_no", "line",
        event_ok.alias("is_event"),
        F.when(event_ok, F.col("_ev")["Event"]).alias("event"),
        *[c.alias(n) for n, c in fields.items()])


def select_events(events: DataFrame, kinds=METRIC_EVENTS) -> DataFrame:
    """Events of the listed kinds; everything else is ignored."""
    return events.filter(F.col("event").isin(list(kinds)))


def flatten_events(lines: DataFrame) -> DataFrame:
    """One flat row per stage-submitted, stage-completed and task-end event:
    counters default to 0, times to NULL; a line present twice counts twice."""
    return (select_events(parse_event_lines(lines, METRIC_EVENTS, filtered=True))
            .select("run_id", "log_path", "line_no", "event", "num_tasks", "launch_ms",
                    "finish_ms", "local_bytes", "remote_bytes", "legacy_bytes",
                    "written_bytes"))


def _is(kind: str) -> Column:
    return F.col("event") == kind


def run_aggregates(lines: DataFrame) -> DataFrame:
    """Raw per-run totals in one pass: stage counts, submitted tasks, shuffle
    bytes over task ends, and first launch / last finish of task ends."""
    parsed = parse_event_lines(lines, METRIC_EVENTS)
    task_end = _is(TASK_END)
    zero = F.lit(0).cast("bigint")

    def total(value: Column, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, value)), zero)

    return parsed.groupBy("run_id").agg(
        F.count(F.when(_is(STAGE_SUBMITTED), 1)).alias("stages_submitted"),
        F.count(F.when(_is(STAGE_COMPLETED), 1)).alias("stages_completed"),
        total(F.col("num_tasks"), _is(STAGE_SUBMITTED)).alias("total_tasks"),
        total(F.col("local_bytes") + F.col("remote_bytes"), task_end).alias("read_bytes"),
        total(F.col("legacy_bytes"), task_end).alias("legacy_read_bytes"),
        total(F.col("written_bytes"), task_end).alias("written_bytes"),
        F.min(F.when(task_end, F.col("launch_ms"))).alias("first_launch_ms"),
        F.max(F.when(task_end, F.col("finish_ms"))).alias("last_finish_ms"),
    )


def _span(zero_when_idle: bool) -> Column:
    span = (F.col("last_finish_ms") - F.col("first_launch_ms")) / 1000.0
    idle = F.lit(0.0) if zero_when_idle else F.lit(None).cast("double")
    return F.when(F.col("last_finish_ms") > 0, span).otherwise(idle)


def run_metrics(lines: DataFrame) -> DataFrame:
    """Per run: stages submitted and completed (retries included), tasks of
    submitted stages, shuffle MB read (local + remote), read as the legacy
    'Total Bytes Read' field, and written, and the task span in seconds (0
    when no task finished)."""
    agg = run_aggregates(lines)
    return agg.select(
        "run_id", "stages_submitted", "stages_completed", "total_tasks",
        (F.col("read_bytes") / MB).alias("shuffle_read_mb"),
        (F.col("legacy_read_bytes") / MB).alias("shuffle_read_legacy_mb"),
        (F.col("written_bytes") / MB).alias("shuffle_write_mb"),
        _span(zero_when_idle=True).alias("task_span_s"))


def event_log_metrics(lines: DataFrame) -> DataFrame:
    """Per run, the figures of a per-log parser report: stage counts, tasks,
    shuffle KB read (legacy 'Total Bytes Read') and written, and the task
    span (NULL when no task finished)."""
    agg = run_aggregates(lines)
    return agg.select(
        "run_id", "stages_submitted", "stages_completed", "total_tasks",
        (F.col("legacy_read_bytes") / KB).alias("shuffle_read_kb"),
        (F.col("written_bytes") / KB).alias("shuffle_write_kb"),
        _span(zero_when_idle=False).alias("task_span_s"))


def stage_counts(lines: DataFrame) -> DataFrame:
    """Stages submitted and completed per run (events counted, so retried
    and failed stages count)."""
    return run_aggregates(lines).select("run_id", "stages_submitted", "stages_completed")


def task_totals(lines: DataFrame) -> DataFrame:
    """Tasks of submitted stages per run (not a count of task-end events)."""
    return run_aggregates(lines).select("run_id", "total_tasks")


def shuffle_read(lines: DataFrame, unit: int = MB) -> DataFrame:
    """Shuffle bytes read per run (local + remote), in ``unit`` bytes."""
    return run_aggregates(lines).select(
        "run_id", (F.col("read_bytes") / unit).alias("shuffle_read"))


def shuffle_write(lines: DataFrame, unit: int = MB) -> DataFrame:
    """Shuffle bytes written per run, in ``unit`` bytes."""
    return run_aggregates(lines).select(
        "run_id", (F.col("written_bytes") / unit).alias("shuffle_write"))


def task_span(lines: DataFrame) -> DataFrame:
    """Seconds from the first task launch to the last task finish, idle gaps
    included; 0 when no task finished."""
    return run_aggregates(lines).select("run_id", _span(True).alias("task_span_s"))


# Sketch accuracy of per-run and per-stage task quantiles: rank error at most
# tasks / 1000. There is one sketch per run or stage, and a sketch's size
# grows with its accuracy, so this stays well inside a 1 % rank tolerance
# without costing memory per group that a finer sketch would.
GROUP_QUANTILE_ACCURACY = 1000


def task_duration_quantiles(lines: DataFrame,
                            accuracy: int = GROUP_QUANTILE_ACCURACY) -> DataFrame:
    """Per run, approximate median and 95th percentile task duration (rank
    error at most tasks / accuracy) with the exact count and longest task."""
    duration = F.col("finish_ms") - F.col("launch_ms")
    tasks = (flatten_events(lines)
             .filter(_is(TASK_END) & F.col("launch_ms").isNotNull()
                     & F.col("finish_ms").isNotNull()
                     & (F.col("finish_ms") >= F.col("launch_ms")))
             .select("run_id", duration.alias("duration_ms")))
    q = F.percentile_approx("duration_ms", [0.5, 0.95], accuracy)
    return (tasks.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("tasks"), q.alias("q"),
                 F.max("duration_ms").alias("max_ms"))
            .select("run_id", "tasks", F.col("q")[0].cast("bigint").alias("p50_ms"),
                    F.col("q")[1].cast("bigint").alias("p95_ms"), "max_ms"))


def stage_task_durations(lines: DataFrame) -> DataFrame:
    """``(run_id, stage_id, duration_ms)`` of every finished task end whose
    stage is known. Only lines naming a task end are parsed."""
    ev = F.col("_ev")
    launch, finish = ev["Task Info"]["Launch Time"], ev["Task Info"]["Finish Time"]
    return (lines.filter(might_be([TASK_END]))
            .select("log_path", parsed_once(parse_event(F.col("line"), TASK_STAGE_SCHEMA))
                    .alias("_ev"))
            .select(run_id_of("log_path").alias("run_id"), ev["Event"].alias("event"),
                    ev["Stage ID"].alias("stage_id"), launch.alias("launch_ms"),
                    finish.alias("finish_ms"))
            .filter(_is(TASK_END) & F.col("stage_id").isNotNull()
                    & F.col("launch_ms").isNotNull() & F.col("finish_ms").isNotNull()
                    & (F.col("finish_ms") >= F.col("launch_ms")))
            .select("run_id", "stage_id",
                    (F.col("finish_ms") - F.col("launch_ms")).alias("duration_ms")))


def stage_skew_report(lines: DataFrame, accuracy: int = GROUP_QUANTILE_ACCURACY) -> DataFrame:
    """Per run and stage: finished tasks, approximate median task duration
    (rank error at most tasks / accuracy), the exact longest task, total task
    time, and the longest task over the median (NULL when the median is 0):
    a stage whose ratio is far above 1 waits on a few slow or skewed tasks.

    The median comes from a mergeable sketch, so a stage with millions of
    tasks is reduced inside each task before the shuffle; no stage's
    durations are ever gathered in one place."""
    median = F.percentile_approx("duration_ms", 0.5, accuracy)
    return (stage_task_durations(lines).groupBy("run_id", "stage_id")
            .agg(F.count(F.lit(1)).alias("tasks"), median.cast("bigint").alias("median_ms"),
                 F.max("duration_ms").alias("max_ms"), F.sum("duration_ms").alias("total_ms"))
            .withColumn("skew_ratio", F.when(F.col("median_ms") > 0,
                                             F.col("max_ms") / F.col("median_ms"))))


def _usable(parsed: DataFrame) -> Column:
    # The narrow parse renders other JSON types as text, so the type is checked.
    return F.col("is_event") & F.col("event").isNotNull() & has_text_event(F.col("line"), F.col("event"))


def bad_event_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not usable events (blank, cut off, not an object, or
    without a string Event), kept with their path and line number."""
    parsed = parse_event_lines(lines)
    return (parsed.filter(~_usable(parsed))
            .select("run_id", "log_path", "line_no", "line"))


def event_log_quarantine(lines: DataFrame) -> DataFrame:
    """Per event-log file: lines, usable events, bad lines, and whether the
    last line (highest line_no) is bad, as in a log cut off while written."""
    parsed = parse_event_lines(lines)
    usable = _usable(parsed)
    last_bad = F.max_by(~usable, F.col("line_no"))
    return (parsed.groupBy("log_path")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(usable, 1)).alias("events"),
                 last_bad.alias("truncated"))
            .select("log_path", run_id_of("log_path").alias("run_id"), "lines", "events",
                    (F.col("lines") - F.col("events")).alias("bad_lines"), "truncated"))


def quarantine_summary(lines: DataFrame, bad: DataFrame) -> DataFrame:
    """``event_log_quarantine`` from the lines and their already found bad
    lines (``bad_event_lines`` output, often written as a table): line counts
    and each file's last line number need no parsing, and the bad lines are
    few, so the lines are parsed only once in all. A file is truncated when
    its highest bad line number is its highest line number (rows that share
    a line number are copies, so they are bad or good together)."""
    per_file = (lines.groupBy("log_path")
                .agg(F.count(F.lit(1)).alias("lines"), F.max("line_no").alias("_last")))
    bad_per_file = (bad.groupBy("log_path")
                    .agg(F.count(F.lit(1)).alias("_bad"), F.max("line_no").alias("_last_bad")))
    bad_lines = F.coalesce(F.col("_bad"), F.lit(0).cast("bigint"))
    return (per_file.join(bad_per_file, "log_path", "left")
            .select("log_path", run_id_of("log_path").alias("run_id"), "lines",
                    (F.col("lines") - bad_lines).alias("events"), bad_lines.alias("bad_lines"),
                    F.coalesce(F.col("_last_bad") == F.col("_last"), F.lit(False))
                    .alias("truncated")))


# --- reference SQL -----------------------------------------------------------
# EVENTS_SQL is the shared prefix: every line as "ev" with its parsed fields.

EVENTS_SQL = r"""
WITH lines AS (
  SELECT log_path, line_no, line,
    CASE WHEN regexp_matches(log_path, '(^|/)eventlog_v2_[^/]+/[^/]+$')
         THEN regexp_extract(log_path, '(^|/)eventlog_v2_([^/]+)/[^/]+$', 2)
         ELSE regexp_extract(log_path, '[^/]*$', 0) END AS run_id,
    CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS obj
  FROM event_log_lines
), ev AS (
  SELECT run_id, log_path, line_no, line, obj IS NOT NULL AS is_event,
    CASE WHEN json_type(obj, '$.Event') = 'VARCHAR' THEN obj ->> '$.Event' END AS event,
    coalesce(TRY_CAST(obj ->> '$."Stage Info"."Number of Tasks"' AS BIGINT), 0) AS num_tasks,
    TRY_CAST(obj ->> '$."Task Info"."Launch Time"' AS BIGINT) AS launch_ms,
    TRY_CAST(obj ->> '$."Task Info"."Finish Time"' AS BIGINT) AS finish_ms,
    coalesce(TRY_CAST(obj ->> '$."Task Metrics"."Shuffle Read Metrics"."Local Bytes Read"'
                      AS BIGINT), 0) AS local_bytes,
    coalesce(TRY_CAST(obj ->> '$."Task Metrics"."Shuffle Read Metrics"."Remote Bytes Read"'
                      AS BIGINT), 0) AS remote_bytes,
    coalesce(TRY_CAST(obj ->> '$."Task Metrics"."Shuffle Read Metrics"."Total Bytes Read"'
                      AS BIGINT), 0) AS legacy_bytes,
    coalesce(TRY_CAST(obj ->> '$."Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"'
                      AS BIGINT), 0) AS written_bytes
  FROM lines
)
"""

FLATTEN_EVENTS_SQL = EVENTS_SQL + """
SELECT run_id, log_path, line_no, event, num_tasks, launch_ms, finish_ms, local_bytes,
       remote_bytes, legacy_bytes, written_bytes
FROM ev WHERE event IN ('SparkListenerStageSubmitted', 'SparkListenerStageCompleted',
                        'SparkListenerTaskEnd')
"""

_RUN_AGG_SQL = """,
agg AS (
  SELECT run_id,
    count(CASE WHEN event = 'SparkListenerStageSubmitted' THEN 1 END) AS stages_submitted,
    count(CASE WHEN event = 'SparkListenerStageCompleted' THEN 1 END) AS stages_completed,
    CAST(coalesce(sum(CASE WHEN event = 'SparkListenerStageSubmitted' THEN num_tasks END), 0)
         AS BIGINT) AS total_tasks,
    coalesce(sum(CASE WHEN event = 'SparkListenerTaskEnd' THEN local_bytes + remote_bytes END), 0)
      AS read_bytes,
    coalesce(sum(CASE WHEN event = 'SparkListenerTaskEnd' THEN legacy_bytes END), 0) AS legacy_bytes,
    coalesce(sum(CASE WHEN event = 'SparkListenerTaskEnd' THEN written_bytes END), 0) AS written_bytes,
    min(CASE WHEN event = 'SparkListenerTaskEnd' THEN launch_ms END) AS first_launch,
    max(CASE WHEN event = 'SparkListenerTaskEnd' THEN finish_ms END) AS last_finish
  FROM ev GROUP BY run_id
)
"""

RUN_METRICS_SQL = EVENTS_SQL + _RUN_AGG_SQL + """
SELECT run_id, stages_submitted, stages_completed, total_tasks,
       read_bytes / 1048576.0 AS shuffle_read_mb, legacy_bytes / 1048576.0 AS shuffle_read_legacy_mb,
       written_bytes / 1048576.0 AS shuffle_write_mb,
       CASE WHEN last_finish > 0 THEN (last_finish - first_launch) / 1000.0 ELSE 0.0 END
         AS task_span_s
FROM agg
"""

EVENT_LOG_METRICS_SQL = EVENTS_SQL + _RUN_AGG_SQL + """
SELECT run_id, stages_submitted, stages_completed, total_tasks,
       legacy_bytes / 1024.0 AS shuffle_read_kb, written_bytes / 1024.0 AS shuffle_write_kb,
       CASE WHEN last_finish > 0 THEN (last_finish - first_launch) / 1000.0 END AS task_span_s
FROM agg
"""

EVENT_LOG_QUARANTINE_SQL = EVENTS_SQL + """,
marked AS (SELECT *, NOT (is_event AND event IS NOT NULL) AS bad FROM ev)
SELECT log_path, any_value(run_id) AS run_id, count(*) AS lines,
       count(CASE WHEN NOT bad THEN 1 END) AS events,
       count(CASE WHEN bad THEN 1 END) AS bad_lines,
       arg_max(bad, line_no) AS truncated
FROM marked GROUP BY log_path
"""

STAGE_COUNTS_SQL = EVENTS_SQL + _RUN_AGG_SQL + """
SELECT run_id, stages_submitted, stages_completed FROM agg
"""

TASK_TOTALS_SQL = EVENTS_SQL + _RUN_AGG_SQL + """
SELECT run_id, total_tasks FROM agg
"""

TASK_SPAN_SQL = EVENTS_SQL + _RUN_AGG_SQL + """
SELECT run_id, CASE WHEN last_finish > 0 THEN (last_finish - first_launch) / 1000.0 ELSE 0.0 END
  AS task_span_s
FROM agg
"""

SHUFFLE_READ_SQL = EVENTS_SQL + _RUN_AGG_SQL + """
SELECT run_id, read_bytes / 1048576.0 AS shuffle_read FROM agg
"""

SHUFFLE_WRITE_SQL = EVENTS_SQL + _RUN_AGG_SQL + """
SELECT run_id, written_bytes / 1048576.0 AS shuffle_write FROM agg
"""
