"""What running Spark applications are doing, while their event logs still arrive.

Every batch of lines is reduced to facts, one row for each run, job and task it mentions: whether it started and
ended, and when it was last heard of. A batch's facts are written under the batch's number, so a batch that is repeated
after a stop replaces itself. Facts only ever add up: they can arrive in any order, a late end still counts, and
repeated lines change nothing. The reports read the facts so far, at any moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from usagelens.functions.events import parse_event, run_id_of
from usagelens.operators.events import parsed_once
from usagelens.streaming.reports import FILES_PER_BATCH, file_stream, stream_home

SILENT_S = 600
_L, _S = T.LongType(), T.StringType()
_TIMES = ("Launch Time", "Finish Time", "Submission Time", "Completion Time")


def _struct(fields: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


_LIVE_SCHEMA = _struct({
    "Event": _S, "Timestamp": _L, "Submission Time": _L, "Completion Time": _L, "Job ID": _L, "Stage ID": _L,
    "Task Info": _struct({"Task ID": _L, "Executor ID": _S, "Host": _S, **dict.fromkeys(_TIMES, _L)}),
    "Stage Info": _struct(dict.fromkeys(_TIMES, _L))})

#: kind is run, job or task; id is NULL for a run.
FACTS_SCHEMA = _struct({
    "run_id": _S, "kind": _S, "id": _L, "started": T.BooleanType(), "ended": T.BooleanType(), "last_ms": _L,
    "stage_id": _L, "launch_ms": _L, "executor_id": _S, "host": _S})


def _combined(facts: DataFrame) -> DataFrame:
    """One row for each run, job and task."""
    return facts.groupBy("run_id", "kind", "id").agg(
        *[F.max(c).alias(c) for c in ("started", "ended", "last_ms")],
        *[F.min(c).alias(c) for c in ("stage_id", "launch_ms", "executor_id", "host")])


def run_facts(lines: DataFrame) -> DataFrame:
    """The facts that event-log lines state. Lines that are not JSON objects state none."""
    event = F.col("_event")
    task, stage = event["Task Info"], event["Stage Info"]
    last = F.greatest(event["Timestamp"], event["Submission Time"], event["Completion Time"],
                      *[info[time] for info in (task, stage) for time in _TIMES])

    def is_event(name: str) -> Column:
        return F.coalesce(event["Event"] == f"SparkListener{name}", F.lit(False))

    def fact(kind: str, number: Column, started: Column, ended: Column) -> Column:
        starting = (lambda c: F.when(started, c)) if kind == "task" else (lambda c: F.lit(None))
        values = [F.lit(kind), number, started, ended, last if kind == "run" else F.lit(None), starting(event["Stage ID"]),
                  starting(task["Launch Time"]), starting(task["Executor ID"]), starting(task["Host"])]
        return F.struct(*[v.cast(f.dataType).alias(f.name) for v, f in zip(values, FACTS_SCHEMA.fields[1:])])

    facts = F.array(fact("run", F.lit(None), F.lit(False), is_event("ApplicationEnd")),
                    fact("job", event["Job ID"], is_event("JobStart"), is_event("JobEnd")),
                    fact("task", task["Task ID"], is_event("TaskStart"), is_event("TaskEnd")))
    parsed = lines.select(run_id_of("log_path").alias("run_id"), parsed_once(parse_event(F.col("line"), _LIVE_SCHEMA)).alias("_event"))
    return _combined(parsed.where(event.isNotNull()).select("run_id", F.inline(facts)).where(
        "kind = 'run' OR (id IS NOT NULL AND (started OR ended))"))


def unended_tasks(facts: DataFrame) -> DataFrame:
    """Tasks that started and have not ended, with where they run and whether their run has ended."""
    known = _combined(facts)
    ended = known.where("kind = 'run' AND ended").select("run_id", F.lit(True).alias("run_ended"))
    return known.where("kind = 'task' AND started AND NOT ended").join(ended, "run_id", "left").select(
        "run_id", F.col("id").alias("task_id"), "stage_id", "launch_ms", "executor_id", "host",
        F.coalesce("run_ended", F.lit(False)).alias("run_ended"))


def stalled_runs(facts: DataFrame, silent_s: int = SILENT_S) -> DataFrame:
    """Runs that have not ended and were last heard of at least ``silent_s`` before the latest event of all runs, with
    the jobs and tasks they had open."""
    open_fact = F.col("started") & ~F.col("ended")
    runs = _combined(facts).groupBy("run_id").agg(
        F.max("last_ms").alias("last_ms"), F.max(F.when(F.col("kind") == "run", F.col("ended"))).alias("run_ended"),
        F.count_if(open_fact & (F.col("kind") == "job")).alias("open_jobs"),
        F.count_if(open_fact & (F.col("kind") == "task")).alias("open_tasks"))
    latest = facts.agg(F.max("last_ms").alias("latest_ms"))   # one row
    silent = (F.col("latest_ms") - F.col("last_ms")) / 1000.0
    return runs.where("last_ms IS NOT NULL AND NOT run_ended").join(F.broadcast(latest)).where(silent >= silent_s).select(
        "run_id", "last_ms", silent.alias("silent_s"), "open_jobs", "open_tasks")


def start_run_facts_stream(spark: SparkSession, folder: str, facts: str, checkpoint: str, file_glob: str | None = None,
                           max_files_per_trigger: int | None = FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Keep the facts in folder ``facts`` current over event-log lines arriving as Parquet files in ``folder``."""
    lines = file_stream(spark, folder, "event_log_lines", file_glob, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        run_facts(batch).write.mode("overwrite").parquet(f"{facts}/batch={batch_id}")

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_run_facts(spark: SparkSession, facts: str) -> DataFrame:
    """The facts of all batches so far."""
    return spark.read.schema(FACTS_SCHEMA).option("basePath", facts).parquet(f"{facts}/batch=*")


def _streamed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts of the stored event-log lines, read as a stream until everything has arrived."""
    folder, files, home = stream_home(spark, data_dir, "event_log_lines", "run_facts_stream")
    start_run_facts_stream(spark, folder, f"{home}/facts", f"{home}/checkpoint", file_glob=files).awaitTermination()
    return read_run_facts(spark, f"{home}/facts")


def unended_tasks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks that started but never ended, over the streamed event-log lines of ``data_dir``."""
    return unended_tasks(_streamed_facts(spark, data_dir))


def stalled_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that fell silent without ending, over the streamed event-log lines of ``data_dir``."""
    return stalled_runs(_streamed_facts(spark, data_dir))
