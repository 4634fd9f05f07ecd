"""Column rules for Spark event-log lines.

An event log is JSON lines. Only a handful of fields matter for run
statistics, so lines are parsed with a narrow schema: the JSON parser skips
everything else (including 20 KB environment dumps) without building it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.functions.jobs import base_name

# Event kinds that carry run statistics.
STAGE_SUBMITTED = "SparkListenerStageSubmitted"
STAGE_COMPLETED = "SparkListenerStageCompleted"
TASK_END = "SparkListenerTaskEnd"
METRIC_EVENTS = (STAGE_SUBMITTED, STAGE_COMPLETED, TASK_END)


# Folder prefix of a rolled event log: eventlog_v2_<run>/events_<n>_<run>.
ROLLED_PREFIX = "eventlog_v2_"

_L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The fields read from each event, as Spark writes them.
EVENT_SCHEMA = _struct(
    ("Event", T.StringType()),
    ("Stage Info", _struct(("Number of Tasks", _L))),
    ("Task Info", _struct(("Launch Time", _L), ("Finish Time", _L))),
    ("Task Metrics", _struct(
        ("Shuffle Read Metrics", _struct(
            ("Total Bytes Read", _L), ("Local Bytes Read", _L), ("Remote Bytes Read", _L))),
        ("Shuffle Write Metrics", _struct(("Shuffle Bytes Written", _L))),
    )),
)

# The fields of a task end that place it in its stage. Parsed apart from
# EVENT_SCHEMA, so a stage id of an unexpected type never hides a task end
# from the run totals.
TASK_STAGE_SCHEMA = _struct(
    ("Event", T.StringType()),
    ("Stage ID", _L),
    ("Task Info", _struct(("Launch Time", _L), ("Finish Time", _L))),
)


def run_id_of(path: Column | str) -> Column:
    """Run of an event-log file: X for files inside a folder 'eventlog_v2_X'
    (rolled logs split into numbered files), else the file's base name."""
    p = F.col(path) if isinstance(path, str) else path
    # Plain string tests on the last two path segments: this runs per line.
    name = base_name(p)
    folder = F.substring_index(F.substring_index(p, "/", -2), "/", 1)
    rolled = (p.contains("/") & folder.startswith(ROLLED_PREFIX)
              & (F.length(folder) > len(ROLLED_PREFIX)) & (F.length(name) > 0))
    start = F.lit(len(ROLLED_PREFIX) + 1)
    return F.when(rolled, folder.substr(start, F.length(folder))).otherwise(name)


def parse_event(line: Column, schema: T.StructType = EVENT_SCHEMA) -> Column:
    """The fields ``schema`` names of a line that is exactly one JSON object, else NULL.

    The line is parsed as the first of two array elements. Text after the object, a
    second object, single quotes, arrays and cut-off lines all break that form; an
    object with a field of an unexpected type keeps its other fields."""
    wrapped = F.from_json(F.concat(F.lit("["), line, F.lit(",null]")), T.ArrayType(schema),
                          {"allowSingleQuotes": "false"})
    alone = F.transform(F.array(wrapped), lambda found: F.when(
        (F.size(found) == 2) & F.get(found, F.lit(1)).isNull(), F.get(found, F.lit(0))))
    return F.get(alone, F.lit(0))


def has_text_event(line: Column, event: Column | None = None) -> Column:
    """Whether the ``Event`` field of a line's JSON object is a string.

    With ``event``, that field read as text, only a text that could stand for a number, true, false, an
    object or an array is looked at again."""
    other = F.lit(True) if event is None else event.rlike(r"^([-0-9{\[]|true$|false$)")
    kind = F.schema_of_variant(F.from_json(line, T.StructType([T.StructField("Event", T.VariantType())]))["Event"])
    return F.when(~other, F.lit(True)).otherwise(F.coalesce(kind == "STRING", F.lit(False)))


def event_fields(parsed: Column) -> dict[str, Column]:
    """Flat columns of a parsed event: counters default to 0, times to NULL."""
    read = parsed["Task Metrics"]["Shuffle Read Metrics"]
    write = parsed["Task Metrics"]["Shuffle Write Metrics"]
    zero = F.lit(0).cast("bigint")
    return {
        "num_tasks": F.coalesce(parsed["Stage Info"]["Number of Tasks"], zero),
        "launch_ms": parsed["Task Info"]["Launch Time"],
        "finish_ms": parsed["Task Info"]["Finish Time"],
        "local_bytes": F.coalesce(read["Local Bytes Read"], zero),
        "remote_bytes": F.coalesce(read["Remote Bytes Read"], zero),
        "legacy_bytes": F.coalesce(read["Total Bytes Read"], zero),
        "written_bytes": F.coalesce(write["Shuffle Bytes Written"], zero),
    }
