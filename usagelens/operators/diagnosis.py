"""Why measured runs behaved as they did: messages of driver logs and differing settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.functions.events import parse_event, run_id_of
from usagelens.operators.events import might_be, parsed_once
from usagelens.operators.runs import read_run_times

ENVIRONMENT_UPDATE = "SparkListenerEnvironmentUpdate"
_ENVIRONMENT_SCHEMA = T.StructType([
    T.StructField("Event", T.StringType()),
    T.StructField("Spark Properties", T.MapType(T.StringType(), T.StringType()))])


def driver_log_patterns(driver_lines: DataFrame) -> DataFrame:
    """Lines grouped by pattern, the line with '*' for every word that holds a digit: how many lines and logs have it,
    and how many of these logs never reported a run time. Words stand between spaces and tabs."""
    starred = F.regexp_replace("line", r"[^ \t0-9]*[0-9][^ \t]*", "*")
    pattern = F.trim(F.regexp_replace(starred, r"[ \t]+", " "))
    per_log = driver_lines.select("log_file", "line", pattern.alias("pattern")).where("pattern <> ''").groupBy(
        "pattern", "log_file").agg(F.count(F.lit(1)).alias("lines"), F.any_value("line").alias("example"))
    dead = read_run_times(driver_lines).select("log_file", F.col("wall_s").isNull().cast("int").alias("dead"))
    return per_log.join(dead, "log_file").groupBy("pattern").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("logs"), F.sum("dead").cast("long").alias("dead_logs"),
        F.any_value("example").alias("example"))


def run_settings(lines: DataFrame) -> DataFrame:
    """run_id, property and value of every Spark property that a run's event log states, each once."""
    event = F.col("_event")
    parsed = lines.where(might_be([ENVIRONMENT_UPDATE])).select(
        run_id_of("log_path").alias("run_id"), parsed_once(parse_event(F.col("line"), _ENVIRONMENT_SCHEMA)).alias("_event"))
    return parsed.where(event["Event"] == ENVIRONMENT_UPDATE).select(
        "run_id", F.explode_outer(event["Spark Properties"]).alias("property", "value")).distinct()


def setting_differences(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """The properties that are not the same in all measured runs: how many runs of each configuration have each value,
    and whether it is the configuration's only one. Runs that do not set a property have NULL for it.

    Runs without a property are found by counting those that have it, so no run is paired with every property.
    """
    listed = manifest.select("config", "run_id").distinct().join(run_settings(lines), "run_id")
    configs = listed.groupBy("config").agg(F.count_distinct("run_id").alias("all_runs"))
    stated = listed.where("property IS NOT NULL").groupBy("property", "config", "value").agg(F.count(F.lit(1)).alias("runs"))
    having = listed.where("property IS NOT NULL").groupBy("property", "config").agg(F.count_distinct("run_id").alias("having"))
    every = F.broadcast(configs.agg(F.collect_list(F.struct("config", "all_runs")).alias("configs")))   # one row, a few configurations
    unset = (stated.select("property").distinct().join(every).select("property", F.inline("configs"))
             .join(having, ["property", "config"], "left")
             .select("property", "config", F.lit(None).cast("string").alias("value"),
                     (F.col("all_runs") - F.coalesce("having", F.lit(0))).alias("runs")).where("runs > 0"))
    values = stated.unionByName(unset).groupBy("property", "config", "value").agg(F.sum("runs").alias("runs"))
    several = F.collect_set(F.coalesce(F.concat(F.lit("="), "value"), F.lit("")))
    differing = values.groupBy("property").agg(several.alias("_values")).where(F.size("_values") > 1).select("property")
    alone = values.groupBy("property", "config").agg((F.count(F.lit(1)) == 1).alias("stable"))
    return values.join(differing, "property").join(alone, ["property", "config"]).select(
        "property", "config", "value", "runs", "stable")
