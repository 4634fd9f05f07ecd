"""Report-macro files: writing one file per report and reading them back.

A report is written as ``\\def\\name{value}`` lines, one folder per request
(``<path>/request_id=<id>/``) holding exactly one text file. Writing
overwrites the whole output, so rerunning a stopped job replaces every file
with the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.operators.macros import parse_macro_lines


def macro_line(name: str = "name", value: str = "value"):
    """The TeX definition line of one macro, written without escaping."""
    return F.concat(F.lit("\\def\\"), F.col(name), F.lit("{"), F.col(value), F.lit("}"))


def write_macros(macros: DataFrame, path: str, key: str = "request_id",
                 order: str | None = "position") -> None:
    """Write each report's macros to its own file under ``path``.

    Rows of one report are hashed to one task (a report is 70 lines), so each
    ``key=<id>`` folder receives a single file, sorted by ``order``."""
    sort_keys = [key] + ([order] if order and order in macros.columns else []) + ["name"]
    (macros.repartition(F.col(key))
     .sortWithinPartitions(*sort_keys)
     .select(F.col(key), macro_line().alias("value"))
     .write.mode("overwrite").partitionBy(key).text(path))


def read_macro_files(spark: SparkSession, path: str, key: str = "request_id") -> DataFrame:
    """Macros written by ``write_macros``: ``(key, name, value)`` rows; when a
    file defines a name twice the later line wins."""
    lines = (spark.read.text(path)
             .select(F.col(key), F.monotonically_increasing_id().alias("line_no"),
                     F.col("value").alias("line")))
    return parse_macro_lines(lines, key).select(key, "name", "value")
