"""Readers for raw log files: Spark event logs and driver logs.

Both become the same line table as the stored logs (path, line number,
line), so every downstream operator works on either. Compressed event logs
(``.zstd``, ``.lz4`` ...) are decompressed by Spark's codecs while reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.sources.jobs import file_path

_LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])


def _read_lines(spark: SparkSession, paths: list[str] | str, path_col: str) -> DataFrame:
    """Lines of text files as ``(path, line_no, line)``, numbered from 1 in
    file order, without ever gathering a file in one task.

    A large uncompressed log is read in many splits. Each split's lines are
    read contiguously by one task, so a line's place in its split is its
    ``monotonically_increasing_id`` minus the split's first id. Lines per
    split are counted (one small row per split), a running sum over each
    file's splits gives each split's first line number, and that offset is
    joined back by (file, split). For small inputs the planner broadcasts
    the offset table; for large ones the join is keyed by split, so each
    line is shuffled once, evenly, and no file lands whole in one task."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    text = spark.read.schema(_LINE_SCHEMA).option("recursiveFileLookup", True).text(paths)
    positioned = text.select(
        file_path().alias(path_col),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    splits = (positioned.groupBy(path_col, "_block")
              .agg(F.min("_pos").alias("_first_pos"), F.count(F.lit(1)).alias("_lines")))
    earlier = (Window.partitionBy(path_col).orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select(path_col, "_block", "_first_pos",
                            F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset"))
    line_no = (F.col("_offset") + F.col("_pos") - F.col("_first_pos") + 1).cast("bigint")
    return (positioned.join(offsets, [path_col, "_block"])
            .select(path_col, line_no.alias("line_no"), "line"))


def read_event_logs(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Event-log files (single files or rolled ``eventlog_v2_*`` folders) as
    ``log_path, line_no, line``. A missing path is an error."""
    return _read_lines(spark, paths, "log_path")


def read_driver_logs(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Driver log files as ``log_file, line_no, line``."""
    return _read_lines(spark, paths, "log_file")
