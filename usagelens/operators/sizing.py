"""Broadcasting only what is known to be small.

A side whose size is bounded by construction (a 12 x 3 month-cluster table)
is broadcast directly. A side that is small in practice but not by
construction (a list of requested reports) is counted first, reading at most
``max_rows + 1`` rows, and broadcast only under the bound; a side already
written as a table is measured by its bytes on disk instead. Above the bound
the planner's own choice stands (sort-merge join, with adaptive skew
splitting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows under which a checked side is broadcast.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# Bytes on disk under which a written table is broadcast: about a million
# 8-byte keys, which barely compress.
BROADCAST_BYTES = 8 << 20


def broadcast_if_written_small(df: DataFrame, path: str,
                               max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df``, read from the table written at ``path``, marked for broadcast
    when that table's files total at most ``max_bytes``. The size comes from
    the file system, so the check runs no Spark job."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getContentSummary(hadoop_path).getLength() <= max_bytes:
        return F.broadcast(df)
    return df
