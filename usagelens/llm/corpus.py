"""Corpus tables and the small column helpers the text operators share.

``documents`` has the columns doc_id, text, lang, source and n_chars. Every operator
takes such a DataFrame, with any further columns, and never changes the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.workspace import stage

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Rows of a lookup table that every executor may hold; larger ones are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A never-null long that names a document: its id, or, where that is NULL, a
    negative number taken from its text. Rows with an equal id are one document."""
    from_text = -F.shiftrightunsigned(F.xxhash64(F.col(text)), 1) - F.lit(1)
    return F.coalesce(F.col(doc_id).cast("long"), from_text)


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``table`` for broadcast only if it is counted to hold at most ``rows`` rows."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def table_from_rows(spark: SparkSession, rows: list[str], schema: str) -> DataFrame:
    """A small DataFrame from JSON objects made on the driver, parsed by Spark itself."""
    text = F.lit("[" + ",".join(rows) + "]")
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(text, f"array<struct<{schema}>>")))


def numbered(table: DataFrame, *order: Column) -> DataFrame:
    """All rows with ``place``, their number from 1 in the given order.

    The rows are sorted in ranges, one task each, and written with their number inside the range;
    only the sizes of the ranges are summed up in one place. ``table`` is read twice, so
    write it first if it is dear to compute.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))   # the higher bits are the range
    ranges = stage(table.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_range"), row.alias("_row")), "numbered_rows")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return ranges.join(F.broadcast(offsets), "_range").select(
        *table.columns, (F.col("_before") + F.col("_row") + 1).alias("place"))
