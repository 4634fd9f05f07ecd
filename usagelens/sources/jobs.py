"""Readers for the scheduler's monthly accounting exports.

An export is a pipe-delimited text file with a header, one per month, named
``jobs_<Mon>.<ext>``. The month lives only in the file name. All readers use
the fixed 17-column schema: no inference job, and a file whose header lists
the columns in another order is an error rather than silently misread.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.functions.jobs import month_number, period_of
from usagelens.policy import DEFAULT_POLICY, SitePolicy

_S, _L = T.StringType(), T.LongType()

# The scheduler's accounting columns, in export order.
JOB_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype in (
    ("JobID", _S), ("JobIDRaw", _L), ("ElapsedRaw", _L), ("Account", _S),
    ("AllocCPUS", _L), ("CPUTimeRAW", _L), ("NNodes", _L), ("AllocNodes", _S),
    ("NCPUS", _L), ("Partition", _S), ("TotalCPU", _S), ("User", _S),
    ("ExitCode", _S), ("State", _S), ("Reservation", _S), ("ReservationId", _S),
    ("AllocTRES", _S),
)])

ACCOUNTING_COLUMNS = tuple(f.name for f in JOB_SCHEMA.fields)


def _reader(spark: SparkSession, infer: bool = False):
    reader = (spark.read.option("sep", "|").option("header", True)
              .option("enforceSchema", False).option("mode", "PERMISSIVE"))
    return reader.option("inferSchema", True) if infer else reader.schema(JOB_SCHEMA)


def read_jobs(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read one export file (or a glob of them) by the fixed schema.
    Empty fields become NULL; malformed numbers become NULL."""
    return _reader(spark, infer).csv(path)


def _relative_path(path, root: str | None):
    """``path`` with the scheme, authority and ``root`` prefix removed."""
    if root is None:
        return path
    root_path = urlparse(root).path.rstrip("/")
    prefix = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?)?" + re.escape(root_path) + "/"
    return F.regexp_replace(path, prefix, "")


def file_path() -> Column:
    """The path of the file a row was read from, as it is named on disk; Spark
    reports it with spaces and other signs percent-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def with_period(jobs: DataFrame, policy: SitePolicy = DEFAULT_POLICY,
                relative_to: str | None = None) -> DataFrame:
    """Tag rows of a file scan with ``source_file``, ``period`` and ``month_no``
    taken from the file name. Uses the scan's ``_metadata`` column, which
    (unlike ``input_file_name()``) keeps file pruning on month filters.
    ``source_file`` is the full path, or the path below ``relative_to``."""
    path = file_path()
    return jobs.select(
        *ACCOUNTING_COLUMNS,
        _relative_path(path, relative_to).alias("source_file"),
        period_of(path).alias("period"),
        month_number(period_of(path), policy).alias("month_no"),
    )


def read_jobs_dir(spark: SparkSession, root: str, prefix: str = "jobs",
                  policy: SitePolicy = DEFAULT_POLICY, relative: bool = False) -> DataFrame:
    """Every export under ``root`` whose file name starts with ``prefix``, in
    any subfolder and with any extension, in one parallel scan; each file is
    read once, at its own path. With ``relative=True``, ``source_file`` is
    the path below ``root`` (as in ``2025/jobs_Mar.txt``)."""
    scan = (_reader(spark).option("recursiveFileLookup", True)
            .option("pathGlobFilter", f"{prefix}*").csv(root))
    return with_period(scan, policy, root if relative else None)


def read_jobs_glob(spark: SparkSession, pattern: str,
                   policy: SitePolicy = DEFAULT_POLICY) -> DataFrame:
    """All exports matching a path glob such as ``/data/2025/jobs_*``."""
    return with_period(read_jobs(spark, pattern), policy)


def union_jobs(*tables: DataFrame) -> DataFrame:
    """Append job tables, keeping duplicates. Each table is first cast to the
    fixed schema so types that drifted between files cannot break the union (a
    text value in a number column becomes NULL);
    a column a table lacks is NULL (never resolved to a function of the same
    name, such as ``User``)."""
    def conform(df: DataFrame) -> DataFrame:
        extra = [c for c in df.columns if c not in ACCOUNTING_COLUMNS]
        fixed = [(df[f.name] if f.name in df.columns else F.lit(None)).try_cast(f.dataType).alias(f.name)
                 for f in JOB_SCHEMA.fields]
        return df.select(*fixed, *extra)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [conform(t) for t in tables])
