"""Stored Parquet tables of a site, read with declared schemas.

Each table lives at ``<data_dir>/<name>.parquet``. Reading with a declared
schema means no inference job, stable types, and an early error when a table
does not have the columns a job depends on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from usagelens.sources.jobs import JOB_SCHEMA

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One row per accounting line: the 17 scheduler columns plus the export file.
JOB_RECORDS_SCHEMA = T.StructType(JOB_SCHEMA.fields + [T.StructField("source_file", _S, True)])

SCHEMAS: dict[str, T.StructType] = {
    "job_records": JOB_RECORDS_SCHEMA,
    "event_log_lines": _schema(("log_path", _S), ("line_no", _L), ("line", _S)),
    "driver_log_lines": _schema(("log_file", _S), ("line_no", _L), ("line", _S)),
    "run_manifest": _schema(("config", _S), ("run_id", _S), ("driver_log", _S)),
    "report_requests": _schema(("request_id", _L), ("year", _I), ("month", _I),
                               ("start", T.DateType())),
    "job_times": _schema(("JobIDRaw", _L), ("Submit", _L), ("Start", _L), ("End", _L)),
    "account_grants": _schema(("grant_id", _L), ("Account", _S), ("granted_hours", T.DoubleType()),
                              ("valid_from", T.DateType()), ("valid_to", T.DateType())),
    "published_macros": _schema(("report_file", _S), ("line_no", _L), ("line", _S)),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` by its declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_records")


def read_event_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_log_lines")


def read_driver_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "driver_log_lines")


def read_run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_manifest")


def read_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_requests")


def read_published_macros(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_macros")
