"""Small hand-built inputs shared by the tests. All rows are made up."""
from pyspark.sql import SparkSession

from usagelens.sources.tables import JOB_RECORDS_SCHEMA

# Hand-worked jobs covering every branch of the classification and billing
# rules: (period, JobID, ElapsedRaw, Account, AllocCPUS, NNodes, Partition,
# State, AllocTRES). Other accounting columns are NULL.
HAND_JOBS = [
    ("Jan", "1", 3600, "f100", 96, 2, "normal-arm", "COMPLETED", "cpu=96,node=2"),
    ("Jan", "2", 1800, "ee100", 128, 1, "normal-x86", "FAILED", "cpu=128,node=1"),
    ("Feb", "3", 7200, "ee200", 64, 1, "normal-a100", "COMPLETED", "cpu=64,gres/gpu=2"),
    ("Mar", "4", 3600, "f200", 48, 2, "normal-a100", "TIMEOUT", "cpu=48,node=2"),
    ("Apr", "5", 900, "f100", 32, 3, "dev-a100", "CANCELLED by 1001", None),
    ("Apr", "6", 3600, "e900", 48, 1, "normal-arm", "COMPLETED", "cpu=48,node=1"),
    ("Apr", "7", None, "ee100", 48, 1, "normal-arm", "RUNNING", "cpu=48,node=1"),
    ("Apr", "8", 3600, None, 1, 1, None, None, None),
    ("Apr", "9", 3600, "F900", 128, 1, "normal-x86", "COMPLETED", "gres/gpu=2"),
    ("Apr", "10", 1800, "ee200", 16, 1, "arm-a100", "COMPLETED", "gres/gpu=3"),
    ("Apr", "11", 3600, "f200", 32, 1, "normal-a100", "COMPLETED", "gres/gpu:a100=1"),
    ("Jul", "12", 1800000, "f100", 76800, 1600, "large-arm", "COMPLETED", "node=1600"),
    ("Ago", "13", 3600, "ee100", 256, 2, "normal-x86", "COMPLETED", "node=2"),
]

# Expected derived values per JobID: (COMPLETED, cluster, Agency, OldVNodes,
# VNodes, totalJobSeconds).
HAND_EXPECTED = {
    "1": ("COMPLETED", "ARM", "FCT", 2.0, 2, 7200),
    "2": ("FAILED", "AMD", "EHPC", 1.0, 1, 1800),
    "3": ("COMPLETED", "GPU", "EHPC", 2.0, 2, 14400),
    "4": ("FAILED", "GPU", "FCT", 2.5, 8, 28800),
    "5": ("FAILED", "GPU", "FCT", 1.0, 3, 2700),
    "6": ("COMPLETED", "ARM", "LOCAL", 1.0, 1, 3600),
    "7": ("FAILED", "ARM", "EHPC", 1.0, 1, None),
    "8": ("FAILED", "AMD", "LOCAL", 1.0, 1, 3600),
    "9": ("COMPLETED", "AMD", "LOCAL", 1.0, 1, 3600),
    "10": ("COMPLETED", "ARM", "EHPC", 1.5, 3, 5400),
    "11": ("COMPLETED", "GPU", "FCT", 1.0, 4, 14400),
    "12": ("COMPLETED", "ARM", "FCT", 1600.0, 1600, 2880000000),
    "13": ("COMPLETED", "AMD", "EHPC", 2.0, 2, 7200),
}


def job_record(period, job_id, elapsed, account, cpus, nodes, partition, state, tres,
               folder="2025", **extra):
    """One job_records row; columns not given are NULL."""
    row = {f.name: None for f in JOB_RECORDS_SCHEMA.fields}
    row.update(JobID=job_id, JobIDRaw=int(job_id) if job_id.isdigit() else None,
               ElapsedRaw=elapsed, Account=account, AllocCPUS=cpus, NNodes=nodes,
               Partition=partition, State=state, AllocTRES=tres,
               source_file=f"{folder}/jobs_{period}.txt")
    row.update(extra)
    return tuple(row[f.name] for f in JOB_RECORDS_SCHEMA.fields)


def hand_records(spark: SparkSession):
    return spark.createDataFrame([job_record(*j) for j in HAND_JOBS], JOB_RECORDS_SCHEMA)


def requests_frame(spark: SparkSession, rows):
    """report_requests rows (request_id, year, month, start)."""
    from usagelens.sources.tables import SCHEMAS
    return spark.createDataFrame(rows, SCHEMAS["report_requests"])
