"""Where written tables go.

Every table a job keeps lies below the shared folder the session names in
``spark.checkpoint.dir``, so it survives the loss of any executor and is
visible to every node and to later sessions. Nothing is written to a
machine-local folder.

A job writes each result into a folder of its own and then publishes it: the
newest published folder of a name is the current one. Readers that hold an
older folder keep reading it, and a stopped job leaves the current one as it was.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PUBLISHED"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the deployment, the same in every session.

    Raises when the session names none. A folder set only through
    ``SparkContext.setCheckpointDir`` is used too, but Spark adds a part to it
    that changes with each session.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for written tables")
    return folder.rstrip("/")


def table_path(spark: SparkSession, name: str, data_dir: str | None = None) -> str:
    """The lasting home of a named table, one for each data folder."""
    path = f"{shared_dir(spark)}/usagelens/{name}"
    if data_dir is None:
        return path
    return f"{path}/{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path for one run of a job."""
    return f"{shared_dir(spark)}/usagelens/{name}/{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a new shared folder and read it back.

    This cuts the lineage: later steps re-read the files instead of repeating the
    work when an executor is lost.
    """
    path = fresh_path(df.sparkSession, f"staged/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    fs, hadoop_path = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def version_path(home: str) -> str:
    """A new folder below ``home`` for the next version of its table."""
    return f"{home}/version={uuid.uuid4().hex}"


def publish(spark: SparkSession, version: str) -> None:
    """Make a completely written version the current one of its home."""
    fs, marker = _filesystem(spark, f"{version}/{MARKER}")
    fs.create(marker, True).close()


def current_version(spark: SparkSession, home: str) -> str | None:
    """The newest published version below ``home``, or None."""
    fs, hadoop_path = _filesystem(spark, home)
    if not fs.exists(hadoop_path):
        return None
    markers = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        f"{home}/version=*/{MARKER}")) or []
    found = [(m.getModificationTime(), m.getPath().getParent().toString()) for m in markers]
    return max(found)[1] if found else None


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy one small written file to a fixed name, replacing its earlier content."""
    fs, origin = _filesystem(spark, source)
    jvm = spark.sparkContext._jvm
    jvm.org.apache.hadoop.fs.FileUtil.copy(
        fs, origin, fs, jvm.org.apache.hadoop.fs.Path(target), False, True,
        spark.sparkContext._jsc.hadoopConfiguration())


def written_files(spark: SparkSession, folder: str) -> list[str]:
    """The data files Spark wrote anywhere below ``folder`` at most one level down."""
    fs, _ = _filesystem(spark, folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = [*(fs.globStatus(path(f"{folder}/part-*")) or []), *(fs.globStatus(path(f"{folder}/*/part-*")) or [])]
    return sorted(f.getPath().toString() for f in found)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of part files rather than a single file."""
    fs, hadoop_path = _filesystem(spark, path)
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def remove_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this job created itself (never an input)."""
    fs, hadoop_path = _filesystem(spark, path)
    fs.delete(hadoop_path, True)
