"""How long jobs run compared with others on their partition.

A job is a distinct JobIDRaw, Partition and ElapsedRaw, so repeated rows change nothing. NULL is a partition too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the stored distributions; their ranks are off by about 0.002 at most.
SKETCH_SIZE = 2000
#: Run times are placed between so many quantiles, which adds at most one part to the error.
RANK_PARTS = 200
#: Scores beyond this are unusual; 0.6745 makes the median deviation comparable with a standard deviation.
UNUSUAL_SCORE, DEVIATION_SCALE = 3.5, 0.6745


def timed_jobs(jobs: DataFrame) -> DataFrame:
    """Distinct jobs with a run time."""
    return jobs.where("JobIDRaw IS NOT NULL AND ElapsedRaw IS NOT NULL").select(
        "JobIDRaw", "Partition", "ElapsedRaw").distinct()


def run_time_distributions(jobs: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Each partition's number of jobs and the distribution of their run times, as a summary of fixed size."""
    return timed_jobs(jobs).groupBy("Partition").agg(
        F.count(F.lit(1)).alias("partition_jobs"), F.kll_sketch_agg_bigint("ElapsedRaw", size).alias("run_times"))


def run_time_rank(jobs: DataFrame, distributions: DataFrame) -> DataFrame:
    """For every job the share of its partition's jobs that ran at most as long, read from the stored distributions."""
    shares = F.array(*[F.lit((part + 1) / RANK_PARTS) for part in range(RANK_PARTS)])
    known = distributions.select(F.col("Partition").alias("_partition"), "partition_jobs",
                                 F.kll_sketch_get_quantile_bigint("run_times", shares).alias("quantiles"))
    # one row for each partition
    ranked = timed_jobs(jobs).join(F.broadcast(known), F.col("Partition").eqNullSafe(F.col("_partition")))
    reached = F.size(F.filter("quantiles", lambda q: q <= F.col("ElapsedRaw")))
    return ranked.select("JobIDRaw", "Partition", "ElapsedRaw", "partition_jobs",
                         (reached / RANK_PARTS).alias("rank_share"))


def unusual_run_times(jobs: DataFrame, least_score: float = UNUSUAL_SCORE) -> DataFrame:
    """Jobs whose run time is far from the usual one of their partition, on a logarithmic scale.

    The score is the distance from the median in median deviations. Both medians are exact; they are taken over the
    number of jobs of each run time, so a partition with very many jobs costs no more than its different run times.
    """
    timed = timed_jobs(jobs).where("ElapsedRaw > 0")
    log = F.log(F.col("ElapsedRaw").cast("double"))
    counted = timed.groupBy("Partition", "ElapsedRaw").agg(F.count(F.lit(1)).alias("n")).withColumn("x", log)
    middle = counted.groupBy(F.col("Partition").alias("_partition")).agg(F.percentile("x", 0.5, F.col("n")).alias("m"))
    same = F.col("Partition").eqNullSafe(F.col("_partition"))
    spread = counted.join(F.broadcast(middle), same).groupBy("_partition", "m").agg(
        F.percentile(F.abs(F.col("x") - F.col("m")), 0.5, F.col("n")).alias("d")).where("d > 0")
    return timed.join(F.broadcast(spread), same).withColumn(
        "score", DEVIATION_SCALE * (log - F.col("m")) / F.col("d")).where(F.abs("score") > least_score).select(
        "JobIDRaw", "Partition", "ElapsedRaw", F.exp("m").alias("usual_s"), "score")


UNUSUAL_RUN_TIMES_SQL = """
WITH timed AS (
  SELECT DISTINCT JobIDRaw, "Partition", ElapsedRaw, ln(ElapsedRaw) AS x FROM job_records
  WHERE JobIDRaw IS NOT NULL AND ElapsedRaw > 0 AND regexp_extract(source_file, '[^/]*$') LIKE 'jobs%'),
centred AS (SELECT *, median(x) OVER (PARTITION BY "Partition") AS m FROM timed),
spread AS (SELECT *, median(abs(x - m)) OVER (PARTITION BY "Partition") AS d FROM centred)
SELECT JobIDRaw, "Partition", ElapsedRaw, exp(m) AS usual_s, 0.6745 * (x - m) / d AS score
FROM spread WHERE d > 0 AND abs(0.6745 * (x - m) / d) > 3.5
"""
