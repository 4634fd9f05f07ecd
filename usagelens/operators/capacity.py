"""Queues, load and allocations: job rows joined with their times and grants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.policy import DEFAULT_POLICY, SitePolicy

#: Rank error of approximate waits: one hundredth of the rows would do.
WAIT_ACCURACY = 1000


def cluster_queue_wait(jobs: DataFrame, times: DataFrame) -> DataFrame:
    """Seconds between submission and start per month and cluster. Job rows without both
    times count as jobs but not as started; repeated rows count each time."""
    waits = times.select("JobIDRaw", (F.col("Start") - F.col("Submit")).alias("wait"))
    both = jobs.where("month_no IS NOT NULL").select("month_no", "cluster", "JobIDRaw").join(
        waits, "JobIDRaw", "left")
    return both.groupBy("month_no", "cluster").agg(
        F.count(F.lit(1)).alias("jobs"), F.count("wait").alias("started"),
        F.avg("wait").alias("mean_wait_s"),
        F.percentile_approx("wait", 0.5, WAIT_ACCURACY).cast("bigint").alias("p50_wait_s"),
        F.percentile_approx("wait", 0.9, WAIT_ACCURACY).cast("bigint").alias("p90_wait_s"),
        F.max("wait").cast("bigint").alias("max_wait_s"))


def daily_cluster_load(jobs: DataFrame, times: DataFrame,
                       policy: SitePolicy = DEFAULT_POLICY) -> DataFrame:
    """Nodes each cluster had in use per UTC day: jobs, node hours, the peak at one moment
    and the share of the cluster's capacity. ``jobs`` has clusters of the same policy.

    A job is cut at midnight, so every day is worked out on its own. All figures come from the
    nodes taken and given back, put in order within each hour; the totals of the hours then
    make up the day. What is held until midnight needs no giving back.
    """
    nodes = [F.struct(F.lit(c).alias("cluster"), F.max(F.when(F.col("cluster") == c, F.col("NNodes"))).alias("nodes"))
             for c in policy.clusters()]
    # grouped by job id alone, as the join needs it, so that the jobs are shuffled once
    held = (jobs.where("JobIDRaw IS NOT NULL AND NNodes > 0").groupBy("JobIDRaw").agg(F.array(*nodes).alias("nodes"))
            .select("JobIDRaw", F.inline("nodes")).where("nodes IS NOT NULL")
            .join(times.where("`End` > Start"), "JobIDRaw"))
    second, hour_s, day_s = F.lit(1), 3600, 86400
    first, last = F.floor(F.col("Start") / day_s), F.floor((F.col("End") - second) / day_s)
    midnight = (F.col("day_no") + 1) * day_s
    steps = F.array(F.struct(F.greatest("Start", F.col("day_no") * day_s).alias("at"), F.col("nodes").alias("change")),
                    F.struct(F.when(F.col("End") < midnight, F.col("End")).alias("at"), (-F.col("nodes")).alias("change")))
    changes = (held.withColumn("day_no", F.explode(F.sequence(first, last))).select("cluster", F.inline(steps))
               .where("at IS NOT NULL").withColumn("hour_no", F.floor(F.col("at") / hour_s)))
    until_midnight = day_s - F.pmod("at", F.lit(day_s))
    hours = (changes.withColumn("in_use", F.sum("change").over(Window.partitionBy("cluster", "hour_no").orderBy("at")))
             .groupBy("cluster", "hour_no").agg(
                 F.count_if(F.col("change") > 0).alias("jobs"), F.sum("change").alias("change"),
                 F.max("in_use").alias("peak"), F.sum(F.col("change") * until_midnight).alias("node_s"))
             .withColumn("day_no", F.floor(F.col("hour_no") * hour_s / day_s)))
    before = F.sum("change").over(Window.partitionBy("cluster", "day_no").orderBy("hour_no")) - F.col("change")
    days = hours.withColumn("peak", before + F.col("peak")).groupBy("cluster", "day_no").agg(
        F.sum("jobs").alias("jobs"), (F.sum("node_s") / 3600.0).alias("node_hours"),
        F.max("peak").cast("bigint").alias("peak_nodes"))
    capacity = F.create_map(*[F.lit(x) for pair in policy.cluster_nodes.items() for x in pair])
    return days.select(
        F.date_from_unix_date(F.col("day_no").cast("int")).alias("day"), "cluster", "jobs", "node_hours",
        "peak_nodes", (F.col("node_hours") / (24 * capacity[F.col("cluster")])).alias("load"))


def allocation_burn(jobs: DataFrame, grants: DataFrame, year: int = 2025) -> DataFrame:
    """Hours used against hours granted, per account and month with a grant in force.

    Use counts from the month in which the earliest of the month's grants begins. Accounts
    match as exact text; months without jobs appear with 0 hours.
    """
    month = F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_no")
    begins = F.make_date(F.lit(year), F.col("month_no"), F.lit(1))
    since = F.greatest(F.when(F.year("valid_from") < year, 1).otherwise(F.month("valid_from")), F.lit(1))
    granted = (grants.select("*", month)
               .where((F.col("valid_from") <= F.last_day(begins)) & (F.col("valid_to") >= begins))
               .groupBy("Account", "month_no").agg(F.sum("granted_hours").alias("granted_hours"),
                                                   F.min(since).alias("since")))
    monthly = jobs.where("month_no IS NOT NULL").groupBy("Account", "month_no").agg(
        F.sum(F.coalesce("billed_seconds", F.lit(0))).alias("seconds"))
    used = monthly.select("Account", F.col("month_no").alias("_month"), "seconds")
    return (granted.join(used, "Account", "left").groupBy("Account", "month_no").agg(
                F.first("granted_hours").alias("granted_hours"),
                F.sum(F.when(F.col("_month") == F.col("month_no"), F.col("seconds"))).alias("own"),
                F.sum(F.when(F.col("_month").between(F.col("since"), F.col("month_no")), F.col("seconds"))).alias("all"))
            .select("Account", "month_no", "granted_hours", (F.coalesce("own", F.lit(0)) / 3600.0).alias("hours"),
                    (F.coalesce("all", F.lit(0)) / 3600.0).alias("used_hours"),
                    F.try_divide(F.coalesce("all", F.lit(0)) / 3600.0, F.col("granted_hours")).alias("used_share")))
