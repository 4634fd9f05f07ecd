"""Which grants pay for which jobs.

Accounts match as exact text. A grant covers what was submitted from its first to its last day, in UTC.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_S = 86400


def submit_day(submit: Column | str) -> Column:
    """The UTC day of a time in epoch seconds."""
    seconds = F.col(submit) if isinstance(submit, str) else submit
    return F.date_from_unix_date(F.floor(seconds / DAY_S).cast("int"))


def _month(day: str) -> Column:
    return F.year(day) * 12 + F.month(day)


def grant_at_submission(jobs: DataFrame, times: DataFrame, grants: DataFrame) -> DataFrame:
    """One row per job (JobIDRaw and Account) and grant that covered the day it was submitted; a job that none
    covered has one row with a NULL grant_id. Jobs without a submission time are left out.

    Repeated rows are dropped after dealing the jobs out by id, as the join with their times needs them, so that
    they are shuffled and sorted once. Grants are looked up by account and month, so a job meets only the few that
    could cover it.
    """
    by_account = Window.partitionBy("JobIDRaw").orderBy("Account")
    first_of_equals = F.rank().over(by_account) == F.row_number().over(by_account)
    submitted = (jobs.where("JobIDRaw IS NOT NULL").select("JobIDRaw", "Account", first_of_equals.alias("first"))
                 .where("first").select("JobIDRaw", "Account")
                 .join(times.select("JobIDRaw", submit_day("Submit").alias("submit_day")), "JobIDRaw")
                 .where("submit_day IS NOT NULL"))
    by_month = grants.where("valid_from <= valid_to").select(
        "grant_id", F.col("Account").alias("_account"), "valid_from", "valid_to",
        F.explode(F.sequence(_month("valid_from"), _month("valid_to"))).alias("_month"))
    covers = ((F.col("Account") == F.col("_account")) & (_month("submit_day") == F.col("_month"))
              & F.col("submit_day").between(F.col("valid_from"), F.col("valid_to")))
    return submitted.join(by_month, covers, "left").select("JobIDRaw", "Account", "submit_day", "grant_id")


GRANT_AT_SUBMISSION_SQL = """
WITH jobs AS (
  SELECT DISTINCT JobIDRaw, Account FROM job_records
  WHERE JobIDRaw IS NOT NULL AND regexp_extract(source_file, '[^/]*$') LIKE 'jobs%'),
submitted AS (
  SELECT j.*, DATE '1970-01-01' + CAST(floor(t.Submit / 86400.0) AS INTEGER) AS submit_day
  FROM jobs j JOIN job_times t USING (JobIDRaw))
SELECT s.JobIDRaw, s.Account, s.submit_day, g.grant_id
FROM submitted s LEFT JOIN account_grants g
  ON g.Account = s.Account AND s.submit_day BETWEEN g.valid_from AND g.valid_to
"""


# --- charging -------------------------------------------------------------------------

_SHARES = "Account string, day_no long, grant_id long, from_s double, to_s double, used_up boolean"


def _share_days(account: pd.DataFrame, grants: pd.DataFrame) -> pd.DataFrame:
    """What each grant of one account pays of each day's seconds, as a stretch of the day's running total."""
    left = {g.grant_id: round(g.granted_hours * 3600, 6) for g in grants.itertuples() if g.granted_hours > 0}
    order = sorted((g.valid_to, g.grant_id, g.valid_from) for g in grants.itertuples() if g.grant_id in left)
    rows = []
    for day in account.sort_values("day_no").itertuples():
        paid = 0.0
        for last, grant_id, first in order:
            if paid < day.seconds and first <= day.day_no <= last and left[grant_id] > 0:
                part = min(left[grant_id], day.seconds - paid)
                left[grant_id] = left[grant_id] - part if left[grant_id] - part > 1e-6 else 0.0
                rows.append((day.Account, day.day_no, grant_id, paid, paid + part, not left[grant_id]))
                paid += part
    return pd.DataFrame(rows, columns=["Account", "day_no", "grant_id", "from_s", "to_s", "used_up"])


def grant_shares(daily: DataFrame, grants: DataFrame) -> DataFrame:
    """For each account, day and paying grant, the stretch of the day's billed seconds that it pays.

    Grants are used up one after another, so an account's days are worked through in order. That needs only the
    total of each day, never the jobs. ``daily`` has Account, day_no and seconds.
    """
    day_no = [F.unix_date(c).cast("long").alias(c) for c in ("valid_from", "valid_to")]
    return daily.groupBy("Account").cogroup(
        grants.where("Account IS NOT NULL").select("Account", "grant_id", "granted_hours", *day_no).groupBy("Account")
    ).applyInPandas(_share_days, _SHARES)


def grant_charges(jobs: DataFrame, times: DataFrame, grants: DataFrame) -> DataFrame:
    """What every job row was charged: one row per job row and grant that pays for it, and one with a NULL grant_id
    for what no grant pays. ``jobs`` are enriched rows, repeated ones are charged each time.

    Rows are charged in order of submission, JobIDRaw and billed seconds. Each row takes a stretch of its day's
    running total; the grants whose stretches of that day overlap it pay.
    """
    day = F.floor(F.col("Submit") / DAY_S)
    billed = (jobs.where("billed_seconds > 0").select("JobIDRaw", "Account", "billed_seconds")
              .join(times.where("Submit IS NOT NULL").select("JobIDRaw", "Submit"), "JobIDRaw").withColumn("day_no", day))
    shares = grant_shares(billed.where("Account IS NOT NULL").groupBy("Account", "day_no").agg(
        F.sum("billed_seconds").cast("double").alias("seconds")), grants)
    stretches = shares.groupBy("Account", "day_no").agg(
        F.collect_list(F.struct("grant_id", "from_s", "to_s", "used_up")).alias("stretches"))
    in_turn = (Window.partitionBy("Account", "day_no").orderBy("Submit", "JobIDRaw", "billed_seconds")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = billed.withColumn("until_s", F.sum("billed_seconds").over(in_turn)).join(
        stretches, ["Account", "day_no"], "left")
    since = F.col("until_s") - F.col("billed_seconds")

    def paid(stretch: Column) -> Column:
        return F.least(stretch["to_s"], F.col("until_s")) - F.greatest(stretch["from_s"], since)

    parts = F.filter(F.transform(F.coalesce("stretches", F.array()), lambda s: F.struct(
        s["grant_id"].alias("grant_id"), paid(s).alias("seconds"),
        (s["used_up"] & (s["to_s"] <= F.col("until_s")) & (s["to_s"] > since)).alias("used_up"))),
        lambda part: part["seconds"] > 0)
    covered = F.aggregate("parts", F.lit(0.0), lambda total, part: total + part["seconds"])
    uncovered = F.struct(F.lit(None).cast("long").alias("grant_id"), (F.col("billed_seconds") - covered).alias("seconds"),
                         F.lit(False).alias("used_up"))
    every = F.concat("parts", F.when(uncovered["seconds"] > 1e-6, F.array(uncovered)).otherwise(
        F.array().cast("array<struct<grant_id:bigint,seconds:double,used_up:boolean>>")))
    return placed.withColumn("parts", parts).select(
        "JobIDRaw", "Account", "Submit", "billed_seconds", F.inline(every)).select(
        "JobIDRaw", "Account", "Submit", "billed_seconds", "grant_id", "seconds", (F.col("seconds") / 3600).alias("hours"), "used_up")


def grant_ledger(charges: DataFrame, grants: DataFrame) -> DataFrame:
    """One row per grant: the hours and the number of job rows it paid for, and the day it ran out."""
    totals = charges.where("grant_id IS NOT NULL").groupBy("grant_id").agg(
        (F.sum("seconds") / 3600).alias("charged_hours"), F.count(F.lit(1)).alias("jobs"),
        F.max(F.when(F.col("used_up"), submit_day("Submit"))).alias("exhausted_on"))
    return grants.select("grant_id", "Account", "granted_hours").join(totals, "grant_id", "left").select(
        "grant_id", "Account", "granted_hours", F.coalesce("charged_hours", F.lit(0.0)).alias("charged_hours"),
        F.coalesce("jobs", F.lit(0)).cast("long").alias("jobs"), "exhausted_on")
