"""The usage report: windows, calendar, measures and macros.

A report for month m has three windows: the month itself, a trailing three
months cut off at January (not a calendar quarter), and the year to date.
Reports are requested as rows ``(request_id, year, month, start)``, so one
scan of the job rows serves any number of reports.

Plan shape of ``usage_report``: the job rows are reduced in one partial +
final aggregate to at most 12 months x 3 clusters rows; that table has a
proven size bound and is the only side broadcast. Requests expand to
(request, window, month, cluster) cells that look it up and are summed, so
every window and cluster gets a row, with zeros where no job ran.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from usagelens.functions.jobs import classify_agency, month_token
from usagelens.operators.jobs import ENRICHED_JOBS_SQL, funded, hours_of
from usagelens.operators.sizing import broadcast_if_small
from usagelens.policy import DEFAULT_POLICY, MONTH_NAMES, WINDOW_TAGS, WINDOWS, SitePolicy

# Report measures: (column, macro measure name, kind), in report order.
MEASURES = (
    ("completed_jobs", "CompletedJobs", "count"),
    ("failed_jobs", "FailedJobs", "count"),
    ("jobs", "Jobs", "count"),
    ("used_hours", "usedhours", "hours"),
    ("ehpc_jobs", "JobsEuroHPC", "count"),
    ("ehpc_hours", "usedhoursEuroHPC", "hours"),
)


def clusters_of(policy: SitePolicy = DEFAULT_POLICY) -> list[str]:
    """Every cluster a job can be classified into, in report order."""
    found = [cluster for _, cluster in policy.cluster_rules] + [policy.default_cluster]
    ordered = [c for c in ("ARM", "AMD", "GPU") if c in found]
    return ordered + [c for c in dict.fromkeys(found) if c not in ordered]


def _clusters_array(policy: SitePolicy) -> Column:
    return F.array(*[F.lit(c) for c in clusters_of(policy)])


# --- windows and calendar --------------------------------------------------------

def default_request(spark, today=None, month: int | None = None, year: int | None = None,
                    start=None, request_id: int = 1) -> DataFrame:
    """A one-row request table with the report defaults filled in: the month
    before ``today`` (January reports on December of the year before), that
    month's year, and a year window starting on 1 January."""
    today = today or datetime.date.today()
    previous = (today.replace(day=1) - datetime.timedelta(days=1))
    month = month or previous.month
    year = year or (previous.year if month == previous.month else today.year)
    return spark.createDataFrame([(request_id, year, month, start)],
                                 "request_id bigint, year int, month int, start date")



def report_windows(requests: DataFrame) -> DataFrame:
    """Months covered by each window of each requested report:
    month {m}; trimester max(1, m-2)..m; year 1..m."""
    m = F.col("month")
    bounds = F.array(
        F.struct(F.lit("month").alias("window"), m.alias("first_month")),
        F.struct(F.lit("trimester").alias("window"),
                 F.greatest(F.lit(1), m - 2).alias("first_month")),
        F.struct(F.lit("year").alias("window"), F.lit(1).alias("first_month")),
    )
    return (requests.select("request_id", "month", F.inline(bounds))
            .select("request_id", "window",
                    F.explode(F.sequence("first_month", "month")).alias("month_no"))
            .select("request_id", "window", F.col("month_no").cast("int").alias("month_no"),
                    month_token("month_no").alias("month_token")))


def requested_months(requests: DataFrame) -> list[int]:
    """Month numbers that any window of any requested report covers.

    There are at most 12, so they are taken to the driver: as a literal
    filter on a month derived from the file name, they let Spark skip the
    other months' export files when it lists the input, instead of opening
    and discarding them."""
    months = report_windows(requests).select("month_no").distinct().collect()
    return sorted(r.month_no for r in months)


def report_calendar(requests: DataFrame) -> DataFrame:
    """Start, end, label, days and hours of each window of each report.

    The year window starts at ``start`` (1 January when NULL). The
    trimester starts at the first of month m-2; for m <= 3 its label starts
    at ``start`` while its day count starts on 1 January."""
    y, m = F.col("year"), F.col("month")
    first = F.make_date(y, m, F.lit(1))
    end = F.last_day(first)
    january = F.make_date(y, F.lit(1), F.lit(1))
    start = F.coalesce(F.col("start"), january)
    early = m <= 3
    trimester_first = F.add_months(first, -2)
    windows = F.array(
        F.struct(F.lit("month").alias("window"), first.alias("window_start"),
                 first.alias("days_from")),
        F.struct(F.lit("trimester").alias("window"),
                 F.when(early, start).otherwise(trimester_first).alias("window_start"),
                 F.when(early, january).otherwise(trimester_first).alias("days_from")),
        F.struct(F.lit("year").alias("window"), start.alias("window_start"),
                 start.alias("days_from")),
    )
    ndays = (F.datediff("window_end", "days_from") + 1).cast("int")
    return (requests.select("request_id", end.alias("window_end"), F.inline(windows))
            .select("request_id", "window", "window_start", "window_end",
                    F.concat(F.date_format("window_start", "dd/MM/yyyy"), F.lit(" - "),
                             F.date_format("window_end", "dd/MM/yyyy")).alias("label"),
                    ndays.alias("ndays"),
                    (ndays * 24).cast("int").alias("hours")))


# --- measures ------------------------------------------------------------------

def month_cluster_measures(jobs: DataFrame, policy: SitePolicy = DEFAULT_POLICY) -> DataFrame:
    """The six report measures per month and cluster, billed time in
    seconds. At most 12 x (number of clusters) rows whatever the data size;
    rows without a known month are left out."""
    reported = F.col("agency") == policy.reported_agency
    paid = funded(policy)
    return (jobs.filter(F.col("month_no").isNotNull())
            .groupBy("month_no", "cluster")
            .agg(F.count(F.when(F.col("outcome") == "COMPLETED", 1)).alias("completed_jobs"),
                 F.count(F.when(F.col("outcome") == "FAILED", 1)).alias("failed_jobs"),
                 F.count(F.when(paid, 1)).alias("jobs"),
                 F.sum(F.when(paid, F.col("billed_seconds"))).alias("used_seconds"),
                 F.count(F.when(reported, 1)).alias("ehpc_jobs"),
                 F.sum(F.when(reported, F.col("billed_seconds"))).alias("ehpc_seconds")))


_SUMMED = ("completed_jobs", "failed_jobs", "jobs", "used_seconds", "ehpc_jobs", "ehpc_seconds")


def window_totals(jobs: DataFrame, requests: DataFrame,
                  policy: SitePolicy = DEFAULT_POLICY) -> DataFrame:
    """Report measures per request, window and cluster with billed time in
    seconds; every cell present, zero where no job ran."""
    per_month = month_cluster_measures(jobs, policy)
    cells = (report_windows(requests).select("request_id", "window", "month_no")
             .withColumn("cluster", F.explode(_clusters_array(policy))))
    filled = cells.join(F.broadcast(per_month), ["month_no", "cluster"], "left")
    return (filled.groupBy("request_id", "window", "cluster")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in _SUMMED]))


def usage_report(jobs: DataFrame, requests: DataFrame,
                 policy: SitePolicy = DEFAULT_POLICY) -> DataFrame:
    """The six report measures per requested month, window and cluster:
    completed and failed jobs of every agency, jobs and billed hours of
    funded agencies, and the same for the reported agency alone."""
    totals = window_totals(jobs, requests, policy)
    return totals.select(
        "request_id", "window", "cluster", "completed_jobs", "failed_jobs", "jobs",
        hours_of(F.col("used_seconds")).alias("used_hours"), "ehpc_jobs",
        hours_of(F.col("ehpc_seconds")).alias("ehpc_hours"))


def utilisation_report(usage: DataFrame, calendar: DataFrame,
                       policy: SitePolicy = DEFAULT_POLICY) -> DataFrame:
    """Share of each cluster's node capacity that billed work used, per
    request and window. Ratios can exceed 1: GPU work is billed in GPU-hours."""
    nodes_map = F.create_map(*[x for c, n in policy.cluster_nodes.items()
                               for x in (F.lit(c), F.lit(n))])
    nodes = F.try_element_at(nodes_map, F.col("cluster")).cast("int")
    joined = usage.join(calendar.select("request_id", "window", "hours"),
                        ["request_id", "window"])
    available = nodes.cast("double") * F.col("hours").cast("double")
    return joined.select(
        "request_id", "window", "cluster", nodes.alias("nodes"),
        available.alias("available_hours"), "used_hours",
        (F.col("used_hours") / available).alias("utilisation"),
        (F.col("ehpc_hours") / available).alias("ehpc_utilisation"))


def monthly_usage_series(jobs: DataFrame, policy: SitePolicy = DEFAULT_POLICY) -> DataFrame:
    """The six measures for every month 1-12 and cluster, zeros where no job
    ran: one series for trend charts."""
    spark = jobs.sparkSession
    grid = (spark.range(1, 13).select(F.col("id").cast("int").alias("month_no"))
            .withColumn("cluster", F.explode(_clusters_array(policy))))
    per_month = month_cluster_measures(jobs, policy)
    filled = grid.join(F.broadcast(per_month), ["month_no", "cluster"], "left")
    zero = F.lit(0).cast("bigint")
    return filled.select(
        "month_no", "cluster",
        F.coalesce("completed_jobs", zero).alias("completed_jobs"),
        F.coalesce("failed_jobs", zero).alias("failed_jobs"),
        F.coalesce("jobs", zero).alias("jobs"),
        hours_of(F.col("used_seconds")).alias("used_hours"),
        F.coalesce("ehpc_jobs", zero).alias("ehpc_jobs"),
        hours_of(F.col("ehpc_seconds")).alias("ehpc_hours"))


def monthly_hours_change(jobs: DataFrame, policy: SitePolicy = DEFAULT_POLICY) -> DataFrame:
    """Month-over-month change in funded billed hours per cluster. The window
    runs over the 12-row series of each cluster, never over job rows."""
    series = monthly_usage_series(jobs, policy).select("month_no", "cluster", "used_hours")
    previous = F.lag("used_hours").over(Window.partitionBy("cluster").orderBy("month_no"))
    with_prev = series.withColumn("previous_hours", previous)
    change = F.col("used_hours") - F.col("previous_hours")
    return with_prev.select(
        "month_no", "cluster", "used_hours", "previous_hours", change.alias("change"),
        F.when(F.col("previous_hours") != 0, change / F.col("previous_hours"))
        .alias("pct_change"))


def account_usage_report(jobs: DataFrame, requests: DataFrame,
                         policy: SitePolicy = DEFAULT_POLICY) -> DataFrame:
    """Jobs and billed hours per account, cluster and report window, for
    billing each project. Job rows are first reduced per month, account and
    cluster; only that reduced table meets the (small) window list."""
    per_month = (jobs.filter(F.col("month_no").isNotNull())
                 .groupBy("month_no", "Account", "cluster")
                 .agg(F.count(F.lit(1)).alias("jobs"),
                      F.count(F.when(F.col("outcome") == "COMPLETED", 1)).alias("completed_jobs"),
                      F.sum("billed_seconds").alias("seconds")))
    # Only 12 month keys: the window list is broadcast (after a size check) so
    # the join never hashes all accounts of a month into one task.
    windows = broadcast_if_small(report_windows(requests).select("request_id", "window", "month_no"))
    return (per_month.join(windows, "month_no")
            .groupBy("request_id", "window", "Account", "cluster")
            .agg(F.sum("jobs").cast("bigint").alias("jobs"),
                 F.sum("completed_jobs").cast("bigint").alias("completed_jobs"),
                 hours_of(F.sum("seconds")).alias("hours"))
            .select("request_id", "window", "Account", "cluster",
                    classify_agency("Account", policy).alias("agency"),
                    "jobs", "completed_jobs", "hours"))


# --- macros ----------------------------------------------------------------------

def decimal_text(seconds: Column, divisor: int = 3600) -> Column:
    """Exact decimal text of seconds / divisor, never in exponent form,
    trailing zeros dropped but one decimal kept ("12.5", "0.0")."""
    exact = (F.coalesce(seconds, F.lit(0)).cast("decimal(38,0)") / F.lit(divisor))
    text = exact.cast("decimal(38,6)").cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", ".0")


def report_params(totals: DataFrame, calendar: DataFrame, requests: DataFrame,
                  policy: SitePolicy = DEFAULT_POLICY) -> DataFrame:
    """The 70 report macros of each request as ``(request_id, name, value,
    position)`` rows: 54 measures (cluster x measure x window), window labels
    and day counts, month name and year, and the capacity constants.
    ``totals`` is ``window_totals`` (billed time in seconds)."""
    tag = F.element_at(F.create_map(*[x for w, t in WINDOW_TAGS.items()
                                      for x in (F.lit(w), F.lit(t))]), F.col("window"))
    window_no = F.element_at(F.create_map(*[x for i, w in enumerate(WINDOWS)
                                            for x in (F.lit(w), F.lit(i))]), F.col("window"))
    cluster_list = clusters_of(policy)
    cluster_no = F.array_position(F.array(*[F.lit(c) for c in cluster_list]), F.col("cluster"))

    rendered = []
    for i, (column, macro, kind) in enumerate(MEASURES):
        source = column if kind == "count" else column.replace("_hours", "_seconds")
        value = (F.col(source).cast("string") if kind == "count"
                 else decimal_text(F.col(source)))
        rendered.append(F.struct(F.lit(macro).alias("measure"), F.lit(i).alias("measure_no"),
                                 value.alias("value")))
    measures = (totals.select("request_id", "window", "cluster", tag.alias("tag"),
                              window_no.alias("window_no"), cluster_no.alias("cluster_no"),
                              F.inline(F.array(*rendered)))
                .select("request_id",
                        F.concat(F.lower("cluster"), "measure", "tag").alias("name"),
                        "value",
                        (100 + F.col("window_no") * 100 + F.col("cluster_no") * 10
                         + F.col("measure_no")).cast("int").alias("position")))

    labels = calendar.select(
        "request_id", tag.alias("tag"), window_no.alias("window_no"),
        F.inline(F.array(
            F.struct(F.lit("reportPeriod").alias("stem"), F.col("label").alias("value"),
                     F.lit(1).alias("group_no")),
            F.struct(F.lit("ndays").alias("stem"), F.col("ndays").cast("string").alias("value"),
                     F.lit(20).alias("group_no")))))
    labels = labels.select("request_id", F.concat("stem", "tag").alias("name"), "value",
                           (F.col("group_no") + F.col("window_no")).cast("int").alias("position"))

    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    constants = [
        ("reportMonth", F.element_at(names, F.col("month")), 5),
        ("reportYear", F.col("year").cast("string"), 6),
        ("armnodes", F.lit(str(policy.cluster_nodes.get("ARM"))), 7),
        ("amdnodes", F.lit(str(policy.cluster_nodes.get("AMD"))), 8),
        ("gpunodes", F.lit(str(policy.cluster_nodes.get("GPU"))), 9),
        ("percentaviail", F.lit(str(policy.percent_available)), 10),
        ("eurohpcavail", F.lit(str(policy.eurohpc_available)), 11),
        ("monthhours", F.lit(r"{\inteval{\ndays * 24}}"), 30),
        ("hoursTrimester", F.lit(r"{\inteval{\ndaysTrimester * 24}}"), 31),
        ("hoursYear", F.lit(r"{\inteval{\ndaysYear * 24}}"), 32),
    ]
    fixed = requests.select("request_id", F.inline(F.array(*[
        F.struct(F.lit(n).alias("name"), v.alias("value"), F.lit(p).alias("position"))
        for n, v, p in constants])))
    return measures.unionByName(labels).unionByName(fixed)


def report_macros(jobs: DataFrame, requests: DataFrame,
                  policy: SitePolicy = DEFAULT_POLICY) -> DataFrame:
    """All 70 macros of every requested report from one scan of the jobs."""
    return report_params(window_totals(jobs, requests, policy), report_calendar(requests),
                         requests, policy)


# --- reference SQL -----------------------------------------------------------

_WINDOWS_SQL = """
windows AS (
  SELECT request_id, 'month' AS "window", month AS month_no FROM report_requests
  UNION ALL
  SELECT request_id, 'trimester', m FROM report_requests,
         LATERAL (SELECT unnest(range(greatest(1, month - 2), month + 1)) AS m)
  UNION ALL
  SELECT request_id, 'year', m FROM report_requests,
         LATERAL (SELECT unnest(range(1, month + 1)) AS m)
)"""

REPORT_WINDOWS_SQL = "WITH" + _WINDOWS_SQL + """
SELECT request_id, "window", CAST(month_no AS INTEGER) AS month_no,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Ago','Sep','Oct','Nov','Dec'][month_no]
         AS month_token
FROM windows
"""

REPORT_CALENDAR_SQL = """
WITH base AS (
  SELECT request_id, year, month, make_date(year, month, 1) AS f,
         last_day(make_date(year, month, 1)) AS e,
         make_date(year, 1, 1) AS jan1,
         coalesce(start, make_date(year, 1, 1)) AS s
  FROM report_requests
), w AS (
  SELECT request_id, 'month' AS "window", f AS window_start, e AS window_end, f AS days_from
  FROM base
  UNION ALL
  SELECT request_id, 'trimester',
         CASE WHEN month <= 3 THEN s ELSE CAST(f - INTERVAL 2 MONTH AS DATE) END, e,
         CASE WHEN month <= 3 THEN jan1 ELSE CAST(f - INTERVAL 2 MONTH AS DATE) END
  FROM base
  UNION ALL
  SELECT request_id, 'year', s, e, s FROM base
)
SELECT request_id, "window", window_start, window_end,
       strftime(window_start, '%d/%m/%Y') || ' - ' || strftime(window_end, '%d/%m/%Y') AS label,
       CAST(datediff('day', days_from, window_end) + 1 AS INTEGER) AS ndays,
       CAST((datediff('day', days_from, window_end) + 1) * 24 AS INTEGER) AS hours
FROM w
"""

USAGE_REPORT_SQL = ENRICHED_JOBS_SQL + "," + _WINDOWS_SQL + """,
cells AS (
  SELECT w.request_id, w."window", c.cluster, w.month_no
  FROM windows w, (VALUES ('ARM'), ('AMD'), ('GPU')) c(cluster)
)
SELECT cells.request_id, cells."window", cells.cluster,
  count(CASE WHEN j.outcome = 'COMPLETED' THEN 1 END) AS completed_jobs,
  count(CASE WHEN j.outcome = 'FAILED' THEN 1 END) AS failed_jobs,
  count(CASE WHEN j.agency IN ('FCT', 'EHPC') THEN 1 END) AS jobs,
  coalesce(sum(CASE WHEN j.agency IN ('FCT', 'EHPC') THEN j.billed_seconds END), 0) / 3600.0
    AS used_hours,
  count(CASE WHEN j.agency = 'EHPC' THEN 1 END) AS ehpc_jobs,
  coalesce(sum(CASE WHEN j.agency = 'EHPC' THEN j.billed_seconds END), 0) / 3600.0
    AS ehpc_hours
FROM cells LEFT JOIN jobs j ON j.month_no = cells.month_no AND j.cluster = cells.cluster
GROUP BY cells.request_id, cells."window", cells.cluster
"""

UTILISATION_REPORT_SQL = USAGE_REPORT_SQL.replace(
    "\nSELECT cells.request_id", "\n, usage AS (SELECT cells.request_id", 1) + """)
, cal AS (""" + REPORT_CALENDAR_SQL + """)
SELECT u.request_id, u."window", u.cluster,
       CAST(CASE u.cluster WHEN 'ARM' THEN 1632 WHEN 'AMD' THEN 500 WHEN 'GPU' THEN 132 END
            AS INTEGER) AS nodes,
       CAST(CASE u.cluster WHEN 'ARM' THEN 1632 WHEN 'AMD' THEN 500 WHEN 'GPU' THEN 132 END
            AS DOUBLE) * cal.hours AS available_hours,
       u.used_hours,
       u.used_hours / (CASE u.cluster WHEN 'ARM' THEN 1632 WHEN 'AMD' THEN 500
                       WHEN 'GPU' THEN 132 END * cal.hours) AS utilisation,
       u.ehpc_hours / (CASE u.cluster WHEN 'ARM' THEN 1632 WHEN 'AMD' THEN 500
                       WHEN 'GPU' THEN 132 END * cal.hours) AS ehpc_utilisation
FROM usage u JOIN cal ON u.request_id = cal.request_id AND u."window" = cal."window"
"""

MONTHLY_USAGE_SERIES_SQL = ENRICHED_JOBS_SQL + """,
grid AS (
  SELECT CAST(m AS INTEGER) AS month_no, c.cluster
  FROM range(1, 13) t(m), (VALUES ('ARM'), ('AMD'), ('GPU')) c(cluster)
)
SELECT g.month_no, g.cluster,
  count(CASE WHEN j.outcome = 'COMPLETED' THEN 1 END) AS completed_jobs,
  count(CASE WHEN j.outcome = 'FAILED' THEN 1 END) AS failed_jobs,
  count(CASE WHEN j.agency IN ('FCT', 'EHPC') THEN 1 END) AS jobs,
  coalesce(sum(CASE WHEN j.agency IN ('FCT', 'EHPC') THEN j.billed_seconds END), 0) / 3600.0
    AS used_hours,
  count(CASE WHEN j.agency = 'EHPC' THEN 1 END) AS ehpc_jobs,
  coalesce(sum(CASE WHEN j.agency = 'EHPC' THEN j.billed_seconds END), 0) / 3600.0
    AS ehpc_hours
FROM grid g LEFT JOIN jobs j ON j.month_no = g.month_no AND j.cluster = g.cluster
GROUP BY g.month_no, g.cluster
"""

MONTHLY_HOURS_CHANGE_SQL = ENRICHED_JOBS_SQL + """,
grid AS (
  SELECT CAST(m AS INTEGER) AS month_no, c.cluster
  FROM range(1, 13) t(m), (VALUES ('ARM'), ('AMD'), ('GPU')) c(cluster)
), series AS (
  SELECT g.month_no, g.cluster,
    coalesce(sum(CASE WHEN j.agency IN ('FCT', 'EHPC') THEN j.billed_seconds END), 0) / 3600.0
      AS used_hours
  FROM grid g LEFT JOIN jobs j ON j.month_no = g.month_no AND j.cluster = g.cluster
  GROUP BY g.month_no, g.cluster
), lagged AS (
  SELECT *, lag(used_hours) OVER (PARTITION BY cluster ORDER BY month_no) AS previous_hours
  FROM series
)
SELECT month_no, cluster, used_hours, previous_hours, used_hours - previous_hours AS change,
       CASE WHEN previous_hours <> 0 THEN (used_hours - previous_hours) / previous_hours END
         AS pct_change
FROM lagged
"""

ACCOUNT_USAGE_REPORT_SQL = ENRICHED_JOBS_SQL + "," + _WINDOWS_SQL + """
SELECT w.request_id, w."window", j.Account, j.cluster,
       CASE WHEN starts_with(j.Account, 'f') THEN 'FCT'
            WHEN starts_with(j.Account, 'ee') THEN 'EHPC' ELSE 'LOCAL' END AS agency,
       count(*) AS jobs, count(CASE WHEN j.outcome = 'COMPLETED' THEN 1 END) AS completed_jobs,
       coalesce(sum(j.billed_seconds), 0) / 3600.0 AS hours
FROM windows w JOIN jobs j ON j.month_no = w.month_no
GROUP BY w.request_id, w."window", j.Account, j.cluster
"""
