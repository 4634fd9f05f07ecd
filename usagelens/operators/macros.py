"""Report-macro files: parsing and comparing versions of a report.

A macro file holds one ``\\def\\name{value}`` line per report value. These
operators read such files as line tables ``(report_file, line_no, line)`` and
find values that differ between versions, or between a published file and
a report rebuilt from the accounting data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A macro definition: name of ASCII letters, value between the first '{' and
# the final '}' (inner braces kept).
MACRO_LINE = r"(?s)^\\def\\([A-Za-z]+)\{(.*)\}$"

# Numbers are equal when within this share of the reference value (or of 1).
RELATIVE_TOLERANCE = 1e-6


def parse_macro_lines(lines: DataFrame, file_col: str = "report_file") -> DataFrame:
    """One row per file and macro name; when a file defines a name twice the
    definition with the higher line_no wins. Other lines are ignored."""
    text = F.regexp_replace(F.col("line"), r"\s+$", "")
    defined = (lines.select(file_col, "line_no", text.alias("text"))
               .filter(F.col("text").rlike(MACRO_LINE))
               .select(file_col, "line_no",
                       F.regexp_extract("text", MACRO_LINE, 1).alias("name"),
                       F.regexp_extract("text", MACRO_LINE, 2).alias("value")))
    latest = F.max(F.struct(F.col("line_no"), F.col("value")))
    return (defined.groupBy(file_col, "name").agg(latest.alias("_d"))
            .select(file_col, "name", F.col("_d.value").alias("value"),
                    F.col("_d.line_no").alias("line_no")))


def values_differ(reference: Column, other: Column) -> Column:
    """True when exactly one side is absent, when both parse as numbers and
    differ by more than 1e-6 x max(1, |reference|), or else when the texts
    differ."""
    return _differ(reference, other, RELATIVE_TOLERANCE)


def compare_values(left: DataFrame, right: DataFrame, keys, value: str = "value",
                   tolerance: float = RELATIVE_TOLERANCE) -> DataFrame:
    """Rows of two versions of a keyed table whose ``value`` differs: present
    on one side only, numbers further apart than ``tolerance`` x max(1,
    |left|), or different text. NULL keys match each other."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    a = left.select(*keys, F.col(value).alias("left_value"))
    b = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col(value).alias("right_value"))
    on = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    both = a.join(b, cond, "full_outer")
    key_cols = [F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys]
    differ = _differ(F.col("left_value"), F.col("right_value"), tolerance)
    return both.filter(differ).select(*key_cols, "left_value", "right_value")


def _number(text: Column) -> Column:
    """The value of a plain decimal number, else NULL (``12d`` is text)."""
    plain = text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    return F.when(plain, text.try_cast("double"))


def _differ(reference: Column, other: Column, tolerance: float) -> Column:
    ref_num, other_num = _number(reference), _number(other)
    both_numbers = ref_num.isNotNull() & other_num.isNotNull()
    scale = F.greatest(F.lit(1.0), F.abs(ref_num))
    return (F.when(reference.isNull() | other.isNull(), reference.isNull() != other.isNull())
            .when(both_numbers, F.abs(ref_num - other_num) > F.lit(tolerance) * scale)
            .otherwise(reference != other))


def compare_reports(macros: DataFrame, lines: DataFrame) -> DataFrame:
    """Macro values that differ between versions of a report in one folder.
    The base of a folder is its file with the smallest name; every other file
    is compared with it, name by name (case-sensitive). The files are those of
    ``lines``, so one that defines no macro is compared too."""
    folder = F.regexp_extract("report_file", r"^(.*)/[^/]*$", 1)
    files = lines.select(folder.alias("folder"), "report_file").distinct()
    bases = files.groupBy("folder").agg(F.min("report_file").alias("base_file"))
    pairs = (files.join(bases, "folder").filter(F.col("report_file") != F.col("base_file"))
             .select("report_file", "base_file"))
    current = macros.select("report_file", "name", "value").join(pairs, "report_file")
    base = (macros.select(F.col("report_file").alias("base_file"), "name",
                          F.col("value").alias("base_value"))
            .join(pairs, "base_file"))
    both = current.join(base, ["report_file", "base_file", "name"], "full_outer")
    return (both.filter(values_differ(F.col("base_value"), F.col("value")))
            .select("report_file", "base_file", "name", "base_value", "value"))


def report_month_of(path: Column) -> tuple[Column, Column]:
    """Year and month of a report file stored under ``.../YYYY/MM/<file>``."""
    pattern = r"(?:^|/)(\d{4})/(\d{2})/[^/]*$"
    return (F.regexp_extract(path, pattern, 1).try_cast("int"),
            F.regexp_extract(path, pattern, 2).try_cast("int"))


def compare_with_published(published: DataFrame, computed: DataFrame, requests: DataFrame,
                           lines: DataFrame) -> DataFrame:
    """Every macro that differs between a published file and the rebuilt
    report of each request for the same year and month (requests with a
    custom start are not comparable and are skipped). Published files are those of
    ``lines``, also when they define no macro."""
    year, month = report_month_of(F.col("report_file"))
    files = (lines.select("report_file").distinct()
             .select("report_file", year.alias("year"), month.alias("month")))
    plain = (requests.filter(F.col("start").isNull())
             .select("request_id", "year", "month"))
    pairs = files.join(plain, ["year", "month"]).select("report_file", "request_id")
    left = (published.select("report_file", "name", F.col("value").alias("published_value"))
            .join(pairs, "report_file"))
    right = (computed.select("request_id", "name", F.col("value").alias("computed_value"))
             .join(pairs, "request_id"))
    both = left.join(right, ["report_file", "request_id", "name"], "full_outer")
    return (both.filter(values_differ(F.col("computed_value"), F.col("published_value")))
            .select("report_file", "request_id", "name", "published_value", "computed_value"))


# --- reference SQL -----------------------------------------------------------

PARSED_MACROS_SQL = r"""
WITH stripped AS (
  SELECT report_file, line_no, regexp_replace(line, '\s+$', '') AS text FROM published_macros
), defined AS (
  SELECT report_file, line_no,
         regexp_extract(text, '^\\def\\([A-Za-z]+)\{(.*)\}$', 1) AS name,
         regexp_extract(text, '^\\def\\([A-Za-z]+)\{(.*)\}$', 2) AS value
  FROM stripped WHERE regexp_matches(text, '^\\def\\([A-Za-z]+)\{(.*)\}$')
), macros AS (
  SELECT report_file, name, arg_max(value, line_no) AS value, max(line_no) AS line_no
  FROM defined GROUP BY report_file, name
)"""

PARSE_PUBLISHED_MACROS_SQL = PARSED_MACROS_SQL + """
SELECT report_file, name, value, line_no FROM macros
"""

COMPARE_REPORTS_SQL = PARSED_MACROS_SQL + r""",
files AS (
  SELECT DISTINCT regexp_extract(report_file, '^(.*)/[^/]*$', 1) AS folder, report_file
  FROM published_macros
), pairs AS (
  SELECT f.report_file, b.base_file FROM files f
  JOIN (SELECT folder, min(report_file) AS base_file FROM files GROUP BY folder) b
    ON f.folder = b.folder
  WHERE f.report_file <> b.base_file
), names AS (
  SELECT p.report_file, p.base_file, m.name FROM pairs p JOIN macros m ON m.report_file = p.report_file
  UNION
  SELECT p.report_file, p.base_file, m.name FROM pairs p JOIN macros m ON m.report_file = p.base_file
), joined AS (
  SELECT n.report_file, n.base_file, n.name, b.value AS base_value, c.value AS value
  FROM names n
  LEFT JOIN macros c ON c.report_file = n.report_file AND c.name = n.name
  LEFT JOIN macros b ON b.report_file = n.base_file AND b.name = n.name
)
SELECT report_file, base_file, name, base_value, value FROM joined
WHERE (base_value IS NULL) <> (value IS NULL)
   OR (base_value IS NOT NULL AND value IS NOT NULL AND (
       CASE WHEN TRY_CAST(base_value AS DOUBLE) IS NOT NULL AND TRY_CAST(value AS DOUBLE) IS NOT NULL
            THEN abs(TRY_CAST(base_value AS DOUBLE) - TRY_CAST(value AS DOUBLE))
                 > 1e-6 * greatest(1.0, abs(TRY_CAST(base_value AS DOUBLE)))
            ELSE base_value <> value END))
"""
