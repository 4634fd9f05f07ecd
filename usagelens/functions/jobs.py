"""Column rules for accounting rows.

Each function maps input columns to one output ``Column`` built only from
Spark's own expressions, so every rule stays inside whole-stage code
generation and can be pushed, pruned and folded by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from usagelens.policy import DEFAULT_POLICY, MONTH_TOKENS, SitePolicy

# Shape of a CPU-time duration: "[D-]HH:MM:SS[.fff]" or "MM:SS[.fff]".
_DURATION = r"^(?:(?:\d+-)?\d+:\d+:\d+(?:\.\d+)?|\d+:\d+(?:\.\d+)?)$"

# First GPU count in an AllocTRES list, as in "gres/gpu=4".
GPU_COUNT_PATTERN = r"gres/gpu=(\d+)"

# First GPU count stated with a GPU type, as in "gres/gpu:a100=4".
TYPED_GPU_COUNT_PATTERN = r"gres/gpu:[^=,]+=(\d+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """Text after the last '/' of a path.

    File-name rules run on every row, so they use plain string search
    (``substring_index``, ``instr``) rather than regular expressions."""
    return F.substring_index(_col(path), "/", -1)


def period_of(path: Column | str) -> Column:
    """Period token of an export file: base name text after the first '_' up
    to the next '.'; NULL when the base name has no '_'."""
    name = base_name(path)
    after = name.substr(F.instr(name, "_") + 1, F.length(name))
    return F.when(name.contains("_"), F.substring_index(after, ".", 1))


def is_job_file(path: Column | str, prefix: str = "jobs") -> Column:
    """True for export files whose base name starts with the prefix."""
    return base_name(path).startswith(prefix)


def month_number(period: Column | str, policy: SitePolicy = DEFAULT_POLICY) -> Column:
    """Month number 1-12 of a period token, NULL for unknown tokens."""
    pairs = [x for token, number in policy.month_map().items()
             for x in (F.lit(token), F.lit(number))]
    return F.try_element_at(F.create_map(*pairs), _col(period)).cast("int")


def month_token(month_no: Column | str) -> Column:
    """Export token (Jan ... Ago ... Dec) of a month number."""
    return F.try_element_at(F.array(*[F.lit(t) for t in MONTH_TOKENS]), _col(month_no))


def normalize_state(state: Column | str) -> Column:
    """State with whatever follows 'CANCELLED' removed ('CANCELLED by 12')."""
    return F.regexp_replace(_col(state), r"(?s)CANCELLED.*", "CANCELLED")


def job_outcome(state: Column | str) -> Column:
    """'COMPLETED' on an exact match, else 'FAILED' (NULL included)."""
    return F.when(_col(state) == "COMPLETED", F.lit("COMPLETED")).otherwise(F.lit("FAILED"))


def classify_cluster(partition: Column | str, policy: SitePolicy = DEFAULT_POLICY) -> Column:
    """Hardware cluster from the partition name; first matching rule wins."""
    p = _col(partition)
    expr = None
    for needle, cluster in policy.cluster_rules:
        cond = p.contains(needle)
        expr = F.when(cond, F.lit(cluster)) if expr is None else expr.when(cond, F.lit(cluster))
    return expr.otherwise(F.lit(policy.default_cluster))


def classify_agency(account: Column | str, policy: SitePolicy = DEFAULT_POLICY) -> Column:
    """Funding agency from the account prefix; first matching rule wins."""
    a = _col(account)
    expr = None
    for prefix, agency in policy.agency_rules:
        cond = a.startswith(prefix)
        expr = F.when(cond, F.lit(agency)) if expr is None else expr.when(cond, F.lit(agency))
    return expr.otherwise(F.lit(policy.default_agency))


def is_gpu_partition(partition: Column | str, policy: SitePolicy = DEFAULT_POLICY) -> Column:
    return _col(partition).contains(policy.gpu_marker)


def legacy_units(partition: Column | str, cpus: Column | str, nodes: Column | str,
                 whole: bool = False, policy: SitePolicy = DEFAULT_POLICY) -> Column:
    """Older billing units: on GPU partitions CPUs / 32, plus 1 unless
    divisible (not truncated, so 48 CPUs give 2.5); elsewhere the node count.
    ``whole=True`` rounds GPU units up instead."""
    c = _col(cpus)
    per_gpu = policy.cpus_per_gpu
    if whole:
        gpu_units = F.ceil(c / F.lit(per_gpu)).cast("double")
    else:
        gpu_units = (c / F.lit(per_gpu)) + F.when(c % per_gpu != 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return (F.when(is_gpu_partition(partition, policy), gpu_units)
            .otherwise(_col(nodes).cast("double")))


def gpu_count(tres: Column | str) -> Column:
    """N of the first 'gres/gpu=N' in AllocTRES, NULL when absent."""
    return F.regexp_extract(_col(tres), GPU_COUNT_PATTERN, 1).try_cast("bigint")


def typed_gpu_count(tres: Column | str) -> Column:
    """N of the first 'gres/gpu:<type>=N' in AllocTRES, NULL when absent."""
    return F.regexp_extract(_col(tres), TYPED_GPU_COUNT_PATTERN, 1).try_cast("bigint")


def billing_units(partition: Column | str, tres: Column | str, nodes: Column | str,
                  policy: SitePolicy = DEFAULT_POLICY) -> Column:
    """Current billing units: on GPU partitions the node count when AllocTRES
    is NULL, else its GPU count, else nodes x 4; elsewhere the node count."""
    n = _col(nodes)
    gpu_units = (F.when(_col(tres).isNull(), n)
                 .otherwise(F.coalesce(gpu_count(tres), n * F.lit(policy.gpus_per_node))))
    return F.when(is_gpu_partition(partition, policy), gpu_units).otherwise(n)


def gpu_billing_rule(tres: Column | str) -> Column:
    """Which billing branch a GPU job took: no_tres, gres_gpu or fallback."""
    t = _col(tres)
    return (F.when(t.isNull(), F.lit("no_tres"))
            .when(t.rlike(GPU_COUNT_PATTERN), F.lit("gres_gpu"))
            .otherwise(F.lit("fallback")))


def billed_seconds(elapsed: Column | str, units: Column | str) -> Column:
    """Run time times billing units as an exact 64-bit product; NULL if either
    input is NULL (or, instead of failing the job, if the product overflows)."""
    return F.try_multiply(_col(elapsed).cast("bigint"), _col(units).cast("bigint"))


def duration_seconds(text: Column | str) -> Column:
    """Seconds of a '[D-]HH:MM:SS' or 'MM:SS.fff' duration; NULL otherwise.

    One regular expression checks the shape; the parts are then cut out with
    plain string functions, so a row costs one match."""
    t = _col(text)
    days = F.when(t.contains("-"), F.substring_index(t, "-", 1).try_cast("double")) \
        .otherwise(F.lit(0.0))
    parts = F.split(F.substring_index(t, "-", -1), ":")

    def part(i: int) -> Column:
        return F.get(parts, i).try_cast("double")

    long_form = days * 86400 + part(0) * 3600 + part(1) * 60 + part(2)
    short_form = part(0) * 60 + part(1)
    return F.when(t.rlike(_DURATION),
                  F.when(F.size(parts) == 3, long_form).otherwise(short_form))


# Job size bands in nodes, as (label, lowest, highest), highest None = open.
SIZE_BANDS = (("1", 1, 1), ("2-4", 2, 4), ("5-16", 5, 16), ("17-64", 17, 64),
              ("65-512", 65, 512), ("513+", 513, None))


def size_band(nodes: Column | str) -> Column:
    """Job size label from the node count; 'unknown' for NULL or below 1."""
    n = _col(nodes)
    expr = F.when(n.isNull() | (n < 1), F.lit("unknown"))
    for label, low, high in SIZE_BANDS:
        cond = (n >= low) if high is None else n.between(low, high)
        expr = expr.when(cond, F.lit(label))
    return expr


def array_master(job_id: Column | str) -> Column:
    """Master job id of an array task id 'digits_digits'; NULL otherwise."""
    j = _col(job_id)
    return F.when(j.rlike(r"^\d+_\d+$"), F.substring_index(j, "_", 1))
