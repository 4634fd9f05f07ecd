"""usagelens: compute-cluster usage reports and Spark run statistics on Spark.

Job-accounting exports become job counts and billed hours per hardware
cluster and funding agency for a month, a trailing three months and the
year to date, as DataFrames or LaTeX macro files. Spark event logs and
driver logs become per-run stage, task, shuffle and driver-time figures with
statistics across repeated runs. Every operator is a DataFrame
transformation built from Spark's own functions.
"""

from usagelens.policy import CLUSTERS, DEFAULT_POLICY, MONTH_TOKENS, SitePolicy

__all__ = ["CLUSTERS", "DEFAULT_POLICY", "MONTH_TOKENS", "SitePolicy"]
