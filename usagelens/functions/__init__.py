"""Column-level rules: pure ``Column -> Column`` functions over Spark built-ins."""

from usagelens.functions.events import (
    EVENT_SCHEMA, event_fields, run_id_of,
)
from usagelens.functions.jobs import (
    array_master, base_name, billed_seconds, billing_units, classify_agency,
    classify_cluster, duration_seconds, gpu_billing_rule, gpu_count, is_job_file,
    job_outcome, legacy_units, month_number, month_token, normalize_state, period_of,
    size_band,
)

__all__ = [
    "EVENT_SCHEMA", "array_master", "base_name", "billed_seconds", "billing_units",
    "classify_agency", "classify_cluster", "duration_seconds", "event_fields",
    "gpu_billing_rule", "gpu_count", "is_job_file", "job_outcome",
    "legacy_units", "month_number", "month_token", "normalize_state", "period_of",
    "run_id_of", "size_band",
]
