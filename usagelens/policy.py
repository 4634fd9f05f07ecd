"""Site rules of the usage report, kept in one frozen object.

Every rule that decides how an accounting row is classified or billed lives
here, so a site with other partitions, accounts or capacities changes one
value instead of an expression buried in a query.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping

# Month tokens as they appear in export file names, January to December.
# August is exported with the Portuguese abbreviation "Ago".
MONTH_TOKENS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                "Jul", "Ago", "Sep", "Oct", "Nov", "Dec")

# Full English month names, January to December, used in report labels.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")

# Hardware clusters in report order.
CLUSTERS = ("ARM", "AMD", "GPU")

# Report windows in report order, with the suffix each gives a macro name.
WINDOWS = ("month", "trimester", "year")
WINDOW_TAGS = MappingProxyType({"month": "", "trimester": "Trimester", "year": "Year"})


def _frozen(mapping: Mapping) -> Mapping:
    return MappingProxyType(dict(mapping))


@dataclass(frozen=True)
class SitePolicy:
    """Classification and billing rules of one compute site.

    Rules are ordered: the first matching rule wins and a NULL value falls
    through to the default, exactly as the accounting report expects.
    """

    # Extra month tokens accepted besides MONTH_TOKENS ("Aug" for August).
    month_aliases: Mapping[str, int] = field(default_factory=lambda: _frozen({"Aug": 8}))
    # (substring of Partition, cluster), tested in order; the default otherwise.
    cluster_rules: tuple[tuple[str, str], ...] = (("arm", "ARM"), ("a100", "GPU"))
    default_cluster: str = "AMD"
    # (prefix of Account, agency), tested in order; the default otherwise.
    agency_rules: tuple[tuple[str, str], ...] = (("f", "FCT"), ("ee", "EHPC"))
    default_agency: str = "LOCAL"
    # Agencies whose jobs are billed in the report, and the one reported apart.
    funded_agencies: tuple[str, ...] = ("FCT", "EHPC")
    reported_agency: str = "EHPC"
    # Partitions whose name contains this marker are billed by GPUs.
    gpu_marker: str = "a100"
    cpus_per_gpu: int = 32
    gpus_per_node: int = 4
    # Capacity constants printed in the report: nodes per cluster and shares.
    cluster_nodes: Mapping[str, int] = field(
        default_factory=lambda: _frozen({"ARM": 1632, "AMD": 500, "GPU": 132}))
    percent_available: float = 0.8
    eurohpc_available: float = 0.35

    def clusters(self) -> tuple[str, ...]:
        """Every cluster that has a capacity or that a partition can belong to."""
        ruled = [cluster for _, cluster in self.cluster_rules]
        return tuple(dict.fromkeys([*self.cluster_nodes, *ruled, self.default_cluster]))

    def month_map(self) -> dict[str, int]:
        """Every accepted month token with its month number."""
        tokens = {token: number for number, token in enumerate(MONTH_TOKENS, start=1)}
        tokens.update(self.month_aliases)
        return tokens


DEFAULT_POLICY = SitePolicy()
