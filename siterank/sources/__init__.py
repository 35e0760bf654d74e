"""Readers and writers: the only modules that touch storage."""

from siterank.sources.history import read_rank_history_jdbc, scan_rank_history
from siterank.sources.lookups import (
    load_dimension,
    load_ip_domains,
    read_dimension_tsv,
    read_ip_domains_tsv,
)
from siterank.sources.tables import read_table

__all__ = [
    "load_dimension",
    "load_ip_domains",
    "read_dimension_tsv",
    "read_ip_domains_tsv",
    "read_rank_history_jdbc",
    "read_table",
    "scan_rank_history",
]
