"""Column expressions used by the operators: addresses, times and log fields.

Every function here returns a ``Column`` built from Spark's own expressions,
so it runs inside whole-stage code generation and never calls Python.
"""

from siterank.functions.net import (
    ipv4_number,
    is_ipv4,
    is_ipv4_with_port,
    strip_blanks,
)
from siterank.functions.text import BEACON_FIELDS, parse_beacon_lines
from siterank.functions.time import (
    bracket_day,
    bracket_parts,
    bracket_time,
    compact_date,
    gateway_time,
    parse_compact_date,
    utc_day,
    utc_midnight,
)

__all__ = [
    "BEACON_FIELDS",
    "bracket_day",
    "bracket_parts",
    "bracket_time",
    "compact_date",
    "gateway_time",
    "ipv4_number",
    "is_ipv4",
    "is_ipv4_with_port",
    "parse_beacon_lines",
    "parse_compact_date",
    "strip_blanks",
    "utc_day",
    "utc_midnight",
]
