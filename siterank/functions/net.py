"""Address expressions: blank trimming, IPv4 checks and numeric addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One IPv4 octet: a decimal integer from 0 to 255, at most three digits.
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|0?[0-9]?[0-9])"
IPV4_PATTERN = f"^{_OCTET}(?:\\.{_OCTET}){{3}}\\z"
IPV4_PORT_PATTERN = f"^{_OCTET}(?:\\.{_OCTET}){{3}}(?::[0-9]+)?\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs (``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+$", "")


def is_ipv4(c: Column | str) -> Column:
    """True when the text is four dot-separated integers 0-255, nothing else."""
    return _col(c).rlike(IPV4_PATTERN)


def is_ipv4_with_port(c: Column | str, max_port: int | None = None) -> Column:
    """True for an IPv4 address, optionally followed by ``:port``.

    With ``max_port`` set, the port must also be at most that number.
    """
    x = _col(c)
    shape = x.rlike(IPV4_PORT_PATTERN)
    if max_port is None:
        return shape
    port = F.regexp_extract(x, r":([0-9]+)\z", 1)
    port_ok = (port == "") | (
        (F.length(port) <= 10) & (port.try_cast("bigint") <= F.lit(max_port))
    )
    return shape & port_ok


def ipv4_number(c: Column | str) -> Column:
    """The address as o1*2^24 + o2*2^16 + o3*2^8 + o4, or null when malformed."""
    x = _col(c)
    parts = F.split(x, r"\.")
    value = (
        F.get(parts, 0).cast("bigint") * F.lit(16777216)
        + F.get(parts, 1).cast("bigint") * F.lit(65536)
        + F.get(parts, 2).cast("bigint") * F.lit(256)
        + F.get(parts, 3).cast("bigint")
    )
    return F.when(is_ipv4(x), value)
