"""Raw log rows to hits: the shared front half of every job.

Both log formats converge on one hits schema::

    ts timestamp, day date, ip string, visitor_id string, domain string
    (+ dst_ip, host for gateway hits; + browser, os, referrer_type for beacon hits)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.operators.blocklist import drop_blocklisted
from siterank.operators.clients import ClientRules, add_client_labels
from siterank.operators.ingest import (
    clean_beacon,
    clean_gateway,
    dedupe_gateway,
    day_grain,
    normalize_gateway,
    referrer_type,
    visitor_key,
)
from siterank.operators.sites import SuffixRules, add_sites

GATEWAY_HITS = ("ts", "day", "ip", "visitor_id", "dst_ip", "host", "domain")
BEACON_HITS = ("ts", "day", "ip", "visitor_id", "domain", "browser", "os", "referrer_type")


def gateway_hits(raw: DataFrame, rules: SuffixRules, blocklist: DataFrame | None = None
                 ) -> DataFrame:
    """Clean, deduplicated gateway hits with their site.

    Rows without a time, address or host are dropped; rows equal in (ts, ip,
    dst_ip, host) collapse; the raw host is then reduced to its site.

    Clean rows are shuffled once, on (ts, ip). That partitioning serves the
    deduplication and also the per-second visit counts of the scoring, whose
    key (day, domain, ip, ts) contains both columns, so the scoring reuses
    it instead of shuffling the hits again. One key holds the requests of
    one address within one second, which keeps partitions even. The visitor
    column, a copy of the address, is added after the shuffle.

    With a ``blocklist``, listed addresses are removed before the shuffle:
    all rows of a deduplication group share one address, so the hits are
    the same as removing them afterwards, and fewer rows move.
    """
    clean = clean_gateway(normalize_gateway(raw)).drop("visitor_id")
    if blocklist is not None:
        clean = drop_blocklisted(clean, blocklist)
    hits = dedupe_gateway(clean.repartition("ts", "ip")).withColumn("visitor_id", F.col("ip"))
    return add_sites(hits, "host", rules).select(*GATEWAY_HITS)


def beacon_hits(lines: DataFrame, rules: SuffixRules, clients: ClientRules,
                match: str = "host", time_grain: str = "second",
                with_referrer: bool = False) -> DataFrame:
    """Typed beacon hits with site, client labels, referrer type and visitor key.

    ``lines`` holds beacon request lines (column ``line``). Repeated lines
    stay repeated. ``time_grain='day'`` stamps every hit at midnight. With
    ``with_referrer`` the decoded referrer is kept as a last column.
    """
    hits = clean_beacon(lines, rules)
    hits = hits.withColumn("referrer_type", referrer_type("referrer", match))
    hits = add_client_labels(hits, "user_agent", clients)
    hits = hits.withColumn("visitor_id", visitor_key("ip", "os", "browser"))
    if time_grain == "day":
        hits = day_grain(hits)
    elif time_grain != "second":
        raise ValueError(f"unknown time grain {time_grain!r}; use 'second' or 'day'")
    return hits.select(*BEACON_HITS, *(("referrer",) if with_referrer else ()))


def marker_lines(log: DataFrame, marker: str = "GET /script.php") -> DataFrame:
    """Lines of a log table (column ``line``) that contain the beacon marker."""
    return log.where(F.col("line").contains(marker)).select("line")
