"""Blocklisted visitor addresses: removal and its measured effect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.session import bounded


def _listed(blocklist: DataFrame) -> DataFrame:
    return blocklist.select(F.col("fraud_ip").alias("_listed_ip")).where(
        F.col("_listed_ip").isNotNull()
    ).distinct()


def drop_blocklisted(hits: DataFrame, blocklist: DataFrame, ip: str = "ip") -> DataFrame:
    """Remove hits whose address equals a listed value exactly.

    Case, spaces and tabs matter; repeated listed values change nothing and
    hits with a null address stay. A blocklist within the broadcast bound is
    shipped to every task; a larger one is joined with a shuffle.
    """
    listed = bounded(_listed(blocklist), what="blocklist")
    return hits.join(listed, F.col(ip) == F.col("_listed_ip"), "left_anti")


def flag_listed(hits: DataFrame, blocklist: DataFrame, ip: str = "ip") -> DataFrame:
    """Add ``listed``: whether the address equals a listed value exactly."""
    listed = bounded(_listed(blocklist), what="blocklist")
    return hits.join(listed, F.col(ip) == F.col("_listed_ip"), "left").withColumn(
        "listed", F.col("_listed_ip").isNotNull()).drop("_listed_ip")


def blocklist_impact(hits: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Per (day, domain): hits and visitors, and how many of each are listed.

    Hits are first counted per visitor, so the second aggregation sees one
    row per (day, domain, ip) however many hits a busy address made.
    """
    listed = bounded(_listed(blocklist), what="blocklist")
    flagged = hits.join(listed, F.col("ip") == F.col("_listed_ip"), "left").withColumn(
        "_blocked", F.col("_listed_ip").isNotNull()
    )
    per_visitor = flagged.groupBy("day", "domain", "ip", "_blocked").agg(
        F.count(F.lit(1)).alias("_hits")
    )
    return per_visitor.groupBy("day", "domain").agg(
        F.sum("_hits").cast("bigint").alias("hits"),
        F.coalesce(F.sum(F.when(F.col("_blocked"), F.col("_hits"))), F.lit(0)).cast("bigint").alias(
            "blocked_hits"
        ),
        F.count("ip").alias("visitors"),
        F.count_if(F.col("_blocked") & F.col("ip").isNotNull()).alias("blocked_visitors"),
    )


def refresh_blocklist(requests: DataFrame, blocklist: DataFrame) -> DataFrame:
    """The blocklist with the addresses added whose requests come mostly from robots.

    ``requests`` has an ``ip`` and its client's ``browser``, a row per request. An address is
    a robot if more than half of its requests have browser ``bot``. Returns each listed
    value and each robot once: ``fraud_ip``, ``requests`` and ``robot_requests`` (0 if never
    seen) and ``listed``, whether it was on the list before. Values are compared exactly
    and no listed one is removed, so refreshing from the result gives the same addresses.
    """
    seen = requests.where(F.col("ip").isNotNull()).groupBy(F.col("ip").alias("fraud_ip")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("browser") == "bot").alias("robot_requests"))
    old = _listed(blocklist).select(F.col("_listed_ip").alias("fraud_ip"), F.lit(True).alias("listed"))
    both = seen.join(old, "fraud_ip", "full").select(
        "fraud_ip", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("requests", "robot_requests")),
        F.coalesce("listed", F.lit(False)).alias("listed"))
    return both.where(F.col("listed") | (2 * F.col("robot_requests") > F.col("requests")))
