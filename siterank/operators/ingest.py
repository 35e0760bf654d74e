"""From raw log rows to clean hits: typing, cleaning, deduplication, rejects.

All steps are narrow projections and filters except the gateway
deduplication, which is one aggregation with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.config import GATEWAY_COLUMNS, SEARCH_ENGINES
from siterank.functions.text import BEACON_FIELDS, parse_beacon_lines
from siterank.functions.time import gateway_time, utc_day, utc_midnight
from siterank.operators.sites import SuffixRules, add_sites

GATEWAY_HIT_COLUMNS = ("ts", "day", "ip", "visitor_id", "dst_ip", "host")
DEDUPE_KEY = ("ts", "ip", "dst_ip", "host")


def normalize_gateway(raw: DataFrame) -> DataFrame:
    """Keep the fields the ranking needs, typed; no row is dropped.

    ``ts`` is the start time read as UTC and cut to the second (null when it
    is not a real date-time), ``day`` its UTC date; the visitor is the
    address as given.
    """
    typed = raw.select(
        gateway_time("start_time").alias("ts"),
        F.col("user_ip").alias("ip"),
        F.col("user_ip").alias("visitor_id"),
        "dst_ip",
        "host",
    )
    return typed.select("ts", utc_day("ts").alias("day"), "ip", "visitor_id", "dst_ip", "host")


def _kept_gateway(df: DataFrame) -> Column:
    return (
        F.col("ts").isNotNull()
        & F.col("ip").isNotNull()
        & F.col("visitor_id").isNotNull()
        & F.col("host").isNotNull()
    )


def clean_gateway(normalized: DataFrame) -> DataFrame:
    """Drop rows without a time, address, visitor or host; empty text is kept."""
    return normalized.where(_kept_gateway(normalized))


def dedupe_gateway(clean: DataFrame) -> DataFrame:
    """One row per (ts, ip, dst_ip, host); nulls compare equal.

    Since ``ts`` is cut to the second, repeats within a second collapse while
    hosts differing in case, port or subdomain stay apart.
    """
    return clean.dropDuplicates(list(DEDUPE_KEY))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw gateway rows that cleaning drops, with the first failing rule.

    Reasons, in order: ``bad_time``, ``no_ip``, ``no_host``. Together with the
    clean rows they account for every raw row.
    """
    reason = (
        F.when(gateway_time("start_time").isNull(), F.lit("bad_time"))
        .when(F.col("user_ip").isNull(), F.lit("no_ip"))
        .when(F.col("host").isNull(), F.lit("no_host"))
    )
    return raw.select(*GATEWAY_COLUMNS, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def kept_requests(raw: DataFrame) -> DataFrame:
    """Raw gateway rows that cleaning keeps, with all their columns."""
    return raw.where(gateway_time("start_time").isNotNull() & F.col("user_ip").isNotNull()
                     & F.col("host").isNotNull())


def extract_beacon_hits(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed fields of every beacon line; fields that cannot be read are null."""
    return parse_beacon_lines(lines, line).select(*BEACON_FIELDS)


def _with_beacon_sites(lines: DataFrame, rules: SuffixRules, keep_line: bool) -> DataFrame:
    keep = ("line",) if keep_line else ()
    parsed = parse_beacon_lines(lines, "line", keep=keep).select(
        *keep, "ts", "day", "ip", "host", "referrer", "user_agent"
    )
    return add_sites(parsed, "host", rules)


def clean_beacon(lines: DataFrame, rules: SuffixRules) -> DataFrame:
    """Parsed beacon hits with a site, keeping rows with a day, address and site."""
    parsed = _with_beacon_sites(lines, rules, keep_line=False)
    return parsed.where(
        F.col("day").isNotNull() & F.col("ip").isNotNull() & F.col("domain").isNotNull()
    ).select("ts", "day", "ip", "domain", "referrer", "user_agent")


def beacon_rejects(lines: DataFrame, rules: SuffixRules) -> DataFrame:
    """Beacon lines that give no usable hit, with the first missing field.

    Reasons, in order: ``no_day``, ``no_ip``, ``no_domain``.
    """
    parsed = _with_beacon_sites(lines, rules, keep_line=True)
    reason = (
        F.when(F.col("day").isNull(), F.lit("no_day"))
        .when(F.col("ip").isNull(), F.lit("no_ip"))
        .when(F.col("domain").isNull(), F.lit("no_domain"))
    )
    return parsed.select("line", reason.alias("reason")).where(F.col("reason").isNotNull())


def referrer_type(referrer: Column | str, match: str = "host") -> Column:
    """``direct`` for an empty referrer, ``se`` for a search engine, else ``link``.

    With ``match='host'`` a referrer is a search engine when some label of its
    lowercased host (the text after ``://`` up to ``/``, ``?``, ``#`` or ``:``,
    or the whole text without ``://``) is a known engine name. With
    ``match='exact'`` the whole lowercased text must be an engine name. A null
    referrer has a null type.
    """
    r = F.col(referrer) if isinstance(referrer, str) else referrer
    low = F.lower(r)
    engines = F.array(*(F.lit(e) for e in SEARCH_ENGINES))
    if match == "exact":
        is_se = F.array_contains(engines, low)
    elif match == "host":
        host = F.when(
            low.contains("://"), F.regexp_extract(low, r"://([^/?#:]*)", 1)
        ).otherwise(low)
        is_se = F.arrays_overlap(F.split(host, r"\.", -1), engines)
    else:
        raise ValueError(f"unknown referrer match {match!r}; use 'host' or 'exact'")
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(r == "", F.lit("direct"))
        .when(is_se, F.lit("se"))
        .otherwise(F.lit("link"))
    )


def classify_referrers(extracted: DataFrame, match: str = "host") -> DataFrame:
    """One row per distinct non-null referrer: (referrer, referrer_type)."""
    distinct = extracted.select("referrer").where(F.col("referrer").isNotNull()).distinct()
    return distinct.select("referrer", referrer_type("referrer", match).alias("referrer_type"))


def visitor_key(ip: Column | str, os: Column | str, browser: Column | str) -> Column:
    """``ip|os|browser``; null when any part is null."""
    c = [F.col(x) if isinstance(x, str) else x for x in (ip, os, browser)]
    return F.concat(c[0], F.lit("|"), c[1], F.lit("|"), c[2])


def identify_visitors(hits: DataFrame) -> DataFrame:
    """One row per distinct (ip, browser, os) with its visitor key."""
    return (
        hits.select("ip", "browser", "os")
        .distinct()
        .withColumn("visitor_id", visitor_key("ip", "os", "browser"))
    )


def day_grain(hits: DataFrame) -> DataFrame:
    """Stamp every hit at midnight UTC of its day (the coarse time grain)."""
    return hits.withColumn("ts", utc_midnight("day"))
