"""Hosts and URLs reduced to sites, destinations resolved, sites keyed.

A site is a registrable domain: the public suffix of a host name plus the one
label before it. Suffix rules come as a table of rows such as ``com``,
``co.test``, ``*.city.test`` (any one label under ``city.test``) and
``!www.city.test`` (an exception to a wildcard).

Matching runs per row as a short chain of broadcast equi-joins, one per
suffix depth, against a table keyed by rule text. Hits are never shuffled
for it, so a site holding a large share of all rows costs nothing extra.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.config import MAX_BROADCAST_ROWS
from siterank.config import log_type_id as _log_type_id
from siterank.functions.net import is_ipv4, is_ipv4_with_port
from siterank.session import bounded, materialize


@dataclass(frozen=True)
class SuffixRules:
    """Suffix rules keyed by the text they match.

    ``keys`` has one row per key with three flags: ``plain`` (the key itself
    is a suffix), ``wild`` (every one-label child of the key is a suffix) and
    ``exc`` (the key is an exception, so its parent is the suffix). ``depth``
    is the largest number of labels in a key.
    """

    keys: DataFrame
    depth: int


def suffix_rules(suffixes: DataFrame) -> SuffixRules:
    """Index a table of suffix rules (column ``rule``).

    Empty rows and comments starting with ``//`` are ignored. The index is
    stored once in the checkpoint folder, so the joins for each suffix depth
    read it instead of recomputing it, and is broadcast when its row count is
    within the bound.
    """
    rule = F.lower(F.trim(F.col("rule")))
    clean = suffixes.select(rule.alias("rule")).where(
        (F.col("rule") != "") & ~F.col("rule").startswith("//")
    )
    is_exc = F.col("rule").startswith("!")
    is_wild = F.col("rule").startswith("*.")
    key = (
        F.when(is_exc, F.expr("substring(rule, 2)"))
        .when(is_wild, F.expr("substring(rule, 3)"))
        .otherwise(F.col("rule"))
    )
    keys = (
        clean.select(
            key.alias("key"),
            (~is_exc & ~is_wild).alias("plain"),
            is_wild.alias("wild"),
            is_exc.alias("exc"),
        )
        .groupBy("key")
        .agg(
            F.bool_or("plain").alias("plain"),
            F.bool_or("wild").alias("wild"),
            F.bool_or("exc").alias("exc"),
        )
    )
    if suffixes.isStreaming:
        raise ValueError("suffix rules must be a static table")
    keys = materialize(keys)
    row = keys.agg(
        F.max(F.size(F.split("key", r"\.", -1))).alias("d"), F.count(F.lit(1)).alias("n")
    ).first()
    depth = int(row["d"] or 0) if row is not None else 0
    rows = int(row["n"] or 0) if row is not None else 0
    return SuffixRules(F.broadcast(keys) if rows <= MAX_BROADCAST_ROWS else keys, depth)


def _label_count(name: Column) -> Column:
    return F.size(F.split(name, r"\.", -1))


def _greatest(cols: list[Column]) -> Column:
    if not cols:
        return F.lit(None).cast("int")
    if len(cols) == 1:
        return cols[0]
    return F.greatest(*cols)


def with_suffix_depth(df: DataFrame, name: str, rules: SuffixRules, out: str) -> DataFrame:
    """Add ``out``: the number of labels of the public suffix of column ``name``.

    The longest matching plain or wildcard rule wins; a matching exception
    rule wins over both and gives its key less the first label. No match
    gives 0. The label count is computed once, as a column of its own.
    """
    df = df.withColumn("_sfx_n", _label_count(F.col(name)))
    n = F.col("_sfx_n")
    tmp = ["_sfx_n"]
    exc_depths, rule_depths = [], []
    for d in range(1, rules.depth + 1):
        s, k, p, w, e = (f"_sfx_{x}{d}" for x in "skpwe")
        tmp += [s, k, p, w, e]
        df = df.withColumn(s, F.when(n >= d, F.substring_index(F.col(name), ".", -d)))
        side = rules.keys.select(
            F.col("key").alias(k), F.col("plain").alias(p), F.col("wild").alias(w),
            F.col("exc").alias(e),
        )
        df = df.join(side, F.col(s) == F.col(k), "left")
        exc_depths.append(F.when(F.col(e), F.lit(d - 1)))
        rule_depths.append(F.when(F.col(p), F.lit(d)))
        if d >= 2:
            rule_depths.append(F.when(F.col(f"_sfx_w{d - 1}") & (n >= d), F.lit(d)))
    if rules.depth:
        top = rules.depth
        rule_depths.append(F.when(F.col(f"_sfx_w{top}") & (n > top), F.lit(top + 1)))
    depth = F.coalesce(_greatest(exc_depths), _greatest(rule_depths), F.lit(0))
    return df.withColumn(f"{out}_labels", n).withColumn(out, depth).drop(*tmp)


def _last_labels(name: str, count: str) -> Column:
    """The last ``count`` dot-separated labels of column ``name``."""
    return F.expr(f"substring_index({name}, '.', -({count}))")


def _strip_port(h: Column) -> Column:
    """``h`` without a trailing ``:digits``."""
    tail = F.substring_index(h, ":", -1)
    has_port = (F.instr(h, ":") > 0) & tail.rlike(r"^[0-9]+\z")
    return F.when(has_port, h.substr(F.lit(1), F.length(h) - F.length(tail) - 1)).otherwise(h)


def add_sites(df: DataFrame, host: str, rules: SuffixRules, out: str = "domain") -> DataFrame:
    """Reduce column ``host`` to its site in column ``out``.

    The host is lowercased. An IPv4 host, with or without a port, is its own
    site. Otherwise a trailing ``:digits`` is removed and the name is cut to
    its public suffix plus one label; a name that matches no rule, or has no
    label before its suffix, is kept whole. A null host gives a null site.
    """
    h = F.lower(F.col(host))
    df = df.withColumn("_site_h", h).withColumn(
        "_site_name", F.when(~is_ipv4_with_port("_site_h"), _strip_port(F.col("_site_h")))
    )
    df = with_suffix_depth(df, "_site_name", rules, "_site_depth")
    name, depth = F.col("_site_name"), F.col("_site_depth")
    site = (
        F.when(F.col("_site_h").isNull(), F.lit(None).cast("string"))
        .when(name.isNull(), F.col("_site_h"))
        .when((depth > 0) & (F.col("_site_depth_labels") > depth),
              _last_labels("_site_name", "_site_depth + 1"))
        .otherwise(name)
    )
    return df.withColumn(out, site).drop("_site_h", "_site_name", "_site_depth",
                                         "_site_depth_labels")


def attach_sites(hosts: DataFrame, rules: SuffixRules, host: str = "host") -> DataFrame:
    """One row per distinct non-null host with its site: (host, domain)."""
    distinct = hosts.select(host).where(F.col(host).isNotNull()).distinct()
    return add_sites(distinct, host, rules).select(F.col(host).alias("host"), "domain")


# A host label that may appear in a site name: 1 to 63 letters of any script,
# digits, '-' or '_'.
_LABEL_PATTERN = r"^[\p{L}0-9_-]{1,63}\z"


def add_url_sites(df: DataFrame, url: str, rules: SuffixRules, out: str = "domain",
                  status: str = "status", decode: bool = False) -> DataFrame:
    """Reduce untidy URLs in column ``url`` to sites, flagging invalid names.

    The text is trimmed, stripped of CR and LF and lowercased; the name
    starts after the first ``//`` and stops before ``/``, space, ``?``,
    ``#``, ``&`` or ``:``; one leading ``www.`` is dropped. A one-label name
    is invalid and a two-label name is kept as it is. A label starting or
    ending with ``-`` or ``_`` is invalid. A name with a label that is not a
    host label, or whose last label starts with a digit, is kept only when it
    is an IPv4 address. Other names are cut to their public suffix plus one
    label, and are invalid without a matching rule or a label before it.
    Invalid names give a null site and status ``invalid``.

    With ``decode`` set, the URL is percent-decoded first and must carry a
    scheme (``://``); a bad escape or a missing scheme is invalid.
    """
    source = F.col(url)
    if decode:
        decoded = F.try_url_decode(source)
        source = F.when(decoded.contains("://"), decoded)
    text = F.regexp_replace(source, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    text = F.lower(F.regexp_replace(text, r"[\r\n]", ""))
    after = F.regexp_replace(text, r"^.*?//", "")
    name = F.regexp_replace(F.regexp_extract(after, r"^([^/ ?#&:]*)", 1), r"^www\.", "")
    df = df.withColumn("_url_name", F.when(F.col(url).isNotNull(), name))
    df = with_suffix_depth(df, "_url_name", rules, "_url_depth")
    nm, depth = F.col("_url_name"), F.col("_url_depth")
    labels = F.split(nm, r"\.", -1)
    n = F.col("_url_depth_labels")
    edge = F.exists(labels, lambda lab: lab.rlike(r"^[-_]|[-_]$"))
    odd = F.exists(labels, lambda lab: ~lab.rlike(_LABEL_PATTERN)) | F.element_at(
        labels, -1
    ).rlike(r"^[0-9]")
    site = (
        F.when(nm.isNull(), F.lit(None).cast("string"))
        .when(n == 1, F.lit(None))
        .when(n == 2, nm)
        .when(edge, F.lit(None))
        .when(odd, F.when(is_ipv4(nm), nm))
        .when((depth > 0) & (n > depth), _last_labels("_url_name", "_url_depth + 1"))
    )
    df = df.withColumn(out, site)
    df = df.withColumn(
        status,
        F.when(F.col(url).isNull(), F.lit(None).cast("string"))
        .when(F.col(out).isNull(), F.lit("invalid"))
        .otherwise(F.lit("ok")),
    )
    return df.drop("_url_name", "_url_depth", "_url_depth_labels")


def sites_from_urls(urls: DataFrame, rules: SuffixRules, url: str = "url",
                    decode: bool = False) -> DataFrame:
    """One row per distinct non-null URL: (url, domain, status)."""
    distinct = urls.select(F.col(url).alias("url")).where(F.col("url").isNotNull()).distinct()
    return add_url_sites(distinct, "url", rules, decode=decode).select("url", "domain", "status")


def add_destinations(df: DataFrame, ip_domains: DataFrame, rules: SuffixRules,
                     dst_ip: str = "dst_ip", host: str = "host", out: str = "domain",
                     max_port: int = 65535) -> DataFrame:
    """Decide each flow's site from its destination address and host.

    The first matching case wins: a null or empty destination gives null; an
    IPv4 host, optionally with a port up to ``max_port``, is kept as it is; a
    null host takes the site the server map gives the destination (compared
    exactly), else null; any other host is reduced like a URL, null when
    invalid. A null site means the flow is dropped.
    """
    mapped = ip_domains.select(F.col("ip").alias("_dst_key"), F.col("domain").alias("_dst_map"))
    df = df.join(bounded(mapped, what="server map"), F.col(dst_ip) == F.col("_dst_key"), "left")
    df = add_url_sites(df, host, rules, out="_dst_url", status="_dst_status")
    d, h = F.col(dst_ip), F.col(host)
    site = (
        F.when(d.isNull() | (d == ""), F.lit(None).cast("string"))
        .when(is_ipv4_with_port(h, max_port), h)
        .when(h.isNull(), F.col("_dst_map"))
        .otherwise(F.col("_dst_url"))
    )
    return df.withColumn(out, site).drop("_dst_key", "_dst_map", "_dst_url", "_dst_status")


def resolve_destinations(flows: DataFrame, ip_domains: DataFrame, rules: SuffixRules,
                         max_port: int = 65535) -> DataFrame:
    """One row per distinct (dst_ip, host) pair, nulls included, with its site."""
    pairs = flows.select("dst_ip", "host").distinct()
    return add_destinations(pairs, ip_domains, rules, max_port=max_port).select(
        "dst_ip", "host", "domain"
    )


def site_key(domain: Column | str) -> Column:
    """The stable site key: lowercase hex MD5 of the domain's UTF-8 bytes."""
    c = F.col(domain) if isinstance(domain, str) else domain
    return F.md5(c)


def tag_sites(df: DataFrame, log_type: str) -> DataFrame:
    """Add ``site_id`` and the log type id; an unknown log type is an error."""
    type_id = _log_type_id(log_type)
    return df.withColumn("site_id", site_key("domain")).withColumn(
        "log_type_id", F.lit(type_id).cast("int")
    )


def site_directory(daily_rank: DataFrame) -> DataFrame:
    """Each ranked site once with its key: (site_id, domain)."""
    return daily_rank.select("site_id", "domain").distinct()
