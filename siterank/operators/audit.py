"""Checks before ranks are published: where input rows went, and which ranks hang on one address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.config import FIRST_HIT_SECONDS, log_type_id
from siterank.functions.text import parse_beacon_lines
from siterank.operators.blocklist import flag_listed
from siterank.operators.ingest import DEDUPE_KEY, normalize_gateway
from siterank.operators.ranking import daily_rank, number_rows
from siterank.operators.sessions import log_rank_score, second_gaps, starts_session
from siterank.operators.sites import SuffixRules, add_sites
from siterank.session import materialize

OUTCOMES = ("ignored", "rejected", "repeated", "blocked", "kept")


def daily_audit(requests: DataFrame, log: DataFrame, blocklist: DataFrame, rules: SuffixRules,
                marker: str = "GET /script.php") -> DataFrame:
    """Input rows of both logs per log type and day, each under exactly one outcome.

    ``requests`` are raw gateway rows, ``log`` holds all lines of the beacon log.
    ``ignored``: lines that are no beacon request; ``rejected``: rows without a needed
    field; ``repeated``: gateway rows that only repeat a hit; ``blocked``: hits of listed
    addresses; ``kept``: hits that are ranked, on ``sites`` sites. Rows without a valid
    day count under a null day.
    """
    groups = normalize_gateway(requests).groupBy("day", *DEDUPE_KEY).agg(F.count("*").alias("rows"))
    usable = F.col("ts").isNotNull() & F.col("ip").isNotNull() & F.col("host").isNotNull()
    gateway = add_sites(groups, "host", rules).select(
        F.lit(log_type_id("gateway")).alias("log_type_id"), "day", "ip", "domain", "rows",
        F.when(usable, "hit").otherwise("rejected").alias("outcome"))

    is_beacon = F.col("line").contains(marker)
    parsed = add_sites(parse_beacon_lines(log.where(is_beacon).select("line")).select("day", "ip", "host"),
                       "host", rules)
    usable = F.col("day").isNotNull() & F.col("ip").isNotNull() & F.col("domain").isNotNull()
    beacon = parsed.select("day", "ip", "domain", F.when(usable, "hit").otherwise("rejected").alias("outcome"))
    other = log.where(~F.coalesce(is_beacon, F.lit(False))).select(F.lit("ignored").alias("outcome"))
    lines = beacon.unionByName(other, allowMissingColumns=True).select(
        F.lit(log_type_id("beacon")).alias("log_type_id"), "day", "ip", "domain",
        F.lit(1).cast("long").alias("rows"), "outcome")

    flagged = flag_listed(gateway.unionByName(lines), blocklist).withColumn("outcome", F.when(
        F.col("outcome") == "hit", F.when(F.col("listed"), "blocked").otherwise("kept")).otherwise(
        F.col("outcome")))
    is_hit = F.col("outcome").isin("blocked", "kept")
    counted = {name: F.when(F.col("outcome") == name, F.when(is_hit, 1).otherwise(F.col("rows")))
               for name in OUTCOMES} | {"repeated": F.when(is_hit, F.col("rows") - 1)}
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    by_site = flagged.withColumn("site", F.when(F.col("outcome") == "kept", F.col("domain"))).groupBy(
        "log_type_id", "day", "site").agg(
        total(F.col("rows")).alias("input_rows"), *(total(v).alias(k) for k, v in counted.items()))
    return by_site.groupBy("log_type_id", "day").agg(
        *(total(F.col(c)).alias(c) for c in ("input_rows", *OUTCOMES)), F.count("site").alias("sites"))


def visitor_impact(hits: DataFrame, log_type: str = "gateway") -> DataFrame:
    """Each day's ranks, and what is left of them without the address that counts most.

    ``score_without`` is the smallest score that taking away one address's hits leaves,
    ``top_ip`` that address (the first in byte order, if several) and ``rank_without``
    the place the site would then have, null if nothing is left.

    Of the visitors with equally many sessions, the one who stayed longest counts most.
    A day has room for few sessions of one visitor, so each site keeps a handful of
    candidates a day, however many visitors it has.
    """
    visitors = second_gaps(hits).groupBy("day", "domain", "ip").agg(
        F.sum("hits").alias("page_views"), F.count_if(starts_session()).alias("sessions"),
        F.sum(F.coalesce("gap", F.lit(FIRST_HIT_SECONDS))).alias("dwell"))
    alike = visitors.groupBy("day", "domain", "sessions").agg(
        F.count("*").alias("visitors"), F.sum("page_views").alias("page_views"),
        F.sum("dwell").alias("dwell"), F.min(F.struct((-F.col("dwell")).alias("less"), "ip")).alias("longest"))
    sites = alike.groupBy("day", "domain").agg(
        F.sum("visitors").alias("visitors"), F.sum("page_views").alias("page_views"),
        F.sum(F.col("visitors") * F.col("sessions")).alias("sessions"),
        F.sum("dwell").alias("dwell_seconds"),
        F.collect_list(F.struct("sessions", "longest.less", "longest.ip")).alias("candidates"))
    left = F.array_min(F.transform("candidates", lambda c: F.struct(
        log_rank_score(F.col("visitors") - 1, F.col("sessions") - c["sessions"],
                       F.col("dwell_seconds") + c["less"]).alias("score"), c["ip"].alias("ip"))))
    scored = sites.select(
        "day", "domain", "visitors", "page_views", "sessions", "dwell_seconds",
        log_rank_score(F.col("visitors"), F.col("sessions"), F.col("dwell_seconds")).alias("score"),
        left.alias("left")).select("*", "left.ip", F.col("left.score").alias("score_without")).drop("left")
    scored = materialize(scored)
    ranks = daily_rank(scored, log_type).select("day", "domain", "score", "rank")

    # Number the reduced scores among all scores, then among themselves: the difference
    # is how many sites come before, the site itself included.
    order = [F.col("score").desc(), F.col("domain").asc(), F.col("reduced").asc()]
    reduced = scored.where("score_without > 0").select(
        "day", "domain", F.col("score_without").alias("score"), F.lit(True).alias("reduced"))
    among_all = number_rows(ranks.select("day", "domain", "score", F.lit(False).alias("reduced")).unionByName(
        reduced), order, ("day",), "place").where("reduced").select("day", "domain", "place")
    places = among_all.join(number_rows(reduced, order, ("day",), "own").select("day", "domain", "own"),
                            ["day", "domain"])
    return ranks.join(scored.select("day", "domain", F.col("ip").alias("top_ip"), "score_without"),
                      ["day", "domain"]).join(places, ["day", "domain"], "left").select(
        "day", "domain", "score", "rank", "top_ip", "score_without",
        (F.col("place") - F.col("own")).alias("rank_without"))
