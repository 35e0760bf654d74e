"""What a ranking service publishes about each site, from both logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.config import UNKNOWN_CLIENT
from siterank.operators.geo import add_location
from siterank.operators.sites import site_key

_LABELS = {"top_country": "country", "top_browser": "browser", "top_referrer": "referrer_type"}

# What top_labels reads of a hit.
AUDIENCE_COLUMNS = ("domain", "visitor_id", "ip", "browser", "referrer_type")


def top_labels(hits: DataFrame, geo_ranges: DataFrame) -> DataFrame:
    """Per site, the country, browser and referrer type with the most distinct visitors.

    Hits are first reduced to distinct visitors, so a visitor is located once however
    many hits there are. Null, empty and unknown labels don't compete; of equally
    frequent labels the first by name wins. A site without a label has null.
    """
    visitors = hits.select(*AUDIENCE_COLUMNS).distinct()
    located = add_location(visitors, "ip", geo_ranges)
    pairs = F.array(*(F.struct(F.lit(name).alias("kind"), F.col(column).alias("label"))
                      for name, column in _LABELS.items()))
    labels = located.select("domain", "visitor_id", F.inline(pairs)).where(
        F.col("label").isNotNull() & ~F.col("label").isin("", UNKNOWN_CLIENT))
    counts = labels.groupBy("domain", "kind", "label").agg(F.count_distinct("visitor_id").alias("visitors"))
    first = F.struct((-F.col("visitors")).alias("less"), "label")
    return counts.groupBy("domain").agg(*(
        F.min(F.when(F.col("kind") == name, first))["label"].alias(name) for name in _LABELS))


def site_profiles(gateway: DataFrame, beacon: DataFrame, ranks: DataFrame, geo_ranges: DataFrame) -> DataFrame:
    """One row per site of either log: best rank, reach, page views and main audience.

    ``best_rank`` and ``best_day`` are the site's smallest daily rank and the first day it
    held it, null without one. ``visitors`` are the distinct addresses of its gateway hits
    over all days together, ``page_views`` these hits; both are 0 without any.
    """
    reach = gateway.groupBy("domain", "ip").agg(F.count("*").alias("hits")).groupBy("domain").agg(
        F.count("ip").alias("visitors"), F.sum("hits").alias("page_views"))
    best = ranks.groupBy("domain").agg(F.min(F.struct("rank", "day")).alias("best"))
    seen = beacon.select("domain").distinct()
    sites = reach.join(seen, "domain", "full").join(best, "domain", "left").join(
        top_labels(beacon, geo_ranges), "domain", "left")
    return sites.select(
        "domain", site_key("domain").alias("site_id"), F.col("best.rank").alias("best_rank"),
        F.col("best.day").alias("best_day"), F.coalesce("visitors", F.lit(0)).alias("visitors"),
        F.coalesce("page_views", F.lit(0)).alias("page_views"), *_LABELS)
