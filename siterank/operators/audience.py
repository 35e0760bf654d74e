"""Audience breakdowns: distinct visitors per day, site and label.

Hits are unpivoted to one row per (dimension, label) so that every dimension
of a log type is counted in one aggregation over a single scan. Distinct
counts run as two aggregations that both combine map-side: first per
(group, visitor), then per group, so a busy site or label never sends its
raw hits to a single task. Labels are then replaced by dictionary ids with a
broadcast join; labels without an id are listed separately.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.operators.sites import add_url_sites, site_key
from siterank.session import bounded

GROUP = ("log_type_id", "dimension", "day", "domain", "label")


def approx_distinct(column: str, rsd: float) -> Column:
    """Estimated number of distinct non-null values, at relative standard deviation ``rsd``.

    The HyperLogLog sketches are sparse: a group takes memory by its distinct values,
    so many small groups take little.
    """
    bits = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(bits)))


def _unpivot(hits: DataFrame, dimensions, log_type_id: int) -> DataFrame:
    present = [(d, c) for d, c in dimensions if c in hits.columns]
    if not present:
        return hits.sparkSession.createDataFrame(
            [], "log_type_id int, dimension string, day date, domain string, label string, "
            "visitor_id string"
        )
    pairs = F.array(*(
        F.struct(F.lit(d).alias("dimension"), F.col(c).cast("string").alias("label"))
        for d, c in present
    ))
    return hits.select(
        F.lit(log_type_id).cast("int").alias("log_type_id"),
        "day",
        "domain",
        "visitor_id",
        F.inline(pairs),
    )


def label_visitors(hits: DataFrame, dimensions, log_type_id: int, approx_rsd: float | None = None
                   ) -> DataFrame:
    """Distinct non-null visitors per (log type, dimension, day, domain, label).

    ``dimensions`` lists (dimension, column) pairs; a pair whose column is
    absent from ``hits`` is skipped. With ``approx_rsd`` set, visitors are
    estimated with HyperLogLog sketches at that relative standard deviation.
    """
    rows = _unpivot(hits, dimensions, log_type_id)
    if approx_rsd is None:
        count = F.count_distinct("visitor_id")
    else:
        count = approx_distinct("visitor_id", approx_rsd)
    return rows.groupBy(*GROUP).agg(count.cast("bigint").alias("visitors"))


def _dictionary(dictionary: DataFrame) -> DataFrame:
    return bounded(
        dictionary.select(
            F.col("dimension").alias("_dict_dimension"),
            F.col("name").alias("_dict_name"),
            F.col("id").alias("id"),
        ),
        what="label dictionary",
    )


def _match(counts: DataFrame) -> object:
    return (F.col("dimension") == F.col("_dict_dimension")) & (F.col("label") == F.col("_dict_name"))


def encode_labels(counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Keep labels that equal a dictionary name of their dimension, with its id.

    Labels are compared exactly; two names with one id give two rows.
    """
    joined = counts.join(_dictionary(dictionary), _match(counts), "inner")
    return joined.select(
        "log_type_id",
        "dimension",
        "day",
        site_key("domain").alias("site_id"),
        "label",
        F.col("id").cast("int").alias("id"),
        "visitors",
    )


def unmatched_labels(counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per (dimension, day, domain, label) group whose label has no id.

    Null and empty labels are included; a label repeats once per group.
    """
    left = counts.join(_dictionary(dictionary), _match(counts), "left_anti")
    return left.select("log_type_id", "dimension", "day", "domain", F.col("label").alias("value"))


def dimension_breakdown(hits: DataFrame, dictionary: DataFrame, dimension: str, column: str,
                        log_type_id: int, approx_rsd: float | None = None) -> DataFrame:
    """One dimension's breakdown: (log_type_id, day, site_id, label, id, visitors)."""
    counts = label_visitors(hits, [(dimension, column)], log_type_id, approx_rsd)
    return encode_labels(counts, dictionary).select(
        "log_type_id", "day", "site_id", "label", "id", "visitors"
    )


def referrer_sites(hits: DataFrame, rules) -> DataFrame:
    """Distinct visitors per day, site and referring site.

    ``hits`` carries ``referrer`` and ``visitor_id``; the referrer is reduced
    to a site like an untidy URL. Hits without a valid referring site, and
    referrals from a site to itself, are left out.
    """
    reduced = add_url_sites(
        hits.select("day", "domain", "visitor_id", "referrer"), "referrer", rules,
        out="referring_site", status="_referrer_status",
    )
    return (
        reduced.where(
            F.col("referring_site").isNotNull() & (F.col("referring_site") != F.col("domain"))
        )
        .groupBy("day", "domain", "referring_site")
        .agg(F.count_distinct("visitor_id").alias("visitors"))
    )
