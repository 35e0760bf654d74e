"""Sites ranked by the links that lead to them.

A site passes its score on to the sites it links to, in equal shares; sites that link
to none pass theirs on to all. Each round moves scores one link further and stores the
result, so a lost executor never repeats earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.operators.sites import SuffixRules, add_url_sites
from siterank.session import work_folder

# Links of one site that a task handles together; a site with more is spread out.
LINKS_PER_TASK = 100_000

DAMPING = 0.85


def site_links(requests: DataFrame, rules: SuffixRules) -> DataFrame:
    """Distinct links (source, target) between different sites.

    ``requests`` has a ``host`` and the ``referrer`` it was asked for from. Both are
    reduced like untidy URLs; a null or invalid end gives no link.
    """
    named = requests.select("host", "referrer").dropna().distinct()
    named = add_url_sites(named, "referrer", rules, "source", "_source_status")
    named = add_url_sites(named, "host", rules, "target", "_target_status")
    return named.select("source", "target").where(
        F.col("source").isNotNull() & F.col("target").isNotNull() & (F.col("source") != F.col("target"))
    ).distinct()


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def link_rank(links: DataFrame, tolerance: float = 1e-4, damping: float = DAMPING) -> DataFrame:
    """Every linked site with its links in both directions and its score.

    ``links`` has distinct pairs (source, target) of different sites. With N sites the
    scores solve ``score(s) = (1 - damping) / N + damping * (sum of score(a) / linked(a)
    over the sites a linking to s + Z / N)``, Z being the summed score of sites that link
    to none. Each score lies within ``tolerance``, relative to itself, of that solution.
    Without links the result is empty.

    Scores begin at their first term and grow by a step per round. As no step is
    negative, the smallest and largest ratio of two successive steps bound all later
    ones. Their sum is added once the bounds are close enough. On graphs where they
    never are, rounds go on until what is left to hand out is too little to matter.
    """
    links = _stored(links, "links")
    counts = links.groupBy(F.col("source").alias("domain")).agg(F.count("*").alias("linked_sites")).unionByName(
        links.groupBy(F.col("target").alias("domain")).agg(F.count("*").alias("linking_sites")),
        allowMissingColumns=True).groupBy("domain").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("linking_sites", "linked_sites")))
    sites = _stored(counts.withColumn("chunks", F.ceil(F.col("linked_sites") / LINKS_PER_TASK)), "linked-sites")
    total = sites.count()
    if not total:
        return sites.select("domain", "linking_sites", "linked_sites", F.lit(0.0).alias("score"))
    # At most one row per LINKS_PER_TASK links.
    busy = sites.where("chunks > 1").select(F.col("domain").alias("source"), "chunks")
    spread = F.pmod(F.xxhash64("target"), F.coalesce("chunks", F.lit(1)))
    links = _stored(links.join(F.broadcast(busy), "source", "left").select(
        "source", "target", spread.alias("chunk")), "spread-links")
    first = (1 - damping) / total
    scores = sites.select("*", F.lit(first).alias("score"), F.lit(first).alias("step"))
    left = damping
    while True:
        loose = scores.where("linked_sites = 0").agg(F.sum("step")).first()[0] or 0.0
        shares = scores.where("linked_sites > 0").select(
            F.col("domain").alias("source"), (F.col("step") / F.col("linked_sites")).alias("share"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"))
        passed = links.join(shares, ["source", "chunk"]).groupBy(F.col("target").alias("domain")).agg(
            F.sum("share").alias("passed"))
        step = damping * (F.coalesce("passed", F.lit(0.0)) + F.lit(loose / total))
        scores = _stored(scores.drop("before").withColumnRenamed("step", "before").join(passed, "domain", "left").withColumn(
            "step", step).select("domain", "linking_sites", "linked_sites", "chunks",
                                 (F.col("score") + F.col("step")).alias("score"), "step", "before"), "scores")
        ratio = F.when(F.col("before") > 0, F.col("step") / F.col("before")).when(
            F.col("step") > 0, F.lit(float("inf")))
        low, high, weight = scores.agg(
            F.min(ratio), F.max(ratio), F.max(F.col("step") / F.col("score"))).first()
        left *= damping
        least, most = (r / (1 - r) if r < 1 else float("inf") for r in (low or 0.0, high or 0.0))
        if most < float("inf") and (most - least) / 2 * weight <= tolerance:
            rest = (least + most) / 2 * F.col("step")
            break
        if left <= tolerance * first:
            rest = F.lit(0.0)
            break
    return scores.select("domain", "linking_sites", "linked_sites", (F.col("score") + rest).alias("score"))
