"""How visitors move: the reach of sites over a week, ways between sites, pages of a visit.

Rows are first reduced to distinct seconds or days of each visitor, in aggregations that
combine map-side. Windows then run over one visitor's seconds of a day (86,400 at most)
or one visitor's days, so neither a busy site nor a busy address fills a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siterank.config import SESSION_GAP_SECONDS
from siterank.operators.sessions import VISIT_KEY
from siterank.session import materialize


def _present(visits: DataFrame, last, days: int, of: tuple[str, ...]) -> DataFrame:
    """Visitors seen within ``days`` days, for every day up to ``last`` and each ``of``.

    A visitor counts from a visit until ``days`` days later and once at a time, so each
    stay adds one on its first day and takes one away after its last. Summing these
    changes day by day gives the numbers without repeating visits for each day.
    """
    before = Window.partitionBy(*of, "ip").orderBy("day")
    apart = lambda one, other: F.coalesce(F.datediff(other, one) > days, F.lit(True)).cast("int")
    stays = visits.select(*of, "ip", "day").distinct().withColumn(
        "comes", apart(F.lag("day").over(before), "day")).withColumn(
        "goes", apart("day", F.lead("day").over(before)))
    changes = stays.select(*of, F.inline(F.array(
        F.struct(F.col("day").alias("day"), F.col("comes").alias("change")),
        F.struct(F.date_add("day", days).alias("day"), (-F.col("goes")).alias("change")))))
    by_day = Window.partitionBy(*of).orderBy("day")
    known = changes.groupBy(*of, "day").agg(F.sum("change").alias("change")).where(
        F.col("day") <= F.lit(last)).withColumn(
        "visitors", F.sum("change").over(by_day)).withColumn(
        "until", F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last)))
    return known.where("visitors > 0").select(
        *of, F.explode(F.sequence("day", "until")).alias("day"), "visitors")


def weekly_reach(hits: DataFrame, days: int = 7) -> DataFrame:
    """Distinct visitors of each site over the last ``days`` days, day by day.

    One row per day and site with a hit on that day or in the ``days - 1`` before it, up
    to the latest day with any hit. ``reach`` is the share of all visitors in that time.
    """
    visits = materialize(hits.select("day", "domain", "ip").distinct())
    last = visits.agg(F.max("day")).first()[0]
    everyone = _present(visits, last, days, ()).withColumnRenamed("visitors", "everyone")
    return _present(visits, last, days, ("domain",)).join(everyone, "day").select(
        "day", "domain", "visitors", (F.col("visitors") / F.col("everyone")).alias("reach"))


def site_flows(hits: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Moves of visitors from one site to the next, at most ``gap`` seconds apart.

    A visitor's hits of a day are ordered by time, those of one second by site name.
    ``share`` is the part of the moves away from ``domain`` that lead to ``next_domain``.
    """
    seen = hits.select("day", "ip", "ts", "domain").distinct()
    inside = seen.select("ip", "domain", F.lead("domain").over(
        Window.partitionBy("day", "ip", "ts").orderBy("domain")).alias("next_domain"))
    # Between two seconds, only the last site of one and the first of the other matter.
    later = Window.partitionBy("day", "ip").orderBy("ts")
    between = seen.groupBy("day", "ip", "ts").agg(
        F.min("domain").alias("first"), F.max("domain").alias("domain")).select(
        "ip", "domain", F.lead("first").over(later).alias("next_domain"),
        (F.unix_seconds(F.lead("ts").over(later)) - F.unix_seconds("ts")).alias("apart")).where(
        F.col("apart") <= gap).drop("apart")
    moves = materialize(inside.unionByName(between).where("domain <> next_domain").groupBy(
        "domain", "next_domain", "ip").count().groupBy("domain", "next_domain").agg(
        F.sum("count").alias("moves"), F.count("ip").alias("visitors")))
    away = moves.groupBy("domain").agg(F.sum("moves").alias("away"))
    return moves.join(away, "domain").select(
        "domain", "next_domain", "moves", "visitors", (F.col("moves") / F.col("away")).alias("share"))


def page_report(views: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Views, visitors, entries, exits and bounces of every page over all days.

    ``views`` has ``ts``, ``day``, ``ip``, ``domain`` and ``page``, none null. Views of one
    second are ordered by page. A bounce is a session that saw this page only.
    """
    seconds = views.groupBy(*VISIT_KEY, "ts").agg(F.min("page").alias("first"), F.max("page").alias("last"))
    visit = Window.partitionBy(*VISIT_KEY).orderBy("ts")
    since = F.unix_seconds("ts") - F.unix_seconds(F.lag("ts").over(visit))
    numbered = seconds.withColumn("starts", F.coalesce(since > gap, F.lit(True)).cast("int")).withColumn(
        "session", F.sum("starts").over(visit))
    sessions = numbered.groupBy(*VISIT_KEY, "session").agg(
        F.min_by("first", "ts").alias("entry"), F.max_by("last", "ts").alias("exit"),
        (F.min("first") == F.max("last")).alias("bounce"))
    one, none = F.lit(1), F.lit(0)
    ends = sessions.select("domain", F.inline(F.array(
        F.struct(F.col("entry").alias("page"), one.alias("entries"), none.alias("exits"),
                 F.col("bounce").cast("int").alias("bounces")),
        F.struct(F.col("exit").alias("page"), none.alias("entries"), one.alias("exits"),
                 none.alias("bounces")))))
    seen = views.groupBy("domain", "page", "ip").count().select(
        "domain", "page", F.col("count").alias("views"), one.alias("visitors"))
    sums = ("views", "visitors", "entries", "exits", "bounces")
    return seen.unionByName(ends, allowMissingColumns=True).groupBy("domain", "page").agg(
        *(F.coalesce(F.sum(c), none).cast("long").alias(c) for c in sums))
