"""Visits, dwell time and the daily site score.

A visitor is an address on one site and day. Hits are ordered by time within
(day, domain, ip); a gap of more than 1,800 s starts a new session; each hit
adds the seconds since the visitor's previous hit (25 for the first), so a
visitor's dwell is 25 + last - first, idle time included.

Skew. Hits are first counted per (day, domain, ip, second). That aggregation
combines map-side and shuffles on a key that includes the second, so even an
address holding a third of all hits spreads over many tasks. The ordered
window then runs over distinct seconds, at most 86,400 rows per visitor and
day, so no window partition can grow with the data.

Spans. No session starts between two hits of a span no longer than the gap, so
a score needs only the first and last hit and the number of hits of each such
span: 48 rows per visitor and day at most, however many hits there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siterank.config import FIRST_HIT_SECONDS, SESSION_GAP_SECONDS

VISIT_KEY = ("day", "domain", "ip")


def visit_seconds(hits: DataFrame, span: int | None = None) -> DataFrame:
    """Hits counted per (day, domain, ip, ts).

    With ``span``, hits are counted per span of so many seconds instead; ``ts`` is
    then the first time in it and ``last`` the last.
    """
    count = F.count(F.lit(1)).alias("hits")
    if span is None:
        return hits.groupBy(*VISIT_KEY, "ts").agg(count)
    t = F.unix_seconds("ts")
    return hits.groupBy(*VISIT_KEY, (t - F.pmod(t, F.lit(span))).alias("_span")).agg(
        F.min("ts").alias("ts"), F.max("ts").alias("last"), count).drop("_span")


def second_gaps(hits: DataFrame, span: int | None = None) -> DataFrame:
    """Distinct visit seconds with ``gap``: seconds since the previous one, null for the first.

    Hits without a time come last with a gap of 0: they only add page views,
    unless the visitor has no other hit. With ``span``, rows are spans as in
    :func:`visit_seconds` and the gap runs from the last hit of the previous one.
    """
    w = Window.partitionBy(*VISIT_KEY).orderBy(F.asc_nulls_last("ts"))
    before = F.lag(F.unix_seconds("ts" if span is None else "last")).over(w)
    gap = F.when(F.row_number().over(w) > 1, F.coalesce(F.unix_seconds("ts") - before, F.lit(0)))
    return visit_seconds(hits, span).withColumn("gap", gap)


def starts_session(gap_seconds: int = SESSION_GAP_SECONDS):
    """Whether a row of :func:`second_gaps` begins a session."""
    return F.col("gap").isNull() | (F.col("gap") > gap_seconds)


def hit_dwell(hits: DataFrame, first_hit: int = FIRST_HIT_SECONDS) -> DataFrame:
    """One row per hit with the seconds it adds to time on site.

    Of hits sharing a second, one carries the gap to the previous second (or
    ``first_hit``) and the others 0.
    """
    gaps = second_gaps(hits)
    lead = F.coalesce(F.col("gap"), F.lit(first_hit)).cast("bigint")
    values = F.concat(F.array(lead), F.array_repeat(F.lit(0).cast("bigint"), F.col("hits").cast("int") - 1))
    return gaps.select("day", "domain", "ip", "ts", F.explode(values).alias("dwell"))


def sessionize(hits: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per distinct (day, domain, ip, ts) with its session number from 1."""
    w = (
        Window.partitionBy(*VISIT_KEY)
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    starts = F.when(starts_session(gap), 1).otherwise(0)
    return second_gaps(hits).select(
        "day", "domain", "ip", "ts", F.sum(starts).over(w).cast("int").alias("session")
    )


def visitor_sessions(hits: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each visitor per day and site."""
    return second_gaps(hits).groupBy(*VISIT_KEY).agg(
        F.count_if(starts_session(gap)).alias("sessions")
    )


def site_metrics(hits: DataFrame, first_hit: int = FIRST_HIT_SECONDS,
                 gap: int = SESSION_GAP_SECONDS, by_span: bool = False) -> DataFrame:
    """Per (day, domain): visitors, page_views, sessions and dwell_seconds.

    All four come out of one aggregation over the distinct visit seconds, or with
    ``by_span`` over spans as long as the session gap, with the same result. Spans
    shuffle fewer rows if hits come from storage. Hits fresh from deduplication are
    partitioned by time and address, so counting their seconds needs no shuffle.
    """
    g = second_gaps(hits, max(gap, 1) if by_span else None)
    dwell = F.coalesce(F.col("gap"), F.lit(first_hit))
    if by_span:
        dwell += F.coalesce(F.unix_seconds("last") - F.unix_seconds("ts"), F.lit(0))
    return g.groupBy("day", "domain").agg(
        F.count_if(F.col("gap").isNull() & F.col("ip").isNotNull()).alias("visitors"),
        F.sum("hits").cast("bigint").alias("page_views"),
        F.count_if(starts_session(gap)).alias("sessions"),
        F.sum(dwell).cast("bigint").alias("dwell_seconds"),
    )


def log_rank_score(visitors, sessions, dwell):
    """The daily site score: (visitors + sessions) / 2 * dwell, in floating point."""
    return (visitors + sessions).cast("double") / F.lit(2.0) * dwell.cast("double")


def daily_score(hits: DataFrame, first_hit: int = FIRST_HIT_SECONDS,
                gap: int = SESSION_GAP_SECONDS, score=log_rank_score,
                by_span: bool = False) -> DataFrame:
    """Visitors, page views, sessions, dwell and the score per day and site.

    ``score`` maps (visitors, sessions, dwell_seconds) columns to the score;
    the default is the LogRank formula, which takes no logarithm. Set ``by_span``
    for stored hits, see :func:`site_metrics`.
    """
    m = site_metrics(hits, first_hit, gap, by_span)
    return m.select(
        "day", "domain", "visitors", "page_views", "sessions", "dwell_seconds",
        score(F.col("visitors"), F.col("sessions"), F.col("dwell_seconds")).alias("score"),
    )


def unique_visitors(hits: DataFrame) -> DataFrame:
    """Distinct addresses per day and site, compared exactly."""
    return hits.groupBy("day", "domain").agg(F.count_distinct("ip").alias("visitors"))


def page_views(hits: DataFrame) -> DataFrame:
    """Hits per day and site."""
    return hits.groupBy("day", "domain").agg(F.count(F.lit(1)).alias("page_views"))


def site_sessions(hits: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per day and site, summed over visitors."""
    return site_metrics(hits, gap=gap).select("day", "domain", "sessions")


def site_dwell(hits: DataFrame, first_hit: int = FIRST_HIT_SECONDS) -> DataFrame:
    """Seconds spent per day and site."""
    return site_metrics(hits, first_hit=first_hit).select("day", "domain", "dwell_seconds")


def mean_session_duration(hits: DataFrame) -> DataFrame:
    """Dwell seconds divided by sessions per day and site."""
    m = site_metrics(hits)
    return m.select(
        "day", "domain",
        F.try_divide(F.col("dwell_seconds").cast("double"), F.col("sessions")).alias("seconds"),
    )


def hourly_traffic(hits: DataFrame) -> DataFrame:
    """Hits and distinct addresses per day, UTC hour (0-23) and site."""
    hour = F.floor(F.pmod(F.unix_seconds("ts"), F.lit(86400)) / F.lit(3600)).cast("int")
    per_visitor = hits.groupBy("day", hour.alias("hour"), "domain", "ip").agg(
        F.count(F.lit(1)).alias("_hits")
    )
    return per_visitor.groupBy("day", "hour", "domain").agg(
        F.sum("_hits").cast("bigint").alias("hits"), F.count("ip").alias("visitors")
    )


# Upper bounds, in seconds, of the session-length buckets; longer sessions
# fall in the last, open bucket.
SESSION_LENGTH_BOUNDS = (0, 60, 300, 900, 1800, 3600)


def _bucket(seconds) -> object:
    label = None
    low = None
    for bound in SESSION_LENGTH_BOUNDS:
        name = f"{bound}s" if low is None else f"{low + 1}-{bound}s"
        label = F.when(seconds <= bound, F.lit(name)) if label is None else label.when(
            seconds <= bound, F.lit(name)
        )
        low = bound
    return label.otherwise(F.lit(f">{SESSION_LENGTH_BOUNDS[-1]}s"))


def session_lengths(hits: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per day and site by length bucket (seconds from first to last hit).

    Buckets: 0s, 1-60s, 61-300s, 301-900s, 901-1800s, 1801-3600s, >3600s.
    """
    numbered = sessionize(hits, gap)
    spans = numbered.groupBy("day", "domain", "ip", "session").agg(
        (F.max(F.unix_seconds("ts")) - F.min(F.unix_seconds("ts"))).alias("_length")
    )
    return spans.groupBy("day", "domain", _bucket(F.col("_length")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("sessions")
    )


def site_retention(hits: DataFrame, days: int = 7) -> DataFrame:
    """Per day and site: visitors, and how many also visited in the previous ``days`` days.

    Hits are reduced to distinct (domain, ip, day) first; a window over each
    visitor's days on a site then finds the previous visit day, so a window
    partition holds at most one row per calendar day.
    """
    visits = hits.select("domain", "ip", "day").where(F.col("ip").isNotNull()).distinct()
    w = Window.partitionBy("domain", "ip").orderBy("day")
    back = F.datediff(F.col("day"), F.lag("day").over(w))
    marked = visits.withColumn("_returning", back.isNotNull() & (back <= days))
    return marked.groupBy("day", "domain").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if("_returning").alias("returning_visitors"),
        (F.count_if("_returning") / F.count(F.lit(1))).alias("returning_share"),
    )
