"""Daily ranks, the positive-metrics gate, and the period ranking.

Ranks are row numbers in a total order (score descending, then name), and
are computed without gathering a day, or the whole ranking, into one task:
rows are range-partitioned on the sort key, numbered within each partition,
and shifted by the sizes of the earlier partitions of the same group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siterank.config import PERIOD_HORIZON_DAYS
from siterank.functions.time import parse_compact_date
from siterank.operators.sites import tag_sites
from siterank.session import materialize
from siterank.sources.history import HISTORY_COLUMNS

# Columns a stored daily score must carry, in the order rejects are named.
SCORE_COLUMNS = (
    "daily_session_count",
    "daily_session_duration",
    "daily_visit_count",
    "daily_visitor_count",
    "rank_score",
)

DAILY_RANK_COLUMNS = (
    "day", "domain", "site_id", "log_type_id", "visitors", "page_views", "sessions",
    "dwell_seconds", "score", "rank",
)


def number_rows(df: DataFrame, order: list[Column], group: tuple[str, ...] = (),
                name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``group`` in the total ``order``.

    Rows are range-partitioned on (group, order) and sorted within each
    partition; the laid-out rows are checkpointed so their positions stay
    fixed if a task is retried. A small table of (partition, group) spans,
    at most one row per partition plus one per group, gives each partition's
    offset and is broadcast back. ``order`` must be a total order.
    """
    keys = [F.col(g).asc() for g in group] + list(order)
    laid = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rank_part", F.spark_partition_id())
        .withColumn("_rank_pos", F.monotonically_increasing_id())
    )
    laid = materialize(laid)
    spans = laid.groupBy("_rank_part", *group).agg(
        F.min("_rank_pos").alias("_rank_first"), F.count(F.lit(1)).alias("_rank_rows")
    )
    before = (
        Window.partitionBy(*group)
        .orderBy("_rank_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn(
        "_rank_before", F.coalesce(F.sum("_rank_rows").over(before), F.lit(0))
    ).drop("_rank_rows")
    joined = laid.join(F.broadcast(spans), ["_rank_part", *group])
    number = F.col("_rank_pos") - F.col("_rank_first") + F.col("_rank_before") + 1
    return joined.withColumn(name, number.cast("int")).drop(
        "_rank_part", "_rank_pos", "_rank_first", "_rank_before"
    )


def positive_metrics(df: DataFrame) -> DataFrame:
    """Daily scores whose sessions, dwell, views, visitors and score are all above 0."""
    cond = F.lit(True)
    for c in ("sessions", "dwell_seconds", "page_views", "visitors", "score"):
        cond = cond & F.coalesce(F.col(c) > 0, F.lit(False))
    return df.where(cond)


def daily_rank(scores: DataFrame, log_type: str) -> DataFrame:
    """Rank each day's sites by falling score, equal scores by domain.

    Rows with a metric at or below 0 (or null) are dropped first; ranks are
    contiguous and unique per day.
    """
    kept = tag_sites(positive_metrics(scores), log_type)
    ranked = number_rows(
        kept, [F.col("score").desc(), F.col("domain").asc()], group=("day",)
    )
    return ranked.select(*DAILY_RANK_COLUMNS)


def top_sites(scores: DataFrame, log_type: str, k: int = 10) -> DataFrame:
    """The ``k`` leading sites of each day, ranked as by :func:`daily_rank`.

    Only ``k`` sites a day leave each task, so no full ranking is made.
    """
    order = Window.partitionBy("day").orderBy(F.col("score").desc(), F.col("domain").asc())
    leading = positive_metrics(scores).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k)
    return tag_sites(leading, log_type).select(*DAILY_RANK_COLUMNS)


def require_score_columns(df: DataFrame) -> None:
    """Fail with a message when a required score column is missing."""
    missing = [c for c in SCORE_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"stored daily scores lack required columns: {', '.join(missing)}")


def _positive(c: str) -> Column:
    return F.coalesce(F.col(c) > 0, F.lit(False))


def valid_metrics(history: DataFrame) -> DataFrame:
    """Stored daily scores whose five metrics are all above 0; nulls fail."""
    require_score_columns(history)
    cond = F.lit(True)
    for c in SCORE_COLUMNS:
        cond = cond & _positive(c)
    return history.where(cond)


def rejected_scores(history: DataFrame) -> DataFrame:
    """Stored daily scores that :func:`valid_metrics` drops, with the first failing column."""
    require_score_columns(history)
    reason = None
    for c in SCORE_COLUMNS:
        reason = (
            F.when(~_positive(c), F.lit(c)) if reason is None
            else reason.when(~_positive(c), F.lit(c))
        )
    return history.withColumn("reason", reason).where(F.col("reason").isNotNull())


def latest_day(history: DataFrame) -> object:
    """The latest valid stored day, or None for an empty history."""
    row = history.agg(F.max("day").alias("last")).first()
    return None if row is None else row["last"]


def history_window(history: DataFrame, days: int | None = PERIOD_HORIZON_DAYS) -> DataFrame:
    """Stored ranks of the ``days`` most recent days up to the latest stored day.

    ``history`` carries a parsed ``day``; rows without one are left out. With
    ``days=None`` every row is kept. The cutoff is a literal, so a history
    stored by day prunes partitions.
    """
    if days is None:
        return history
    last = latest_day(history)
    if last is None:
        return history.where(F.lit(False))
    first = F.date_sub(F.lit(last), days)
    return history.where((F.col("day") > first) & (F.col("day") <= F.lit(last)))


def history_days(history: DataFrame) -> DataFrame:
    """Distinct valid stored days, ascending."""
    return history.select("day").where(F.col("day").isNotNull()).distinct().orderBy("day")


def period_score(history: DataFrame, horizon: int = PERIOD_HORIZON_DAYS) -> DataFrame:
    """Per site, s - m * (n - horizon) + n / horizon * 0.1 over its stored scores.

    n counts non-null scores (repeats count), s is their sum and m their
    mean, so missing days are filled with the mean plus a small presence
    bonus. A site without scores gets null.
    """
    agg = history.groupBy(F.col("target_site_id").alias("site_id")).agg(
        F.sum("rank_score").alias("s"),
        F.count("rank_score").alias("n"),
        F.avg("rank_score").alias("m"),
    )
    n, s, m = F.col("n"), F.col("s"), F.col("m")
    score = s - m * (n - F.lit(horizon)) + n / F.lit(horizon) * F.lit(0.1)
    return agg.select("site_id", score.alias("period_score"))


def period_rank(scores: DataFrame) -> DataFrame:
    """All sites numbered by falling period score, ties by site_id, nulls last."""
    ranked = number_rows(
        scores, [F.col("period_score").desc_nulls_last(), F.col("site_id").asc()]
    )
    return ranked.select("site_id", "period_score", "rank")


def rank_movers(history: DataFrame) -> DataFrame:
    """Per site, log type and stored day, the rank change since the previous stored day.

    ``history`` carries a parsed ``day``; rows without one are left out and
    repeated rows count once; of two ranks stored for one day, the better
    (smaller) one counts. ``change`` is the previous rank minus this rank
    (positive when the site climbed) and is null on a site's first stored
    day. A window per (site, log type) holds at most one row per stored day.
    """
    rows = history.where(F.col("day").isNotNull()).select(
        "target_site_id", "log_type_id", "day", "rank_num"
    ).distinct()
    per_day = rows.groupBy("target_site_id", "log_type_id", "day").agg(
        F.min("rank_num").alias("rank_num")
    )
    w = Window.partitionBy("target_site_id", "log_type_id").orderBy("day")
    return per_day.select(
        "target_site_id", "log_type_id", "day", "rank_num",
        F.lag("day").over(w).alias("previous_day"),
        (F.lag("rank_num").over(w) - F.col("rank_num")).alias("change"),
    )


def repair_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored daily ranks that can be trusted, numbered anew, and the rows left out.

    Rows that differ in ``rank_num`` alone are one row. Each row left out carries the
    first ``reason`` that holds: ``bad_date`` (no real ``yyyyMMdd`` date), ``bad_metric`` (a
    count, duration or score that is null, not finite or not above 0) or ``conflict``
    (another usable row of the same site, log type and date has other values; nothing
    tells which is right). The others are numbered within each date and log type by
    falling score, equal scores by site. Repairing the result changes nothing.
    """
    values = [c for c in HISTORY_COLUMNS if c != "rank_num"]
    key = ("target_site_id", "log_type_id", "date")
    single = history.groupBy(*values).agg(F.min("rank_num").alias("rank_num"))
    usable = F.lit(True)
    for c in SCORE_COLUMNS:
        usable = usable & _positive(c)
    usable = usable & (F.col("rank_score") < float("inf"))  # NaN counts as larger
    fault = F.when(parse_compact_date("date").isNull(), F.lit("bad_date")).when(~usable, F.lit("bad_metric"))
    judged = materialize(single.withColumn("reason", fault))
    good = judged.where(F.col("reason").isNull()).drop("reason")
    row = F.struct(*HISTORY_COLUMNS)
    keys = good.groupBy(*key).agg(F.count("*").alias("rows"), F.min(row).alias("row"))
    conflicts = good.join(keys.where("rows > 1").select(*key), list(key), "left_semi").withColumn(
        "reason", F.lit("conflict"))
    columns = [*HISTORY_COLUMNS, "reason"]
    rejected = judged.where(F.col("reason").isNotNull()).select(columns).unionByName(conflicts.select(columns))
    kept = keys.where("rows = 1").select("row.*").drop("rank_num")
    numbered = number_rows(kept, [F.desc("rank_score"), F.asc("target_site_id")],
                           group=("date", "log_type_id"), name="rank_num")
    return numbered.withColumn("rank_num", F.col("rank_num").cast("bigint")).select(*HISTORY_COLUMNS), rejected


def combined_ranking(gateway: DataFrame, beacon: DataFrame) -> DataFrame:
    """One daily ranking from the hits of both logs.

    A site's ``visitors`` are its distinct beacon addresses of the day. A site without
    any gets its gateway addresses scaled by B / G: the sums of beacon and gateway
    visitors over all sites that have both on that day (null if there is none). Sites
    are ranked by falling visitors, nulls last, then by name. Ties are judged on whole
    numbers, visitors times G, so that a scaled 3 equals 3.
    """
    count = lambda hits, name: hits.groupBy("day", "domain").agg(F.count_distinct("ip").alias(name))
    sites = materialize(count(gateway, "gateway_visitors").join(
        count(beacon, "beacon_visitors"), ["day", "domain"], "full"))
    both = sites.where(F.col("gateway_visitors").isNotNull() & F.col("beacon_visitors").isNotNull())
    levels = both.groupBy("day").agg(F.sum("gateway_visitors").alias("_g"), F.sum("beacon_visitors").alias("_b"))
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    scaled = sites.join(F.broadcast(levels), "day", "left").withColumn("_order", F.coalesce(
        whole("beacon_visitors") * F.coalesce(whole("_g"), F.lit(1).cast("decimal(19,0)")),
        whole("gateway_visitors") * whole("_b")))
    visitors = F.coalesce(F.col("beacon_visitors").cast("double"),
                          F.col("_order").cast("double") / F.col("_g"))
    ranked = number_rows(scaled.withColumn("visitors", visitors),
                         [F.desc_nulls_last("_order"), F.asc("domain")], group=("day",))
    return ranked.select("day", "domain", "gateway_visitors", "beacon_visitors", "visitors", "rank")
