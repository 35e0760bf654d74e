"""End-to-end jobs: the daily gateway and beacon jobs and the period job.

A daily job checks its settings before reading anything, turns raw logs into
hits, drops blocklisted visitors, stores the hits once as Parquet partitioned
by day (which also cuts the lineage, so a lost executor never recomputes the
parsing), and computes the daily ranking and the audience breakdowns from
that stored table. Every output goes to a folder of its own per run, so a
stopped run is rerun into a fresh folder with identical output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.config import (
    BEACON_DIMENSIONS,
    GATEWAY_DIMENSIONS,
    check_formula,
    log_type_id,
)
from siterank.functions.time import compact_date
from siterank.operators.audience import encode_labels, label_visitors, unmatched_labels
from siterank.operators.blocklist import drop_blocklisted
from siterank.operators.clients import ClientRules, client_rules
from siterank.operators.geo import add_location
from siterank.operators.ingest import beacon_rejects, rejected_rows
from siterank.operators.ranking import (
    daily_rank,
    history_window,
    period_rank,
    period_score,
    repair_history,
)
from siterank.operators.sessions import daily_score
from siterank.operators.sites import SuffixRules, suffix_rules
from siterank.plans.hits import beacon_hits, gateway_hits
from siterank.session import materialize
from siterank.sources.history import HISTORY_COLUMNS, scan_rank_history
from siterank.sources.lookups import load_dimension
from siterank.sources.rank_store import read_rank_store, replace_days
from siterank.sources.sinks import (
    append_breakdown,
    append_unmatched,
    require_new_folder,
    write_hits,
    write_period_rank,
    write_quarantine,
    write_rank_tables,
)


@dataclass(frozen=True)
class Lookups:
    """The lookup tables a daily job needs, prepared once."""

    suffixes: SuffixRules
    clients: ClientRules | None
    dictionary: DataFrame | None
    geo_ranges: DataFrame | None

    @classmethod
    def from_tables(cls, suffixes: DataFrame, client_rule_table: DataFrame | None = None,
                    dim_labels: DataFrame | None = None, geo_ranges: DataFrame | None = None
                    ) -> "Lookups":
        """Prepare lookups from their raw tables; dictionaries are normalized here."""
        return cls(
            suffix_rules(suffixes),
            None if client_rule_table is None else client_rules(client_rule_table),
            None if dim_labels is None else load_dimension(dim_labels),
            geo_ranges,
        )


@dataclass
class DailyResult:
    """What a daily job computed: ranks, breakdowns and unmatched labels."""

    daily_rank: DataFrame
    breakdowns: DataFrame | None
    unmatched: DataFrame | None


def audience_counts(hits: DataFrame, dimensions, log_type: str,
                    geo_ranges: DataFrame | None) -> DataFrame:
    """Distinct visitors per label for every dimension the hits can supply.

    Location columns are added once when ranges are given and the hits lack
    them; dimensions whose column is absent are skipped. Hits are reduced to
    distinct visitors with their labels before these are located and counted.
    """
    wanted = {c for _, c in dimensions}
    labels = [c for _, c in dimensions if c in hits.columns]
    hits = hits.select("day", "domain", "visitor_id", "ip", *labels).distinct()
    if geo_ranges is not None and {"country", "province", "city"} & wanted and "country" not in hits.columns:
        hits = add_location(hits, "ip", geo_ranges)
    return label_visitors(hits, dimensions, log_type_id(log_type))


def audience_report(hits_by_type: dict[str, DataFrame], dictionary: DataFrame,
                    geo_ranges: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Breakdowns and unmatched labels for several log types at once.

    ``hits_by_type`` maps a log type name to its hits. Returns (breakdowns,
    unmatched), both with ``log_type_id`` and ``dimension`` columns.
    """
    dims = {"beacon": BEACON_DIMENSIONS, "gateway": GATEWAY_DIMENSIONS}
    counts = None
    for log_type, hits in hits_by_type.items():
        c = audience_counts(hits, dims[log_type], log_type, geo_ranges)
        counts = c if counts is None else counts.unionByName(c)
    return encode_labels(counts, dictionary), unmatched_labels(counts, dictionary)


def write_breakdowns(breakdowns: DataFrame, unmatched: DataFrame, dimensions, out: str) -> None:
    """Append the breakdown and the labels without an id of every dimension below ``out``."""
    for dimension, _ in dimensions:
        append_breakdown(breakdowns.where(F.col("dimension") == dimension), dimension, out)
        append_unmatched(unmatched.where(F.col("dimension") == dimension), dimension, out)


def _stored_hits(spark: SparkSession, hits: DataFrame, out: str | None) -> DataFrame:
    if out is None:
        return hits
    path = f"{out}/hits"
    write_hits(hits, path)
    return spark.read.parquet(path)


def _daily(spark: SparkSession, hits: DataFrame, log_type: str, dimensions, lookups: Lookups,
           out: str | None, breakdowns: bool, rejects: DataFrame | None = None) -> DailyResult:
    if out is not None:
        require_new_folder(spark, out)
    stored = _stored_hits(spark, hits, out)
    if out is not None and rejects is not None:
        write_rejects(rejects, out)
    ranks = daily_rank(daily_score(stored, by_span=out is not None), log_type)
    if out is not None:
        # Written to two tables and returned: rank once.
        ranks = materialize(ranks)
    found = lost = None
    if breakdowns and lookups.dictionary is not None:
        counts = audience_counts(stored, dimensions, log_type, lookups.geo_ranges)
        if out is not None:
            # Written once per dimension below: store the grouped counts once.
            counts = materialize(counts)
        found = encode_labels(counts, lookups.dictionary)
        lost = unmatched_labels(counts, lookups.dictionary)
    if out is not None:
        write_rank_tables(ranks, out, started=True)
        if found is not None:
            write_breakdowns(found, lost, dimensions, f"{out}/breakdowns")
    return DailyResult(ranks, found, lost)


def gateway_job(spark: SparkSession, raw: DataFrame, lookups: Lookups,
                blocklist: DataFrame | None = None, out: str | None = None,
                formula: str = "LogRank", breakdowns: bool = True) -> DailyResult:
    """Daily job for gateway rows.

    Clean hits, drop blocklisted visitors (when a blocklist is given), score
    and rank each day's sites, and count visitors by country, province and
    city. With ``out`` set, hits, rejected rows (quarantine), rank tables
    and breakdowns are written below it; ``out`` must not exist yet.
    """
    check_formula(formula)
    hits = gateway_hits(raw, lookups.suffixes, blocklist)
    return _daily(spark, hits, "gateway", GATEWAY_DIMENSIONS, lookups, out, breakdowns,
                  rejects=rejected_rows(raw))


def beacon_job(spark: SparkSession, lines: DataFrame, lookups: Lookups,
               blocklist: DataFrame | None = None, out: str | None = None,
               formula: str = "LogRank", match: str = "host", time_grain: str = "second",
               breakdowns: bool = True) -> DailyResult:
    """Daily job for beacon lines: as :func:`gateway_job`, with all six dimensions.

    Beacon hits are not deduplicated: a repeated line is another page view.
    """
    check_formula(formula)
    if lookups.clients is None:
        raise ValueError("the beacon job needs client rules")
    hits = beacon_hits(lines, lookups.suffixes, lookups.clients, match, time_grain)
    if blocklist is not None:
        hits = drop_blocklisted(hits, blocklist)
    return _daily(spark, hits, "beacon", BEACON_DIMENSIONS, lookups, out, breakdowns,
                  rejects=beacon_rejects(lines, lookups.suffixes))


def daily_job(spark: SparkSession, log_type: str, read_log: Callable[[str], DataFrame],
              read_lookups: Callable[[str], Lookups], read_blocklist: Callable[[], DataFrame],
              out: str, formula: str = "LogRank") -> DailyResult:
    """The daily job of either log, chosen by ``log_type``.

    The readers are called only after log type and formula are found valid, so
    a wrong setting fails before any table is read. The first two are given the
    log type.
    """
    log_type_id(log_type)
    check_formula(formula)
    job = {"gateway": gateway_job, "beacon": beacon_job}[log_type]
    return job(spark, read_log(log_type), read_lookups(log_type), blocklist=read_blocklist(),
               out=out, formula=formula)


def write_rejects(rejects: DataFrame, out: str) -> str:
    """Store a job's rejected rows in its run folder's quarantine table."""
    path = f"{out}/quarantine"
    write_quarantine(rejects, path)
    return path


def period_job(history: DataFrame, out: str | None = None, days: int | None = None,
               horizon: int = 30) -> DataFrame:
    """Score every site over stored daily ranks and rank sites by that score.

    ``history`` holds stored rank rows; ``days`` restricts them to the most
    recent days up to the latest stored day. With ``out`` set, the ranking is
    written as one ordered CSV file.
    """
    rows = scan_rank_history(history)
    if days is not None:
        rows = history_window(rows, days)
    ranking = period_rank(period_score(rows, horizon))
    if out is not None:
        write_period_rank(ranking, out)
    return ranking


def history_rows(daily_ranks: DataFrame) -> DataFrame:
    """Daily ranks in the stored history layout."""
    return daily_ranks.select(
        F.col("site_id").alias("target_site_id"),
        F.col("log_type_id").cast("bigint").alias("log_type_id"),
        F.col("rank").cast("bigint").alias("rank_num"),
        F.col("visitors").alias("daily_visitor_count"),
        F.col("page_views").alias("daily_visit_count"),
        F.col("sessions").alias("daily_session_count"),
        F.col("dwell_seconds").alias("daily_session_duration"),
        F.col("score").alias("rank_score"),
        compact_date("day").alias("date"),
    )


def merge_rank_history(history: DataFrame, daily_ranks: DataFrame) -> DataFrame:
    """Upsert daily ranks into stored history.

    Every new row once, plus every stored row whose (site, log type, date)
    no new row has; stored repeats and rows with invalid dates stay as they
    are. Merging the same ranks again gives the same rows.
    """
    new = history_rows(daily_ranks)
    key = ["target_site_id", "log_type_id", "date"]
    keys = new.select(*key).distinct()
    kept = history.select(*HISTORY_COLUMNS).join(keys, key, "left_anti")
    return kept.select(*HISTORY_COLUMNS).unionByName(new.select(*HISTORY_COLUMNS))


def update_rank_history(spark: SparkSession, daily_ranks: DataFrame, folder: str) -> None:
    """Put daily ranks into the stored history below ``folder``; other days stay untouched.

    Readers see the old history until all is written, then the new one. After a stop,
    running again with the same ranks gives the same history.
    """
    ranks = materialize(daily_ranks)
    days = {row.date for row in history_rows(ranks).select("date").distinct().collect()}
    stored = read_rank_store(spark, folder).where(F.col("date").isin(*days))
    replace_days(merge_rank_history(stored, ranks), folder, days)


def ranking_cycle(daily_ranks: DataFrame, folder: str, out: str) -> DataFrame:
    """Bring daily ranks into the stored history and publish the period ranking over it.

    The ranking is written to ``out`` as one ordered CSV file. The result adds the name of
    each site that ``daily_ranks`` holds; the history itself knows sites by key only.
    """
    ranks = materialize(daily_ranks)
    spark = ranks.sparkSession
    update_rank_history(spark, ranks, folder)
    ranking = period_job(read_rank_store(spark, folder), out=out)
    names = ranks.select("site_id", "domain").distinct()
    return ranking.join(names, "site_id", "left").select("site_id", "domain", "period_score", "rank")


def repair_rank_history(spark: SparkSession, folder: str, quarantine: str) -> None:
    """Replace the stored history below ``folder`` by its usable rows, ranked anew.

    The rows left out are written to ``quarantine`` first, with their reason.
    """
    kept, rejected = repair_history(read_rank_store(spark, folder))
    write_quarantine(rejected, quarantine)
    replace_days(kept, folder)
