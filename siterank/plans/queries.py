"""Named queries over a folder of Parquet tables.

Each function takes a session and the folder holding the raw tables
(``gateway_log``, ``beacon_log``, ``blocklist``, ``rank_history`` and the
lookups ``suffixes``, ``client_rules``, ``dim_labels``, ``geo_ranges``,
``ip_domains``) and returns a DataFrame. They are the library's entry points
for analysts and for scheduled jobs alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.config import BEACON_DIMENSIONS, GATEWAY_DIMENSIONS, log_type_id
from siterank.operators import audience as A
from siterank.operators import audit as U
from siterank.operators import blocklist as B
from siterank.operators import clients as C
from siterank.operators import geo as G
from siterank.operators import ingest as I
from siterank.operators import links as K
from siterank.operators import profiles as P
from siterank.operators import ranking as R
from siterank.operators import sessions as S
from siterank.operators import sites as X
from siterank.operators import visits as V
from siterank.plans import hits as H
from siterank.plans import jobs as J
from siterank.session import work_folder
from siterank.sources import lookups as L
from siterank.sources import rank_store as D
from siterank.sources import sinks as W
from siterank.sources.history import scan_rank_history as _scan_history
from siterank.sources.tables import read_table


def _t(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


def _rules(spark, tables) -> X.SuffixRules:
    return X.suffix_rules(_t(spark, tables, "suffixes"))


def _clients(spark, tables) -> C.ClientRules:
    return C.client_rules(_t(spark, tables, "client_rules"))


def _dictionary(spark, tables) -> DataFrame:
    return L.load_dimension(_t(spark, tables, "dim_labels"))


def _lines(spark, tables) -> DataFrame:
    return H.marker_lines(_t(spark, tables, "beacon_log"))


def _gateway(spark, tables) -> DataFrame:
    return H.gateway_hits(_t(spark, tables, "gateway_log"), _rules(spark, tables))


def _beacon(spark, tables, time_grain: str = "second") -> DataFrame:
    return H.beacon_hits(
        _lines(spark, tables), _rules(spark, tables), _clients(spark, tables),
        time_grain=time_grain,
    )


def _lookups(spark, tables, clients: bool = True) -> J.Lookups:
    return J.Lookups.from_tables(
        _t(spark, tables, "suffixes"),
        _t(spark, tables, "client_rules") if clients else None,
        _t(spark, tables, "dim_labels"),
        _t(spark, tables, "geo_ranges"),
    )


def _history(spark, tables) -> DataFrame:
    return _scan_history(_t(spark, tables, "rank_history"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows to a new folder and read them back."""
    path = f"{work_folder(df.sparkSession, 'query')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stored_hits(hits: DataFrame, name: str) -> DataFrame:
    """Store hits by day in a new folder and read them back."""
    path = f"{work_folder(hits.sparkSession, 'query')}/{name}"
    W.write_hits(hits, path)
    return hits.sparkSession.read.schema(hits.schema).parquet(path).select(hits.columns)


# Gateway ingestion -----------------------------------------------------------

def normalize_gateway(spark: SparkSession, tables: str) -> DataFrame:
    """Gateway rows typed: time cut to seconds, UTC day, visitor = address."""
    return I.normalize_gateway(_t(spark, tables, "gateway_log"))


def clean_gateway(spark: SparkSession, tables: str) -> DataFrame:
    """Normalized gateway rows that have a time, address and host."""
    return I.clean_gateway(normalize_gateway(spark, tables))


def dedupe_gateway(spark: SparkSession, tables: str) -> DataFrame:
    """Clean gateway rows, one per (ts, ip, dst_ip, host)."""
    return I.dedupe_gateway(clean_gateway(spark, tables))


def rejected_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Raw gateway rows that cleaning drops, with the reason."""
    return _stored(I.rejected_rows(_t(spark, tables, "gateway_log")), "quarantine")


def gateway_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Clean, deduplicated gateway hits with their site, stored by day."""
    return _stored_hits(_gateway(spark, tables), "gateway-hits")


def drop_blocklisted(spark: SparkSession, tables: str) -> DataFrame:
    """Gateway hits without blocklisted visitor addresses (removed before deduplication)."""
    return H.gateway_hits(
        _t(spark, tables, "gateway_log"), _rules(spark, tables), _t(spark, tables, "blocklist")
    )


def blocklist_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and site, the gateway hits and visitors the blocklist removes."""
    return B.blocklist_impact(_gateway(spark, tables), _t(spark, tables, "blocklist"))


def tag_sites(spark: SparkSession, tables: str) -> DataFrame:
    """Each gateway site with its site key and the gateway log type."""
    domains = _gateway(spark, tables).select("domain").distinct()
    return X.tag_sites(domains, "gateway").select("domain", "site_id", "log_type_id")


# Sites, clients and locations -------------------------------------------------

def attach_sites(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct gateway host with its site."""
    return X.attach_sites(_t(spark, tables, "gateway_log"), _rules(spark, tables))


def sites_from_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct gateway referer reduced to a site, or flagged invalid."""
    return X.sites_from_urls(_t(spark, tables, "gateway_log"), _rules(spark, tables), "referer")


def resolve_destinations(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct (dst_ip, host) pair of gateway rows with the site it resolves to."""
    ip_map = L.load_ip_domains(_t(spark, tables, "ip_domains"))
    return X.resolve_destinations(_t(spark, tables, "gateway_log"), ip_map, _rules(spark, tables))


def classify_clients(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct gateway user agent with its browser and OS labels."""
    return C.classify_clients(_t(spark, tables, "gateway_log"), _clients(spark, tables))


def geolocate(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct gateway visitor address with its country, region and city."""
    return G.geolocate(_t(spark, tables, "gateway_log"), _t(spark, tables, "geo_ranges"))


# Beacon ingestion --------------------------------------------------------------

def extract_beacon_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Typed fields of every beacon request line."""
    return I.extract_beacon_hits(_lines(spark, tables))


def classify_referrers(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct beacon referrer with its type: direct, se or link."""
    return I.classify_referrers(extract_beacon_hits(spark, tables))


def clean_beacon(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed beacon hits that have a day, address and site."""
    return I.clean_beacon(_lines(spark, tables), _rules(spark, tables))


def beacon_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Beacon request lines that give no usable hit, with the reason."""
    return _stored(I.beacon_rejects(_lines(spark, tables), _rules(spark, tables)), "quarantine")


def beacon_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Typed beacon hits with site, client labels, referrer type and visitor key, stored by day."""
    return _stored_hits(_beacon(spark, tables), "beacon-hits")


def identify_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct (ip, browser, os) of beacon hits with its visitor key."""
    return I.identify_visitors(_beacon(spark, tables))


# Sessions and scores -------------------------------------------------------------

def hit_dwell(spark: SparkSession, tables: str) -> DataFrame:
    """Seconds each gateway hit adds to time on site."""
    return S.hit_dwell(_gateway(spark, tables))


def sessionize(spark: SparkSession, tables: str) -> DataFrame:
    """Session number of each distinct gateway visit second."""
    return S.sessionize(_gateway(spark, tables))


def unique_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct gateway visitor addresses per day and site."""
    return S.unique_visitors(_gateway(spark, tables))


def page_views(spark: SparkSession, tables: str) -> DataFrame:
    """Gateway hits per day and site."""
    return S.page_views(_gateway(spark, tables))


def visitor_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions of each gateway visitor per day and site."""
    return S.visitor_sessions(_gateway(spark, tables))


def site_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Gateway sessions per day and site."""
    return S.site_sessions(_gateway(spark, tables))


def site_dwell(spark: SparkSession, tables: str) -> DataFrame:
    """Gateway seconds on site per day and site."""
    return S.site_dwell(_gateway(spark, tables))


def mean_session_duration(spark: SparkSession, tables: str) -> DataFrame:
    """Mean gateway session seconds per day and site."""
    return S.mean_session_duration(_gateway(spark, tables))


def daily_score(spark: SparkSession, tables: str) -> DataFrame:
    """Visitors, views, sessions, dwell and score per day and site of gateway hits."""
    return S.daily_score(_gateway(spark, tables))


def daily_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Each day's gateway sites ranked by score (no blocklist)."""
    return R.daily_rank(S.daily_score(_gateway(spark, tables)), "gateway")


def approx_daily_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct gateway visitors per day and site (HyperLogLog, 1%)."""
    hits = _gateway(spark, tables)
    est = hits.groupBy("day", "domain").agg(
        A.approx_distinct("ip", 0.01).alias("_approx"),
        F.count(F.lit(1)).alias("_views"),
    )
    return est.select("day", "domain", F.least("_approx", "_views").cast("bigint").alias("approx_visitors"))


def hourly_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Gateway hits and distinct addresses per day, UTC hour and site."""
    return S.hourly_traffic(_gateway(spark, tables))


def session_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Gateway sessions per day and site by length bucket."""
    return S.session_lengths(_gateway(spark, tables))


def site_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Gateway visitors per day and site, and those back within seven days."""
    return S.site_retention(_gateway(spark, tables))


# Daily jobs ------------------------------------------------------------------

def _gateway_ranks(spark, tables) -> DataFrame:
    """Gateway daily ranks after the blocklist, without the job's side outputs."""
    return J.gateway_job(
        spark, _t(spark, tables, "gateway_log"), _lookups(spark, tables, clients=False),
        blocklist=_t(spark, tables, "blocklist"), breakdowns=False,
    ).daily_rank


def _run_daily_job(spark, tables, log_type: str) -> DataFrame:
    read_log = {"gateway": lambda: _t(spark, tables, "gateway_log"),
                "beacon": lambda: _lines(spark, tables)}
    return J.daily_job(
        spark, log_type, lambda kind: read_log[kind](),
        lambda kind: _lookups(spark, tables, clients=kind == "beacon"),
        lambda: _t(spark, tables, "blocklist"), out=work_folder(spark, f"{log_type}-run"),
    ).daily_rank


def gateway_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the gateway daily job into a new run folder; its ranks after the blocklist."""
    return _run_daily_job(spark, tables, "gateway")


def beacon_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the beacon daily job into a new run folder; its ranks after the blocklist."""
    return _run_daily_job(spark, tables, "beacon")


def daily_job(spark: SparkSession, tables: str) -> DataFrame:
    """The daily jobs of both logs, each in its own run folder, and the ranks of both."""
    return gateway_job(spark, tables).unionByName(beacon_job(spark, tables))


def beacon_rank_day_grain(spark: SparkSession, tables: str) -> DataFrame:
    """Beacon daily ranks with every hit stamped at midnight and no blocklist."""
    hits = _beacon(spark, tables, time_grain="day")
    return R.daily_rank(S.daily_score(hits), "beacon")


def top_sites_daily(spark: SparkSession, tables: str) -> DataFrame:
    """The ten leading gateway sites of each day."""
    hits = H.gateway_hits(_t(spark, tables, "gateway_log"), _rules(spark, tables),
                          _t(spark, tables, "blocklist"))
    return R.top_sites(S.daily_score(hits), "gateway", 10)


def site_directory(spark: SparkSession, tables: str) -> DataFrame:
    """Each ranked gateway site once with its key."""
    return X.site_directory(daily_rank(spark, tables)).select("site_id", "domain")


def _unlisted_hits(spark, tables) -> tuple[DataFrame, DataFrame]:
    """Gateway and beacon hits without blocklisted addresses, each stored once.

    Only the columns that profiles need are shuffled and stored.
    """
    listed = _t(spark, tables, "blocklist")
    gateway = H.gateway_hits(_t(spark, tables, "gateway_log"), _rules(spark, tables), listed)
    beacon = B.drop_blocklisted(_beacon(spark, tables), listed)
    return (_stored_hits(gateway.select("ts", "day", "ip", "domain"), "gateway-hits"),
            _stored_hits(beacon.select("day", *P.AUDIENCE_COLUMNS), "beacon-hits"))


def combined_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """One daily ranking over both logs, gateway visitors scaled to beacon visitors."""
    listed = _t(spark, tables, "blocklist")
    gateway = H.gateway_hits(_t(spark, tables, "gateway_log"), _rules(spark, tables), listed)
    return R.combined_ranking(gateway, B.drop_blocklisted(clean_beacon(spark, tables), listed))


def site_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Best rank, reach, page views and main audience of every site."""
    gateway, beacon = _unlisted_hits(spark, tables)
    ranks = R.daily_rank(S.daily_score(gateway, by_span=True), "gateway")
    return P.site_profiles(gateway, beacon, ranks, _t(spark, tables, "geo_ranges"))


def refresh_blocklist(spark: SparkSession, tables: str) -> DataFrame:
    """The blocklist with robots' addresses added, written as the next jobs' CSV."""
    clients = _clients(spark, tables)
    kept = I.kept_requests(_t(spark, tables, "gateway_log")).select(
        F.col("user_ip").alias("ip"), "user_agent")
    requests = C.add_client_labels(kept, "user_agent", clients).select("ip", "browser").unionByName(
        _beacon(spark, tables).select("ip", "browser"))
    new = _stored(B.refresh_blocklist(requests, _t(spark, tables, "blocklist")), "blocklist")
    W.write_blocklist(new, f"{work_folder(spark, 'blocklist')}/csv")
    return new


def daily_audit(spark: SparkSession, tables: str) -> DataFrame:
    """What became of every input row of the daily jobs, per log type and day."""
    return U.daily_audit(_t(spark, tables, "gateway_log"), _t(spark, tables, "beacon_log"),
                         _t(spark, tables, "blocklist"), _rules(spark, tables))


def visitor_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Each gateway rank with what is left of it without the site's weightiest address."""
    return U.visitor_impact(drop_blocklisted(spark, tables))


# Sites among each other ----------------------------------------------------------

def link_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Every site that links or is linked to, scored by the links that lead to it."""
    requests = _t(spark, tables, "gateway_log").select("host", F.col("referer").alias("referrer")).unionByName(
        extract_beacon_hits(spark, tables).select("host", "referrer"))
    return K.link_rank(K.site_links(requests, _rules(spark, tables)))


def site_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Where the gateway visitors of each site go next."""
    return V.site_flows(drop_blocklisted(spark, tables))


# Audience --------------------------------------------------------------------

def weekly_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct gateway visitors of each site over seven days, and their share of all."""
    return V.weekly_reach(drop_blocklisted(spark, tables))


def beacon_hourly_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Beacon hits and distinct addresses per day, hour as logged, and site."""
    return S.hourly_traffic(clean_beacon(spark, tables))


def page_report(spark: SparkSession, tables: str) -> DataFrame:
    """Views, visitors, entries, exits and bounces of every page in the beacon log."""
    hits = X.add_sites(extract_beacon_hits(spark, tables), "host", _rules(spark, tables)).select(
        "ts", "day", "ip", "domain", F.regexp_extract("path", "^[^?#]*", 0).alias("page")).dropna()
    return V.page_report(B.drop_blocklisted(hits, _t(spark, tables, "blocklist")))


def _beacon_breakdown(spark, tables, dimension: str, column: str,
                      approx_rsd: float | None = None) -> DataFrame:
    hits = _beacon(spark, tables)
    if column in ("country", "province", "city"):
        hits = hits.select("day", "domain", "visitor_id", "ip").distinct()
        hits = G.add_location(hits, "ip", _t(spark, tables, "geo_ranges"))
    return A.dimension_breakdown(
        hits, _dictionary(spark, tables), dimension, column, log_type_id("beacon"), approx_rsd
    )


def visitors_by_browser(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct beacon visitors per day, site and browser id."""
    return _beacon_breakdown(spark, tables, "browser", "browser")


def visitors_by_os(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct beacon visitors per day, site and OS id."""
    return _beacon_breakdown(spark, tables, "os", "os")


def visitors_by_referrer(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct beacon visitors per day, site and referrer-type id."""
    return _beacon_breakdown(spark, tables, "referrer", "referrer_type")


def visitors_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct beacon visitors per day, site and country id."""
    return _beacon_breakdown(spark, tables, "country", "country")


def visitors_by_province(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct beacon visitors per day, site and region id."""
    return _beacon_breakdown(spark, tables, "province", "province")


def visitors_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct beacon visitors per day, site and city id."""
    return _beacon_breakdown(spark, tables, "city", "city")


def approx_browser_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct beacon visitors per day, site and browser id."""
    out = _beacon_breakdown(spark, tables, "browser", "browser", approx_rsd=0.01)
    return out.withColumnRenamed("visitors", "approx_visitors")


_CLIENT_DIMENSIONS = BEACON_DIMENSIONS[:3]


def encode_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Beacon visitors per browser, OS and referrer label, labels replaced by ids."""
    counts = A.label_visitors(_beacon(spark, tables), _CLIENT_DIMENSIONS, log_type_id("beacon"))
    return A.encode_labels(counts, _dictionary(spark, tables)).select(
        "dimension", "log_type_id", "day", "site_id", "label", "id", "visitors"
    )


def unmatched_values(spark: SparkSession, tables: str) -> DataFrame:
    """Beacon browser, OS and referrer labels without a dictionary id."""
    counts = A.label_visitors(_beacon(spark, tables), _CLIENT_DIMENSIONS, log_type_id("beacon"))
    return A.unmatched_labels(counts, _dictionary(spark, tables)).select("dimension", "value")


def audience_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every audience dimension of both log types, labels replaced by ids."""
    found, lost = J.audience_report(
        {"beacon": _beacon(spark, tables), "gateway": _gateway(spark, tables)},
        _dictionary(spark, tables),
        _t(spark, tables, "geo_ranges"),
    )
    found, lost = _stored(found, "breakdowns"), _stored(lost, "unmatched")
    out = work_folder(spark, "audience")
    for log_type, dimensions in (("beacon", BEACON_DIMENSIONS), ("gateway", GATEWAY_DIMENSIONS)):
        own = F.col("log_type_id") == log_type_id(log_type)
        J.write_breakdowns(found.where(own), lost.where(own), dimensions, f"{out}/{log_type}")
    return found.select("log_type_id", "dimension", "day", "site_id", "label", "id", "visitors")


def referrer_sites(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct beacon visitors per day, site and referring site."""
    hits = H.beacon_hits(
        _lines(spark, tables), _rules(spark, tables), _clients(spark, tables), with_referrer=True
    )
    return A.referrer_sites(hits, _rules(spark, tables))


def load_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """The label dictionaries, normalized, the later line winning."""
    return _dictionary(spark, tables)


def load_ip_domains(spark: SparkSession, tables: str) -> DataFrame:
    """The server-address map, normalized, the later line winning."""
    return L.load_ip_domains(_t(spark, tables, "ip_domains"))


# Stored history and the period ranking --------------------------------------------

def scan_rank_history(spark: SparkSession, tables: str) -> DataFrame:
    """Stored daily ranks with their dates parsed back."""
    return _history(spark, tables)


def valid_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Stored daily scores whose metrics are all positive."""
    return R.valid_metrics(_t(spark, tables, "rank_history"))


def rejected_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Stored daily scores the positive-metrics rule drops, with the reason."""
    return _stored(R.rejected_scores(_t(spark, tables, "rank_history")), "quarantine")


def history_window(spark: SparkSession, tables: str) -> DataFrame:
    """Stored ranks of the 30 days up to the latest stored day."""
    return R.history_window(_history(spark, tables), 30)


def rank_movers(spark: SparkSession, tables: str) -> DataFrame:
    """Rank change of each stored site since its previous stored day."""
    return R.rank_movers(_history(spark, tables))


def history_days(spark: SparkSession, tables: str) -> DataFrame:
    """The valid days present in stored history, ascending."""
    return R.history_days(_history(spark, tables))


def period_score(spark: SparkSession, tables: str) -> DataFrame:
    """Per site, the period score over all stored daily scores."""
    return R.period_score(_t(spark, tables, "rank_history"))


def period_rank(spark: SparkSession, tables: str) -> DataFrame:
    """All sites numbered by period score."""
    return R.period_rank(R.period_score(_t(spark, tables, "rank_history")))


def period_job(spark: SparkSession, tables: str) -> DataFrame:
    """Period ranking over all stored daily ranks."""
    return J.period_job(_t(spark, tables, "rank_history"), out=work_folder(spark, "period-rank"))


def period_job_recent(spark: SparkSession, tables: str) -> DataFrame:
    """Period ranking over the 30 most recent stored days."""
    return J.period_job(
        _t(spark, tables, "rank_history"), out=work_folder(spark, "period-rank"), days=30)


def rank_history_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Stored history with the gateway job's daily ranks put in, only their days rewritten."""
    folder = work_folder(spark, "rank-history")
    D.replace_days(_t(spark, tables, "rank_history"), folder)
    J.update_rank_history(spark, _gateway_ranks(spark, tables), folder)
    return D.read_rank_store(spark, folder)


def repair_rank_history(spark: SparkSession, tables: str) -> DataFrame:
    """Stored history without repeated loads and unusable or contradictory rows, ranked anew."""
    folder = work_folder(spark, "rank-history")
    D.replace_days(_t(spark, tables, "rank_history"), folder)
    J.repair_rank_history(spark, folder, quarantine=work_folder(spark, "quarantine"))
    return D.read_rank_store(spark, folder)


def ranking_cycle(spark: SparkSession, tables: str) -> DataFrame:
    """Both daily jobs, their ranks in the stored history, and the period ranking over all."""
    folder = work_folder(spark, "rank-history")
    D.replace_days(_t(spark, tables, "rank_history"), folder)
    return J.ranking_cycle(daily_job(spark, tables), folder, out=work_folder(spark, "period-rank"))


# Writers, read back ---------------------------------------------------------------

def write_rank_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Write the gateway job's rank tables into a new run folder; read the ranks back."""
    out = work_folder(spark, "rank-tables")
    folders = W.write_rank_tables(_gateway_ranks(spark, tables), out)
    return spark.read.option("header", True).schema(W.RANK_CSV_SCHEMA).csv(folders["daily_rank"])


def append_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Append the beacon browser breakdown to a new folder; read it back."""
    out = work_folder(spark, "breakdowns")
    W.append_breakdown(visitors_by_browser(spark, tables), "browser", out)
    return spark.read.option("header", True).schema(
        "logTypeID int, day string, domainID string, browserID int, count bigint"
    ).csv(f"{out}/browser")


def append_unmatched(spark: SparkSession, tables: str) -> DataFrame:
    """Append the beacon browser labels without an id to a new folder; read them back."""
    out = work_folder(spark, "unmatched")
    counts = A.label_visitors(_beacon(spark, tables), [("browser", "browser")], log_type_id("beacon"))
    W.append_unmatched(A.unmatched_labels(counts, _dictionary(spark, tables)), "browser", out)
    return spark.read.option("header", True).schema("value string").csv(f"{out}/unmatched_browser")


def write_period_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Write the period ranking as one ordered CSV file; read it back in file order."""
    out = work_folder(spark, "period-rank")
    W.write_period_rank(period_rank(spark, tables), out)
    return spark.read.option("header", True).schema(
        "targetSiteID string, monthlyScore double, rank int"
    ).csv(out)
