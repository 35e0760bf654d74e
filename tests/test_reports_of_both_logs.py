"""Reports over both logs against a plain-Python restatement, and the stored history."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from siterank.functions.text import parse_beacon_lines
from siterank.operators.blocklist import refresh_blocklist
from siterank.operators.ranking import combined_ranking, repair_history
from siterank.plans import jobs, queries, reference_sql
from siterank.sources.rank_store import HISTORY_SCHEMA, read_rank_store, replace_days

from tests import brute
from tests.compare import duck_connection


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def both_logs(folder):
    """Gateway hits as (day, domain, ip) and beacon hits as dicts, listed addresses left out."""
    listed = {ip for (ip,) in brute.table(folder, "blocklist")}
    rows = duck_connection(folder).sql(reference_sql.GATEWAY_HITS_SQL).fetchall()
    gateway = [(row[1], row[6], row[2]) for row in rows if row[2] not in listed]
    return gateway, [hit for hit in brute.beacon_hits(folder) if hit["ip"] not in listed]


def test_combined_ranking_equals_exact_fractions(spark, folder):
    gateway, beacon = both_logs(folder)
    sets = defaultdict(lambda: (set(), set()))
    for day, domain, ip in gateway:
        sets[day, domain][0].add(ip)
    for hit in beacon:
        sets[hit["day"], hit["domain"]][1].add(hit["ip"])
    days = defaultdict(list)
    for (day, domain), (g, b) in sets.items():
        days[day].append((domain, len(g), len(b)))
    expected = set()
    for day, sites in days.items():
        low, high = (sum(site[i] for site in sites if site[1] and site[2]) for i in (1, 2))
        value = lambda site: Fraction(site[2]) if site[2] else Fraction(site[1] * high, low) if low else None
        ordered = sorted(sites, key=lambda s: (value(s) is None, -(value(s) or 0), s[0]))
        expected |= {(day, s[0], s[1] or None, s[2] or None, None if value(s) is None else float(value(s)), i + 1)
                     for i, s in enumerate(ordered)}
    assert set(map(tuple, queries.combined_ranking(spark, folder).collect())) == expected


def test_scaled_visitors_tie_with_counted_ones(spark):
    hits = lambda rows: spark.createDataFrame(
        [("2025-03-03", site, f"{site}{i}") for site, n in rows for i in range(n)],
        "day string, domain string, ip string")
    found = combined_ranking(hits([("b", 7), ("z", 7), ("a", 7)]), hits([("b", 3), ("y", 3)])).collect()
    assert [(r.domain, r.visitors, r["rank"]) for r in sorted(found, key=lambda r: r["rank"])] == [
        ("a", 3.0, 1), ("b", 3.0, 2), ("y", 3.0, 3), ("z", 3.0, 4)]


def test_site_profiles_equal_counts_of_all_hits(spark, folder):
    gateway, beacon = both_logs(folder)
    best, find = {}, brute.locate(folder)
    for row in duck_connection(folder).sql(
            f"SELECT domain, rank, day FROM ({reference_sql.GATEWAY_JOB_SQL})").fetchall():
        best[row[0]] = min(best.get(row[0], row[1:]), row[1:])
    views, reach, groups = Counter(), defaultdict(set), defaultdict(set)
    for _, domain, ip in gateway:
        views[domain] += 1
        reach[domain].add(ip)
    for hit in beacon:
        for kind, label in enumerate((find(hit["ip"])[0], hit["browser"], hit["referrer_type"])):
            if label not in (None, "", "unknown"):
                groups[hit["domain"], kind, label].add(hit["visitor_id"])
    top = {}
    for (domain, kind, label), visitors in groups.items():
        top[domain, kind] = min(top.get((domain, kind), (0, "")), (-len(visitors), label))
    expected = {(d, hashlib.md5(d.encode()).hexdigest(), *best.get(d, (None, None)), len(reach[d]), views[d],
                 *(top.get((d, kind), (0, None))[1] for kind in range(3)))
                for d in set(views) | {hit["domain"] for hit in beacon}}
    assert set(map(tuple, queries.site_profile(spark, folder).collect())) == expected


def test_site_profiles_store_every_hit_without_unused_columns(spark, folder):
    gateway, beacon = both_logs(folder)
    stored = queries._unlisted_hits(spark, folder)
    assert [hits.count() for hits in stored] == [len(gateway), len(beacon)]
    assert [set(hits.columns) for hits in stored] == [
        {"ts", "day", "ip", "domain"}, {"day", "domain", "visitor_id", "ip", "browser", "referrer_type"}]


def test_refreshed_blocklist_holds_old_values_and_robots(spark, folder):
    rules = brute.table(folder, "client_rules")
    kept = duck_connection(folder).sql(f"""
        SELECT user_ip, user_agent FROM gateway_log
        WHERE user_ip IS NOT NULL AND host IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM ({reference_sql.REJECTED_ROWS_SQL}) r
          WHERE r.start_time = gateway_log.start_time AND r.reason = 'bad_time')""").fetchall()
    browsers = {agent: brute.label(agent, rules, "browser") for _, agent in kept}
    seen = defaultdict(Counter)
    for ip, browser in [(ip, browsers[agent]) for ip, agent in kept] + [
            (hit["ip"], hit["browser"]) for hit in brute.beacon_hits(folder)]:
        seen[ip][browser == "bot"] += 1
    listed = {ip for (ip,) in brute.table(folder, "blocklist")}
    expected = {(ip, seen[ip].total(), seen[ip][True], ip in listed)
                for ip in listed | set(seen) if ip in listed or seen[ip][True] > seen[ip][False]}
    assert set(map(tuple, queries.refresh_blocklist(spark, folder).collect())) == expected


def test_refreshing_again_adds_no_address(spark):
    requests = spark.createDataFrame(
        [("half", "bot"), ("half", "firefox"), ("most", "bot"), ("most", "bot"), ("most", None),
         (" most", "chrome"), (None, "bot")], "ip string, browser string")
    first = refresh_blocklist(requests, spark.createDataFrame([("bad value",), ("bad value",)], "fraud_ip string"))
    assert set(map(tuple, first.collect())) == {("bad value", 0, 0, True), ("most", 3, 2, False)}
    again = refresh_blocklist(requests, first)
    assert {r.fraud_ip for r in again.collect()} == {"bad value", "most"}


def test_referrer_of_a_url_without_scheme_is_not_its_host(spark):
    line = ('10.0.0.1 - - [03/Mar/2025:10:00:00 +0000] "GET /script.php?url=shop.example.com&sessionId=1'
            '&referrer=http%3A%2F%2Fother.test%2Fx&rnd=2&t=l HTTP/1.1" 200 43 "-" "agent"')
    whole = line.replace("url=shop", "url=http%3A%2F%2Fshop")
    found = parse_beacon_lines(spark.createDataFrame([(line,), (whole,)], "line string")).collect()
    assert [(r.host, r.referrer) for r in found] == [
        (None, "http://other.test/x"), ("shop.example.com", "http://other.test/x")]
    assert [brute.parse(text)["host"] for text in (line, whole)] == [None, "shop.example.com"]


def ranks(spark, *rows):
    """Made-up stored ranks: (site, rank, score, date)."""
    return spark.createDataFrame([(site, 2, n, 1, 1, 1, 25, score, date) for site, n, score, date in rows],
                                 HISTORY_SCHEMA)


def test_changing_days_leaves_others_untouched(spark, tmp_path):
    folder = str(tmp_path / "history")
    assert read_rank_store(spark, folder).count() == 0
    first = ranks(spark, ("a", 1, 9.0, "20250303"), ("b", 1, 9.0, "20250304"), ("c", 1, 9.0, ""))
    replace_days(first, folder)
    before = read_rank_store(spark, folder)
    replace_days(ranks(spark, ("x", 1, 5.0, "20250304")), folder, {"20250304", "20250305"})
    now = read_rank_store(spark, folder)
    assert {r.target_site_id for r in now.collect()} == {"a", "x", "c"}
    assert {r.target_site_id for r in before.collect()} == {"a", "b", "c"}  # a reader from before
    assert len(set(now.inputFiles()) & set(before.inputFiles())) == 2
    with pytest.raises(ValueError):
        replace_days(ranks(spark, ("y", 1, 5.0, "20250309")), folder, {"20250304"})
    assert {r.target_site_id for r in read_rank_store(spark, folder).collect()} == {"a", "x", "c"}


def test_a_change_that_stops_before_its_end_is_not_seen(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "history")
    replace_days(ranks(spark, ("a", 1, 9.0, "20250303")), folder)

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr("siterank.sources.rank_store._switch", stop)
        with pytest.raises(OSError):
            replace_days(ranks(spark, ("b", 1, 9.0, "20250303")), folder)
    assert [r.target_site_id for r in read_rank_store(spark, folder).collect()] == ["a"]


def test_repairing_twice_changes_nothing(spark, data_dir, tmp_path):
    stored = spark.read.parquet(f"{data_dir}/odd/rank_history.parquet")
    once, _ = repair_history(stored)
    twice, rejected = repair_history(once)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))
    assert rejected.count() == 0


def test_repair_writes_rows_left_out_with_their_reason(spark, tmp_path):
    folder, quarantine = str(tmp_path / "history"), str(tmp_path / "quarantine")
    replace_days(ranks(
        spark, ("a", 7, 9.0, "20250303"), ("a", 8, 9.0, "20250303"), ("b", 1, 9.0, "20250303"),
        ("c", 1, 3.0, "20250303"), ("c", 1, 4.0, "20250303"), ("d", 1, 0.0, "20250230"),
        ("e", 1, float("nan"), "20250303"), ("c", 1, None, "20250303"), ("f", 1, float("inf"), "20250303"),
        ("f", 1, 10.0, "20250303")), folder)
    jobs.repair_rank_history(spark, folder, quarantine)
    assert sorted((r.target_site_id, r.rank_num) for r in read_rank_store(spark, folder).collect()) == [
        ("a", 2), ("b", 3), ("f", 1)]
    assert Counter((r.target_site_id, r.reason) for r in spark.read.parquet(quarantine).collect()) == {
        ("c", "conflict"): 2, ("c", "bad_metric"): 1, ("d", "bad_date"): 1, ("e", "bad_metric"): 1,
        ("f", "bad_metric"): 1}
