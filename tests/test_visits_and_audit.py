"""Page reports, hourly beacon traffic, the audit and the ranking cycle against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from siterank.operators import audit, visits
from siterank.plans import jobs, queries, reference_sql
from siterank.sources.rank_store import read_rank_store, replace_days

from tests import brute
from tests.compare import diff, duck_connection, rows, spark_rows


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def page_rows(views, gap=1800):
    """Rows of the report over (day, ip, domain, second, page) tuples."""
    count, people = Counter(), defaultdict(set)
    ends, visitors = defaultdict(Counter), defaultdict(list)
    for day, ip, domain, second, page in views:
        count[domain, page] += 1
        people[domain, page].add(ip)
        visitors[day, ip, domain].append((second, page.encode(), page))
    for (_, _, domain), seen in visitors.items():
        sessions = []
        for second, _, page in sorted(seen):
            if not sessions or second - sessions[-1][-1][0] > gap:
                sessions.append([])
            sessions[-1].append((second, page))
        for session in sessions:
            pages = [page for _, page in session]
            ends["entries"][domain, pages[0]] += 1
            ends["exits"][domain, pages[-1]] += 1
            ends["bounces"][domain, pages[0]] += len(set(pages)) == 1
    return rows((*key, count[key], len(people[key]), *(ends[c][key] for c in ("entries", "exits", "bounces")))
                for key in count)


def test_page_report(spark, folder):
    keys = brute.suffix_keys(brute.table(folder, "suffixes"))
    listed = {ip for (ip,) in brute.table(folder, "blocklist")}
    views = []
    for (line,) in brute.table(folder, "beacon_log"):
        if "GET /script.php" not in line:
            continue
        f = brute.parse(line)
        url = brute.decode(brute.first(r"\?url=([^&]*)", line))
        domain = brute.site(f["host"], keys)
        if None in (f["ts"], f["ip"], url, domain) or f["ip"] in listed:
            continue
        path = url.split("/", 3)[3] if url.count("/") >= 3 else url
        views.append((f["day"], f["ip"], domain, int(f["ts"].timestamp()), re.split("[?#]", path)[0]))
    ours = spark_rows(queries.page_report(spark, folder))
    assert views and ours == page_rows(views), diff(ours, page_rows(views))


def test_pages_of_one_second_and_of_sessions_apart(spark):
    # Made-up views: (second of the day, page).
    seen = [(0, "b"), (0, "a"), (0, "a"), (1800, "b"), (3601, "a"), (3601, "a"), (9000, "")]
    views = spark.createDataFrame([(s, p) for s, p in seen], "second long, page string").selectExpr(
        "timestamp_seconds(second) AS ts", "DATE'1970-01-01' AS day", "'x' AS ip", "'s' AS domain", "page")
    assert spark_rows(visits.page_report(views)) == page_rows(
        [("d", "x", "s", second, page) for second, page in seen])


def test_beacon_hourly_traffic(spark, folder):
    hits, people = Counter(), defaultdict(set)
    for hit in brute.beacon_hits(folder):
        key = hit["day"], None if hit["ts"] is None else hit["ts"].hour, hit["domain"]
        hits[key] += 1
        people[key].add(hit["ip"])
    expected = rows((*key, n, len(people[key])) for key, n in hits.items())
    ours = spark_rows(queries.beacon_hourly_traffic(spark, folder))
    assert ours == expected, diff(ours, expected)


def test_daily_audit_accounts_for_every_row(spark, folder):
    con = duck_connection(folder)
    listed = {ip for (ip,) in brute.table(folder, "blocklist")}
    counts, sites = defaultdict(Counter), defaultdict(set)

    def count_hit(log_type, day, ip, domain):
        counts[log_type, day]["blocked" if ip in listed else "kept"] += 1
        if ip not in listed:
            sites[log_type, day].add(domain)

    for row in con.sql(reference_sql.NORMALIZE_GATEWAY_SQL).fetchall():
        ts, day, ip, _, _, host = row
        counts[2, day]["input_rows"] += 1
        counts[2, day]["rejected" if None in (ts, ip, host) else "repeated"] += 1
    for _, day, ip, *_, domain in con.sql(reference_sql.GATEWAY_HITS_SQL).fetchall():
        counts[2, day]["repeated"] -= 1
        count_hit(2, day, ip, domain)
    for (line,) in brute.table(folder, "beacon_log"):
        is_request = "GET /script.php" in line
        day = brute.parse(line)["day"] if is_request else None
        counts[1, day]["input_rows"] += 1
        counts[1, day]["rejected" if is_request else "ignored"] += 1
    for hit in brute.beacon_hits(folder):
        counts[1, hit["day"]]["rejected"] -= 1
        count_hit(1, hit["day"], hit["ip"], hit["domain"])
    expected = rows((*key, *(found[c] for c in ("input_rows", *audit.OUTCOMES)), len(sites[key]))
                    for key, found in counts.items())
    ours = spark_rows(queries.daily_audit(spark, folder))
    assert ours == expected, diff(ours, expected)
    assert all(row[2] == sum(row[3:8]) for row in ours)


def test_ranking_cycle_can_be_repeated(spark, small, tmp_path):
    history = spark.read.parquet(f"{small}/rank_history.parquet")
    ranks = queries.daily_rank(spark, small)
    store = str(tmp_path / "history")
    replace_days(history, store)
    once = spark_rows(jobs.ranking_cycle(ranks, store, str(tmp_path / "first")))
    merged = spark_rows(read_rank_store(spark, store))
    assert merged == spark_rows(jobs.merge_rank_history(history, ranks))
    assert spark_rows(jobs.ranking_cycle(ranks, store, str(tmp_path / "second"))) == once
    named = {site: domain for site, domain, *_ in once if domain is not None}
    assert named == {row.site_id: row.domain for row in ranks.select("site_id", "domain").distinct().collect()}
    assert sum(once.values()) == len({row[0] for row in merged})


def test_no_hits(spark):
    none = spark.createDataFrame([], "ts timestamp, day date, ip string, domain string, page string")
    for report in (visits.weekly_reach, visits.site_flows, visits.page_report, audit.visitor_impact):
        assert report(none).collect() == []
