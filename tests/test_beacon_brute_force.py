"""Queries without reference SQL compared with a plain-Python restatement on small tables."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from siterank.plans import queries

from tests import brute
from tests.compare import diff, rows, spark_rows

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_beacon_hits(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    df = queries.beacon_hits(spark, folder)
    expected = rows(tuple(h[c] for c in df.columns) for h in brute.beacon_hits(folder))
    ours = spark_rows(df)
    assert ours == expected, diff(ours, expected)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize(
    "name, dimension, column",
    [
        ("visitors_by_browser", "browser", "browser"),
        ("visitors_by_os", "os", "os"),
        ("visitors_by_referrer", "referrer", "referrer_type"),
        ("visitors_by_country", "country", "country"),
        ("visitors_by_province", "province", "province"),
        ("visitors_by_city", "city", "city"),
    ],
)
def test_breakdowns(spark, data_dir, dataset, name, dimension, column):
    folder = f"{data_dir}/{dataset}"
    expected, _ = brute.breakdown(folder, dimension, column)
    ours = spark_rows(getattr(queries, name)(spark, folder))
    assert ours == rows(expected), diff(ours, rows(expected))


@pytest.mark.parametrize("dataset", DATASETS)
def test_unmatched_values(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    expected = []
    for dim, col in (("browser", "browser"), ("os", "os"), ("referrer", "referrer_type")):
        expected += brute.breakdown(folder, dim, col)[1]
    ours = spark_rows(queries.unmatched_values(spark, folder))
    assert ours == rows(expected), diff(ours, rows(expected))


def test_approx_browser_visitors_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {(r.day, r.site_id, r.label): r.visitors
             for r in queries.visitors_by_browser(spark, folder).collect()}
    approx = {(r.day, r.site_id, r.label): r.approx_visitors
              for r in queries.approx_browser_visitors(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert all(abs(approx[k] - v) <= max(1, 0.05 * v) for k, v in exact.items())
    assert sum(errors) / len(errors) <= 0.02


def test_approx_daily_visitors_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {(r.day, r.domain): r for r in queries.daily_score(spark, folder).collect()}
    approx = {(r.day, r.domain): r.approx_visitors
              for r in queries.approx_daily_visitors(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for k, r in exact.items():
        assert abs(approx[k] - r.visitors) <= max(1, 0.05 * r.visitors)
        assert approx[k] <= r.page_views
    errors = [abs(approx[k] - r.visitors) / r.visitors for k, r in exact.items()]
    assert sum(errors) / len(errors) <= 0.02


def test_audience_report_agrees_with_single_dimensions(spark, small):
    report = Counter(
        (r.dimension, r.day, r.site_id, r.label, r.id, r.visitors)
        for r in queries.audience_report(spark, small).collect() if r.log_type_id == 1
    )
    singles = Counter()
    for dim in ("browser", "os", "referrer", "country", "province", "city"):
        for r in getattr(queries, f"visitors_by_{dim}")(spark, small).collect():
            singles[(dim, r.day, r.site_id, r.label, r.id, r.visitors)] += 1
    assert report == singles


@pytest.mark.parametrize("dataset", DATASETS)
def test_referrer_sites(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    ours = spark_rows(queries.referrer_sites(spark, folder))
    expected = rows(brute.referrer_sites(folder))
    assert ours == expected, diff(ours, expected)


@pytest.mark.parametrize("dataset", DATASETS)
def test_sites_from_urls(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    keys = brute.suffix_keys(brute.table(folder, "suffixes"))
    urls = {r[9] for r in brute.table(folder, "gateway_log") if r[9] is not None}
    expected = []
    for url in urls:
        site = brute.url_site(url, keys)
        expected.append((url, site, "ok" if site is not None else "invalid"))
    ours = spark_rows(queries.sites_from_urls(spark, folder))
    assert ours == rows(expected), diff(ours, rows(expected))


@pytest.mark.parametrize("dataset", DATASETS)
def test_resolve_destinations(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    keys = brute.suffix_keys(brute.table(folder, "suffixes"))
    latest = {}
    for line_no, ip, domain in brute.table(folder, "ip_domains"):
        ip2, dom2 = ip.strip(" \t").lower(), domain.strip(" \t").lower()
        if ip2 and dom2 and (ip2 not in latest or line_no > latest[ip2][0]):
            latest[ip2] = (line_no, dom2)
    ip_port = re.compile(brute.IPV4.pattern + r"(?::([0-9]+))?")
    expected = []
    for dst, host in {(r[2], r[3]) for r in brute.table(folder, "gateway_log")}:
        m = None if host is None else ip_port.fullmatch(host)
        if dst is None or dst == "":
            site = None
        elif m and (m.group(1) is None or int(m.group(1)) <= 65535):
            site = host
        elif host is None:
            site = latest.get(dst, (0, None))[1]
        else:
            site = brute.url_site(host, keys)
        expected.append((dst, host, site))
    ours = spark_rows(queries.resolve_destinations(spark, folder))
    assert ours == rows(expected), diff(ours, rows(expected))


def _marker_lines(folder):
    return [line for (line,) in brute.table(folder, "beacon_log") if "GET /script.php" in line]


@pytest.mark.parametrize("dataset", DATASETS)
def test_extract_beacon_hits(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    expected = []
    for line in _marker_lines(folder):
        f = brute.parse(line)
        url = brute.decode(brute.first(r"\?url=([^&]*)", line))
        path = url
        if url is not None and url.count("/") >= 3:
            path = url.split("/", 3)[3]
        expected.append((f["ts"], f["day"], f["ip"], url, path, f["host"], f["referrer"],
                         f["user_agent"]))
    ours = spark_rows(queries.extract_beacon_hits(spark, folder))
    assert ours == rows(expected), diff(ours, rows(expected))


@pytest.mark.parametrize("dataset", DATASETS)
def test_classify_referrers(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    refs = {brute.parse(line)["referrer"] for line in _marker_lines(folder)} - {None}
    expected = [(r, brute.referrer_type(r)) for r in refs]
    ours = spark_rows(queries.classify_referrers(spark, folder))
    assert ours == rows(expected), diff(ours, rows(expected))


@pytest.mark.parametrize("dataset", DATASETS)
def test_beacon_rejects(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    keys = brute.suffix_keys(brute.table(folder, "suffixes"))
    expected = []
    for line in _marker_lines(folder):
        f = brute.parse(line)
        if f["day"] is None:
            expected.append((line, "no_day"))
        elif f["ip"] is None:
            expected.append((line, "no_ip"))
        elif brute.site(f["host"], keys) is None:
            expected.append((line, "no_domain"))
    ours = spark_rows(queries.beacon_rejects(spark, folder))
    assert ours == rows(expected), diff(ours, rows(expected))


@pytest.mark.parametrize("dataset", DATASETS)
def test_identify_visitors(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    seen = {(h["ip"], h["browser"], h["os"]) for h in brute.beacon_hits(folder)}
    expected = [(ip, b, o, f"{ip}|{o}|{b}") for ip, b, o in seen]
    ours = spark_rows(queries.identify_visitors(spark, folder))
    assert ours == rows(expected), diff(ours, rows(expected))


@pytest.mark.parametrize("dataset", DATASETS)
def test_encode_dimension(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    expected = []
    for dim, col in (("browser", "browser"), ("os", "os"), ("referrer", "referrer_type")):
        for log_type, day, site, label, id_, visitors in brute.breakdown(folder, dim, col)[0]:
            expected.append((dim, log_type, day, site, label, id_, visitors))
    ours = spark_rows(queries.encode_dimension(spark, folder))
    assert ours == rows(expected), diff(ours, rows(expected))
