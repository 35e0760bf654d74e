"""Site reduction, destinations, client labels and locations on hand-built rows.

Hosts, addresses and user agents below are made up for the tests.
"""

from __future__ import annotations

import re

import pytest

from siterank.operators import clients, geo, sites

RULES = ["// comment", "", "com", "net", "org", "test", "co.test", "example.com",
         "example.net", "*.city.test", "!www.city.test"]


@pytest.fixture()
def rules(spark):
    return sites.suffix_rules(spark.createDataFrame([(r,) for r in RULES], "rule string"))


def _hosts(spark, values):
    return spark.createDataFrame([(v,) for v in values], "host string")


@pytest.mark.parametrize(
    "host, expected",
    [
        ("WWW.A.example.com:8080", "a.example.com"),
        ("x.y.north.city.test", "y.north.city.test"),
        ("news.www.city.test", "www.city.test"),
        ("example.net", "example.net"),
        ("intranet", "intranet"),
        ("shop.guholo.co.test", "guholo.co.test"),
        ("203.0.113.1:8443", "203.0.113.1:8443"),
        ("203.0.113.1", "203.0.113.1"),
        ("10.0.0.300", "10.0.0.300"),
        ("Kalomira.Example.Com.", "kalomira.example.com."),
        ("", ""),
    ],
)
def test_attach_sites(spark, rules, host, expected):
    got = sites.attach_sites(_hosts(spark, [host]), rules).collect()
    assert [(r.host, r.domain) for r in got] == [(host, expected)]


def test_attach_sites_skips_null_hosts(spark, rules):
    assert sites.attach_sites(_hosts(spark, [None]), rules).count() == 0


@pytest.mark.parametrize(
    "url, domain, status",
    [
        ("mail", None, "invalid"),
        ("10.1.2.3", "10.1.2.3", "ok"),
        ("  HTTPS://WWW.Shop.Kalomira.Example.Com/path?q=1\r\n", "kalomira.example.com", "ok"),
        ("https://google.com/search", "google.com", "ok"),
        ("http://a-.b.example.com/", None, "invalid"),
        ("http://x._b.example.com/", None, "invalid"),
        ("http://a.b.unknownsuffix/", None, "invalid"),
        ("http://999.1.2.3/", None, "invalid"),
        ("https://x.y.north.city.test:8080/", "y.north.city.test", "ok"),
        ("-", None, "invalid"),
        ("", None, "invalid"),
    ],
)
def test_sites_from_urls(spark, rules, url, domain, status):
    df = spark.createDataFrame([(url,)], "url string")
    got = sites.sites_from_urls(df, rules).collect()
    assert [(r.domain, r.status) for r in got] == [(domain, status)]


@pytest.mark.parametrize(
    "dst_ip, host, max_port, expected",
    [
        (None, "a.example.com", 65535, None),
        ("", "a.example.com", 65535, None),
        ("203.0.113.1", "10.1.2.3", 65535, "10.1.2.3"),
        ("203.0.113.1", "10.1.2.3:8020", 65535, "10.1.2.3:8020"),
        ("203.0.113.1", "10.1.2.3:8020", 6536, "10.1.2.3"),
        ("203.0.113.1", "10.1.2.3.", 65535, None),
        ("203.0.113.1", "10.1.2", 65535, None),
        ("203.0.113.1", "10.1.2.3.4", 65535, None),
        ("203.0.113.1", None, 65535, "kalomira.example.com"),
        (" 203.0.113.1", None, 65535, None),
        ("203.0.113.9", None, 65535, None),
        ("203.0.113.1", "shop.kalomira.example.com", 65535, "kalomira.example.com"),
        ("203.0.113.1", "mail", 65535, None),
    ],
)
def test_resolve_destinations(spark, rules, dst_ip, host, max_port, expected):
    ip_map = spark.createDataFrame([("203.0.113.1", "kalomira.example.com")], "ip string, domain string")
    flows = spark.createDataFrame([(dst_ip, host)], "dst_ip string, host string")
    got = sites.resolve_destinations(flows, ip_map, rules, max_port=max_port).collect()
    assert [r.domain for r in got] == [expected]


def test_site_key_is_md5_hex(spark):
    df = spark.createDataFrame([("google.com",)], "domain string")
    row = sites.tag_sites(df, "gateway").collect()[0]
    assert row.site_id == "1d5920f4b44b27a802bd77c4f0536f5a"
    assert row.log_type_id == 2


CLIENT_RULES = [
    ("browser", 10, "(?i)(bot|crawler)", "bot"),
    ("browser", 30, "Edg/", "edge"),
    ("browser", 70, "Chrome/", "chrome"),
    ("browser", 80, "Safari/", "safari"),
    ("os", 10, "Windows NT 10\\.0", "windows_10"),
    ("os", 20, "Linux", "linux"),
]


@pytest.mark.parametrize(
    "agent, browser, os",
    [
        ("Mozilla/5.0 (Windows NT 10.0) Chrome/61.0 Safari/537.36", "chrome", "windows_10"),
        ("Mozilla/5.0 (Windows NT 10.0) Chrome/106.0 Safari/537.36 Edg/106.0", "edge", "windows_10"),
        ("Mozilla/5.0 (X11; Linux) Safari/600", "safari", "linux"),
        ("Googlebot/2.1 (Linux)", "bot", "unknown"),
        ("curl/8.0", "unknown", "unknown"),
        ("", "unknown", "unknown"),
        (None, "unknown", "unknown"),
    ],
)
def test_classify_clients(spark, agent, browser, os):
    rules = clients.client_rules(
        spark.createDataFrame(CLIENT_RULES, "kind string, priority int, pattern string, label string")
    )
    df = spark.createDataFrame([(agent,)], "user_agent string")
    got = clients.classify_clients(df, rules).collect()
    assert [(r.browser, r.os) for r in got] == [(browser, os)]


@pytest.fixture()
def ranges(spark):
    # Two ranges; the first crosses a /16 block boundary (10.1.255.250 - 10.2.0.5).
    def num(a, b, c, d):
        return a * 16777216 + b * 65536 + c * 256 + d

    return spark.createDataFrame(
        [
            (num(10, 1, 255, 250), num(10, 2, 0, 5), "IR", "01", "Babazu"),
            (num(10, 3, 0, 0), num(10, 3, 0, 255), "TR", None, None),
        ],
        "ip_from bigint, ip_to bigint, country string, province string, city string",
    )


@pytest.mark.parametrize(
    "ip, expected",
    [
        ("10.1.255.250", ("ir", "01", "babazu")),
        ("10.2.0.5", ("ir", "01", "babazu")),
        (" 10.2.0.1\t", ("ir", "01", "babazu")),
        ("10.2.0.6", ("", "", "")),
        ("10.3.0.7", ("tr", "", "")),
        ("10.3.0.256", ("", "", "")),
        ("10.3.0", ("", "", "")),
        ("10.3.0.7.1", ("", "", "")),
        ("unknown", ("", "", "")),
        (None, ("", "", "")),
    ],
)
def test_geolocate(spark, ranges, ip, expected):
    df = spark.createDataFrame([(ip,)], "user_ip string")
    got = geo.geolocate(df, ranges).collect()
    assert [(r.country, r.province, r.city) for r in got] == [expected]


def test_geolocate_plan_is_a_hash_join(spark, ranges):
    df = spark.createDataFrame([("10.2.0.1",)], "user_ip string")
    plan = geo.geolocate(df, ranges)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan


@pytest.mark.parametrize(
    "url, domain, status",
    [
        ("https%3A%2F%2Fshop.kalomira.example.com%2Fcart", "kalomira.example.com", "ok"),
        ("https://shop.kalomira.example.com/cart", "kalomira.example.com", "ok"),
        ("shop.kalomira.example.com%2Fcart", None, "invalid"),
        ("https%3A%2F%2Fshop.kalomira.example.com%ZZ", None, "invalid"),
    ],
)
def test_sites_from_encoded_urls(spark, rules, url, domain, status):
    df = spark.createDataFrame([(url,)], "url string")
    got = sites.sites_from_urls(df, rules, decode=True).collect()
    assert [(r.domain, r.status) for r in got] == [(domain, status)]


def test_listed_texts_match_like_regular_expressions(spark):
    patterns = ["(?i)(bot|spider)", "A/1\\.0|B C", "(a|b)+x", "k\\|l", "(?i)kiosk"]
    agents = ["xBOTx", "SPIDER", "spıder", "A/1.0", "A/1x0", "B C", "abx", "k|l", "kl",
              "KIOSK", "KIOSK", "é Bot", "", None]
    rules = clients.ClientRules(tuple((p, str(i)) for i, p in enumerate(patterns)), ())
    rows = spark.createDataFrame([(a,) for a in agents], "user_agent string")
    expected = {a: next((str(i) for i, p in enumerate(patterns)
                         if a is not None and re.search(p, a, re.ASCII)), "unknown") for a in agents}
    assert {r.user_agent: r.browser for r in clients.classify_clients(rows, rules).collect()} == expected
