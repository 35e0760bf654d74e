"""Beacon lines: field extraction, cleaning, referrer types and hits.

The log lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from siterank.operators import clients, ingest, sites
from siterank.plans import hits as H

AGENT = "Mozilla/5.0 (Windows NT 10.0) Chrome/61.0 Safari/537.36"


def _line(url="https%3A%2F%2Fshop.example.com%2Fcart%2F1", referrer="&referrer=https%3A%2F%2Fexample.org%2F",
          when="05/Jan/2024:10:15:00 +0430", ip="192.0.2.7"):
    return (
        f'{ip} - - [{when}] "GET /script.php?url={url}&sessionId=s1{referrer}&rnd=42&t=l HTTP/1.1" '
        f'200 43 "-" "{AGENT}"'
    )


@pytest.fixture()
def rules(spark):
    return sites.suffix_rules(spark.createDataFrame([("com",), ("org",)], "rule string"))


@pytest.fixture()
def client_rules(spark):
    return clients.client_rules(spark.createDataFrame(
        [("browser", 70, "Chrome/", "chrome"), ("os", 10, "Windows NT 10\\.0", "windows_10")],
        "kind string, priority int, pattern string, label string",
    ))


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_fields_of_a_well_formed_line(spark):
    row = ingest.extract_beacon_hits(_lines(spark, [_line()])).collect()[0]
    assert row.ip == "192.0.2.7"
    assert row.day == dt.date(2024, 1, 5)
    assert row.ts == dt.datetime(2024, 1, 5, 10, 15, 0)
    assert row.url == "https://shop.example.com/cart/1"
    assert row.path == "cart/1"
    assert row.host == "shop.example.com"
    assert row.referrer == "https://example.org/"
    assert row.user_agent == AGENT


def test_bad_fields_give_nulls_and_no_failure(spark):
    lines = [
        _line(url="https%3A%2F%2Fshop.example.com%2Fa%ZZ"),
        _line(referrer=""),
        _line(referrer="&referrer="),
        _line(when="31/Feb/2024:10:15:00 +0000"),
        _line(when="05/Mzr/2024:10:15:00 +0000"),
        '192.0.2.7 - - [05/Jan/2024:10:1',
        _line(when="05/Jan/2024:10:15:60 +0000"),
    ]
    rows = ingest.extract_beacon_hits(_lines(spark, lines)).collect()
    assert rows[0].url is None and rows[0].host == "shop.example.com"
    assert rows[1].referrer is None
    assert rows[2].referrer == ""
    assert rows[3].day is None and rows[3].ts is None
    assert rows[4].day is None
    assert rows[5].day == dt.date(2024, 1, 5) and rows[5].ts is None and rows[5].url is None
    assert rows[6].day == dt.date(2024, 1, 5) and rows[6].ts is None


@pytest.mark.parametrize(
    "referrer, host_type, exact_type",
    [
        ("", "direct", "direct"),
        ("google", "se", "se"),
        ("Yahoo", "se", "se"),
        ("https://www.google.com/search?q=x", "se", "link"),
        ("https://www.bing.example/search", "se", "link"),
        ("https://example.org/p/1", "link", "link"),
        ("https://googleish.example/", "link", "link"),
        (None, None, None),
    ],
)
def test_referrer_types(spark, referrer, host_type, exact_type):
    df = spark.createDataFrame([(referrer,)], "referrer string")
    row = df.select(
        ingest.referrer_type("referrer").alias("h"), ingest.referrer_type("referrer", "exact").alias("e")
    ).collect()[0]
    assert (row.h, row.e) == (host_type, exact_type)


def test_hits_of_the_sample_line(spark, rules, client_rules):
    got = H.beacon_hits(_lines(spark, [_line(), _line()]), rules, client_rules).collect()
    assert len(got) == 2
    row = got[0]
    assert (row.domain, row.browser, row.os, row.referrer_type) == (
        "example.com", "chrome", "windows_10", "link"
    )
    assert row.visitor_id == "192.0.2.7|windows_10|chrome"


def test_day_grain_stamps_midnight(spark, rules, client_rules):
    got = H.beacon_hits(_lines(spark, [_line()]), rules, client_rules, time_grain="day").collect()
    assert got[0].ts == dt.datetime(2024, 1, 5, 0, 0, 0)


def test_rejects_complement_clean_hits(spark, rules):
    lines = _lines(spark, [
        _line(), _line(when="31/Feb/2024:10:15:00 +0000"), _line(url="nohost", referrer=""),
        _line(url="https%3A%2F%2Fexample.org%2F"),
    ])
    clean = ingest.clean_beacon(lines, rules).count()
    rejects = {r.reason for r in ingest.beacon_rejects(lines, rules).collect()}
    assert clean == 2
    assert rejects == {"no_day", "no_domain"}
