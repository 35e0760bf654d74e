"""Link ranking and related sites against direct solutions over small, made-up tables."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from siterank.operators.audience import approx_distinct
from siterank.operators import links
from siterank.operators.sites import suffix_rules


def solve(pairs, damping=0.85):
    names = sorted({name for pair in pairs for name in pair})
    place = {name: i for i, name in enumerate(names)}
    moves = np.zeros((len(names), len(names)))
    for source, target in pairs:
        moves[place[target], place[source]] = 1
    out = moves.sum(0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / len(names))
    first = np.full(len(names), (1 - damping) / len(names))
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - damping * moves, first), strict=True))


def random_links(seed, n=60):
    pick = random.Random(seed)
    pairs = {(f"s{pick.randrange(n)}", f"s{int(pick.random() ** 3 * n)}") for _ in range(4 * n)}
    return sorted({(a, b) for a, b in pairs if a != b} | {("hub", f"s{i}") for i in range(n)})


@pytest.mark.parametrize("pairs", [
    random_links(1), random_links(2), [("a", "b"), ("b", "a")], [("a", "b")],
    [("a", "b"), ("b", "a"), ("c", "a"), ("d", "c")]])
def test_link_scores_solve_the_equation(spark, monkeypatch, pairs):
    monkeypatch.setattr(links, "LINKS_PER_TASK", 7)
    found = {r.domain: r for r in links.link_rank(spark.createDataFrame(pairs, "source string, target string"
                                                                        )).collect()}
    exact = solve(pairs)
    assert found.keys() == exact.keys()
    for name, score in exact.items():
        assert abs(found[name].score - score) <= 1e-3 * score
        assert found[name].linking_sites == sum(b == name for _, b in pairs)
        assert found[name].linked_sites == sum(a == name for a, _ in pairs)


def test_links_need_two_valid_and_different_sites(spark):
    rules = suffix_rules(spark.createDataFrame([("com",), ("test",)], "rule string"))
    requests = spark.createDataFrame([
        ("www.a.com", "https://x.b.com/page"), ("a.com:80", "http://b.com"), ("a.com", "http://m.a.com"),
        ("a.com", None), (None, "http://b.com"), ("a.com", "-"), ("word", "http://b.com"),
        ("one.two.test", "b.com")], "host string, referrer string")
    assert sorted(map(tuple, links.site_links(requests, rules).collect())) == [
        ("b.com", "a.com"), ("b.com", "two.test")]
    none = links.site_links(requests.where("host = 'word'"), rules)
    assert links.link_rank(none).collect() == []


def most_similar(visits, k=10):
    audiences = defaultdict(set)
    for domain, ip in visits:
        if domain is not None and ip is not None:
            audiences[domain].add(ip)
    rows = set()
    for domain, own in audiences.items():
        found = sorted((-len(own & other) / len(own | other), -len(own & other), name)
                       for name, other in audiences.items() if name != domain and own & other)
        rows |= {(domain, rank + 1, name, -shared, -likeness)
                 for rank, (likeness, shared, name) in enumerate(found[:k])}
    return rows


def test_estimated_visitors_of_small_and_large_groups(spark):
    rows = spark.range(60_000).selectExpr(
        "IF(id < 50000, -1, id DIV 5) AS site", "IF(id % 5 = 0, NULL, IF(id % 5 = 1, '', CAST(id AS string))) AS ip")
    found = {r.site: r.n for r in rows.groupBy("site").agg(approx_distinct("ip", 0.01).alias("n")).collect()}
    assert abs(found.pop(-1) - 30_001) < 0.05 * 30_001
    assert len(found) == 2000 and set(found.values()) == {4}
