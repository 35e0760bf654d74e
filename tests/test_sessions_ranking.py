"""Sessions, scores, ranks and the period ranking on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from siterank.operators import ranking, sessions

DAY = dt.date(2025, 3, 4)


def _at(seconds: int) -> dt.datetime:
    return dt.datetime(2025, 3, 4, 10, 0, 0) + dt.timedelta(seconds=seconds)


@pytest.fixture()
def boundary_hits(spark):
    rows = [("A", 0), ("A", 0), ("A", 10), ("A", 1810), ("A", 3611), ("B", 5)]
    return spark.createDataFrame(
        [(_at(s), DAY, ip, "s.example.com") for ip, s in rows],
        "ts timestamp, day date, ip string, domain string",
    )


def test_session_boundary_example(boundary_hits):
    row = sessions.daily_score(boundary_hits).collect()[0]
    assert (row.visitors, row.page_views, row.sessions, row.dwell_seconds) == (2, 6, 3, 3661)
    assert row.score == 9152.5


def test_gap_of_exactly_1800_stays_in_session(boundary_hits):
    got = {(r.ip, r.ts): r.session for r in sessions.sessionize(boundary_hits).collect()}
    assert got[("A", _at(1810))] == 1
    assert got[("A", _at(3611))] == 2
    assert len(got) == 5


def test_tied_hits_split_dwell(boundary_hits):
    dwell = sorted(
        r.dwell for r in sessions.hit_dwell(boundary_hits).collect() if r.ip == "A" and r.ts == _at(0)
    )
    assert dwell == [0, 25]
    total = sum(r.dwell for r in sessions.hit_dwell(boundary_hits).collect())
    assert total == 3661


def test_sessions_never_cross_sites_or_days(spark):
    rows = [
        (_at(0), DAY, "A", "a.example.com"),
        (_at(10), DAY, "A", "b.example.com"),
        (_at(20), DAY + dt.timedelta(days=1), "A", "a.example.com"),
    ]
    hits = spark.createDataFrame(rows, "ts timestamp, day date, ip string, domain string")
    got = sessions.visitor_sessions(hits).collect()
    assert sorted(r.sessions for r in got) == [1, 1, 1]


@pytest.mark.parametrize("gap", [0, 1, 1800])
def test_scores_by_span_equal_scores_by_second(spark, gap):
    draw = random.Random(gap)
    rows = [(_at(draw.choice([0, 1, 599, 1800, 1801, 3600, draw.randrange(40_000)])), DAY,
             draw.choice(["A", "B", None]), draw.choice(["a.example.com", "b.example.com", None]))
            for _ in range(400)]
    # Hits without a time, beside others of the visitor and alone.
    rows += [(None, DAY, ip, "a.example.com") for ip in ("A", "A", "C", None)]
    hits = spark.createDataFrame(rows, "ts timestamp, day date, ip string, domain string")
    by_second, by_span = (sessions.daily_score(hits, gap=gap, by_span=b).collect() for b in (False, True))
    assert len(by_second) == 3 and sorted(map(str, by_span)) == sorted(map(str, by_second))


def test_a_visitor_has_48_spans_a_day(spark):
    hits = spark.range(0, 86_400, 1, 4).selectExpr(
        "timestamp_seconds(1741046400 + id) AS ts", "DATE'2025-03-04' AS day", "'A' AS ip", "'a.test' AS domain")
    spans = sessions.visit_seconds(hits, 1800).collect()
    assert len(spans) == 48 and {r.hits for r in spans} == {1800}


def _scores(spark, rows):
    return spark.createDataFrame(
        rows,
        "day date, domain string, visitors bigint, page_views bigint, sessions bigint, "
        "dwell_seconds bigint, score double",
    )


def test_rank_gate_drops_non_positive_and_null_metrics(spark):
    good = (DAY, "good.example", 1, 1, 1, 25, 25.0)
    rows = [good]
    for i in range(2, 7):
        for bad in (-1, 0, None):
            r = list(good)
            r[1] = f"bad{i}{bad}.example"
            r[i] = bad if i < 6 else (None if bad is None else float(bad))
            rows.append(tuple(r))
    ranked = ranking.daily_rank(_scores(spark, rows), "gateway").collect()
    assert [(r.domain, r.rank, r.log_type_id) for r in ranked] == [("good.example", 1, 2)]


def test_equal_scores_rank_by_domain(spark):
    rows = [(DAY, d, 1, 1, 1, 25, 25.0) for d in ("c.example", "a.example", "b.example")]
    rows.append((DAY, "top.example", 2, 2, 2, 50, 100.0))
    ranked = ranking.daily_rank(_scores(spark, rows), "gateway").orderBy("rank").collect()
    assert [r.domain for r in ranked] == ["top.example", "a.example", "b.example", "c.example"]
    assert [r.rank for r in ranked] == [1, 2, 3, 4]


def test_unknown_log_type_is_an_error(spark):
    with pytest.raises(ValueError):
        ranking.daily_rank(_scores(spark, [(DAY, "a", 1, 1, 1, 25, 25.0)]), "apache")


def test_number_rows_equals_row_number_over_many_partitions(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(1, 5), f"k{i:05d}", float(rnd.randint(0, 40))) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, k string, v double").repartition(13)
    ours = ranking.number_rows(df, [F.col("v").desc(), F.col("k").asc()], group=("g",), name="n")
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("k").asc())
    expected = df.withColumn("n", F.row_number().over(w))
    assert sorted(map(tuple, ours.select("g", "k", "n").collect())) == sorted(
        map(tuple, expected.select("g", "k", "n").collect())
    )


def _history(spark, rows):
    return spark.createDataFrame(
        [("x" * 31 + s, 2, 1, 1, 1, 1, 1, score, date) for s, score, date in rows],
        "target_site_id string, log_type_id bigint, rank_num bigint, daily_visitor_count bigint, "
        "daily_visit_count bigint, daily_session_count bigint, daily_session_duration bigint, "
        "rank_score double, date string",
    )


def test_period_score_examples(spark):
    hist = _history(spark, [("a", 100.0, "20250301"), ("a", 200.0, "20250302"),
                            ("b", 150.0, "20250301"), ("c", None, "20250301")])
    ranked = {r.site_id[-1]: r for r in ranking.period_rank(ranking.period_score(hist)).collect()}
    assert ranked["a"].period_score == pytest.approx(4500.006667, abs=1e-6)
    assert ranked["b"].period_score == pytest.approx(4500.003333, abs=1e-6)
    assert ranked["c"].period_score is None
    assert (ranked["a"].rank, ranked["b"].rank, ranked["c"].rank) == (1, 2, 3)


def test_history_window_keeps_the_last_30_days(spark):
    from siterank.sources.history import scan_rank_history

    rows = [("a", 1.0, "20250330"), ("a", 1.0, "20250301"), ("a", 1.0, "20250228"),
            ("a", 1.0, "20250230"), ("a", 1.0, "")]
    kept = ranking.history_window(scan_rank_history(_history(spark, rows)), 30).collect()
    assert sorted(r.date for r in kept) == ["20250301", "20250330"]


def test_missing_score_column_fails(spark):
    hist = _history(spark, [("a", 1.0, "20250301")]).drop("rank_score")
    with pytest.raises(ValueError, match="rank_score"):
        ranking.valid_metrics(hist)


def test_kept_plus_rejected_scores_equal_input(spark, small):
    from siterank.sources.tables import read_table

    hist = read_table(spark, small, "rank_history")
    kept = ranking.valid_metrics(hist).count()
    rejected = ranking.rejected_scores(hist).count()
    assert kept + rejected == hist.count()


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-03-04 07:48:16.216379", dt.datetime(2025, 3, 4, 7, 48, 16)),
        ("2025-03-04 07:48:16", dt.datetime(2025, 3, 4, 7, 48, 16)),
        ("2025-02-30 10:00:00.000001", None),
        ("2025-03-32 10:00:00", None),
        ("2025-03-04 24:00:00", None),
        ("2025-03-04 10:00:60", None),
        ("1741000000", None),
        ("-", None),
        ("", None),
        (" 2025-03-04 07:48:16", None),
    ],
)
def test_gateway_time(spark, text, expected):
    from siterank.functions.time import gateway_time

    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(gateway_time("t").alias("ts")).first().ts == expected
