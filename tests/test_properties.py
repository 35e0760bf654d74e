"""Properties that hold on any input, and what the plans must not contain."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from siterank.operators import ranking, sessions
from siterank.plans import queries
from siterank.sources.tables import read_table

from tests.compare import spark_rows


@pytest.fixture(scope="module")
def mid(data_dir):
    return f"{data_dir}/sf0.01"


def test_visitors_sessions_views_are_ordered(spark, mid):
    bad = queries.daily_score(spark, mid).where(
        (F.col("visitors") > F.col("sessions")) | (F.col("sessions") > F.col("page_views"))
    )
    assert bad.count() == 0


def test_dwell_is_25_plus_span_per_visitor(spark, mid):
    hits = queries.gateway_hits(spark, mid)
    spans = hits.groupBy("day", "domain", "ip").agg(
        (F.lit(25) + F.max(F.unix_seconds("ts")) - F.min(F.unix_seconds("ts"))).alias("d")
    ).groupBy("day", "domain").agg(F.sum("d").alias("dwell_seconds"))
    assert spark_rows(spans) == spark_rows(sessions.site_dwell(hits))


def test_ranks_run_from_one_without_gaps(spark, mid):
    per_day = queries.daily_rank(spark, mid).groupBy("day").agg(
        F.min("rank").alias("lo"), F.max("rank").alias("hi"), F.count(F.lit(1)).alias("n"),
        F.count_distinct("rank").alias("distinct"),
    )
    assert per_day.where("lo != 1 OR hi != n OR distinct != n").count() == 0


def test_kept_plus_rejected_gateway_rows_equal_input(spark, mid):
    total = read_table(spark, mid, "gateway_log").count()
    assert queries.clean_gateway(spark, mid).count() + queries.rejected_rows(spark, mid).count() == total


def test_kept_plus_rejected_beacon_lines_equal_marker_lines(spark, mid):
    marked = read_table(spark, mid, "beacon_log").where(F.col("line").contains("GET /script.php"))
    kept = queries.clean_beacon(spark, mid).count()
    assert kept + queries.beacon_rejects(spark, mid).count() == marked.count()


def test_scores_do_not_depend_on_row_order_or_partitioning(spark, mid):
    hits = queries.gateway_hits(spark, mid)
    shuffled = hits.orderBy(F.rand(11)).repartition(7)
    assert spark_rows(sessions.daily_score(hits)) == spark_rows(sessions.daily_score(shuffled))
    assert spark_rows(ranking.daily_rank(sessions.daily_score(shuffled), "gateway")) == spark_rows(
        queries.daily_rank(spark, mid)
    )


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["gateway_job", "beacon_hits", "audience_report", "sites_from_urls", "period_job", "hit_dwell"],
)
def test_no_python_in_plans(spark, small, name):
    plan = _plan(getattr(queries, name)(spark, small))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_score_plan_joins_only_broadcast_lookups(spark, small):
    plan = _plan(queries.daily_score(spark, small))
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "NestedLoop" not in plan


def test_leading_sites_are_limited_before_the_shuffle(spark, small):
    assert "WindowGroupLimit" in _plan(queries.top_sites_daily(spark, small))
