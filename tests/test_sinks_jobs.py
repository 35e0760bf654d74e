"""Writers and whole jobs: folders per run, appends, single files, reruns."""

from __future__ import annotations

import os

import pytest

from siterank.operators import audience
from siterank.plans import jobs, queries
from siterank.session import work_folder
from siterank.sources import sinks
from siterank.sources.tables import read_table

from tests.compare import spark_rows


def test_rank_tables_fail_on_an_existing_folder(spark, small):
    ranks = queries.gateway_job(spark, small)
    out = work_folder(spark, "rank-tables-test")
    sinks.write_rank_tables(ranks, out)
    before = sorted(os.listdir(out.replace("file:", "") + "/daily_rank"))
    with pytest.raises(Exception):
        sinks.write_rank_tables(ranks, out)
    assert sorted(os.listdir(out.replace("file:", "") + "/daily_rank")) == before


def test_rank_tables_layout(spark, small):
    got = queries.write_rank_tables(spark, small)
    ranks = queries.gateway_job(spark, small)
    assert got.count() == ranks.count()
    row = got.orderBy("date", "rankNum").first()
    assert len(row.date) == 8 and row.date.isdigit()
    assert "domain" not in got.columns


def test_append_twice_doubles_rows(spark, small):
    out = work_folder(spark, "append-test")
    breakdown = queries.visitors_by_browser(spark, small)
    sinks.append_breakdown(breakdown, "browser", out)
    sinks.append_breakdown(breakdown, "browser", out)
    back = spark.read.option("header", True).csv(f"{out}/browser")
    assert back.count() == 2 * breakdown.count()
    assert back.columns == ["logTypeID", "day", "domainID", "browserID", "count"]


def test_unmatched_null_label_reads_back_as_null(spark):
    out = work_folder(spark, "unmatched-test")
    df = spark.createDataFrame([(None,), ("",), ("unknown",)], "value string")
    sinks.append_unmatched(df, "browser", out)
    back = spark.read.option("header", True).schema("value string").csv(f"{out}/unmatched_browser")
    assert sorted(back.collect(), key=lambda r: (r.value is not None, r.value or "")) == [
        (None,), (None,), ("unknown",)
    ]


def test_period_rank_is_one_file_in_rank_order(spark, small):
    out = work_folder(spark, "period-test")
    sinks.write_period_rank(queries.period_job(spark, small), out)
    folder = out.replace("file:", "")
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) == 1
    back = spark.read.option("header", True).schema(
        "targetSiteID string, monthlyScore double, rank int"
    ).csv(out).collect()
    assert [r.rank for r in back] == list(range(1, len(back) + 1))


def test_gateway_job_rerun_into_a_fresh_folder_is_identical(spark, small):
    lookups = queries._lookups(spark, small)
    raw = read_table(spark, small, "gateway_log")
    block = read_table(spark, small, "blocklist")
    outs = [work_folder(spark, "gateway-run") for _ in range(2)]
    results = [jobs.gateway_job(spark, raw, lookups, blocklist=block, out=o) for o in outs]
    # Ranks are computed once, so reading them does not go back to the hits.
    assert not any(r.daily_rank.inputFiles() for r in results)
    def read(folder, name):
        if name == "quarantine":
            return spark.read.parquet(f"{folder}/{name}")
        return spark.read.option("header", True).csv(f"{folder}/{name}")

    for name in ("daily_rank", "site_directory", "breakdowns/country", "breakdowns/unmatched_city",
                 "quarantine"):
        first, second = (spark_rows(read(o, name)) for o in outs)
        assert first == second, name
    assert read(outs[0], "quarantine").count() == queries.rejected_rows(spark, small).count()
    assert spark_rows(results[0].daily_rank) == spark_rows(queries.gateway_job(spark, small))


def test_beacon_job_writes_all_six_breakdowns(spark, small):
    lookups = queries._lookups(spark, small)
    out = work_folder(spark, "beacon-run")
    jobs.beacon_job(spark, queries._lines(spark, small), lookups,
                    blocklist=read_table(spark, small, "blocklist"), out=out)
    folder = out.replace("file:", "") + "/breakdowns"
    names = set(os.listdir(folder))
    for dim in ("browser", "os", "referrer", "country", "province", "city"):
        assert dim in names and f"unmatched_{dim}" in names


def test_unknown_formula_fails_before_reading(spark):
    with pytest.raises(ValueError, match="formula"):
        jobs.gateway_job(spark, None, None, formula="PageRank")


def test_history_merge_is_idempotent(spark, small):
    history = read_table(spark, small, "rank_history")
    ranks = queries.gateway_job(spark, small)
    once = jobs.merge_rank_history(history, ranks)
    twice = jobs.merge_rank_history(once, ranks)
    assert spark_rows(once) == spark_rows(twice)
    assert once.count() >= ranks.count()


def test_browser_labels_are_never_null(spark, small):
    counts = audience.label_visitors(
        queries._beacon(spark, small), [("browser", "browser")], 1
    )
    assert counts.where("label is null").count() == 0


def test_hits_of_a_day_are_written_together(spark, tmp_path):
    hits = spark.range(0, 4000, 1, 8).selectExpr(
        "date_add(DATE'2024-01-01', CAST(id % 5 AS int)) AS day", "CAST(id AS string) AS ip")
    sinks.write_hits(hits, str(tmp_path / "hits"))
    files = [len(list(day.glob("*.parquet"))) for day in (tmp_path / "hits").glob("day=*")]
    assert files == [1] * 5
    assert spark.read.parquet(str(tmp_path / "hits")).distinct().count() == 4000
