"""Run folders, job settings, and texts that end in a line break."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from siterank.functions.net import is_ipv4, is_ipv4_with_port
from siterank.functions.time import gateway_time
from siterank.operators.sessions import site_metrics
from siterank.plans.jobs import daily_job
from siterank.session import work_folder
from siterank.sources.sinks import require_new_folder


def test_text_before_a_line_break_is_not_a_time_or_address(spark):
    row = spark.createDataFrame(
        [("2025-03-04 10:00:00\n", "10.0.0.1\n", "10.0.0.1:80\n")], "t string, a string, p string"
    ).select(gateway_time("t").alias("t"), is_ipv4("a").alias("a"), is_ipv4_with_port("p").alias("p")).first()
    assert (row.t, row.a, row.p) == (None, False, False)


def test_hits_without_a_time_only_add_page_views(spark):
    hits = spark.createDataFrame(
        [("d", "s", "1", None), ("d", "s", "1", 100), ("d", "s", "1", 130), ("d", "s", "2", None)],
        "day string, domain string, ip string, at long",
    ).select("day", "domain", "ip", F.timestamp_seconds("at").alias("ts"))
    row = site_metrics(hits).first()
    assert (row.visitors, row.page_views, row.sessions, row.dwell_seconds) == (2, 4, 2, 25 + 30 + 25)


def test_an_existing_run_folder_is_refused(spark):
    folder = work_folder(spark, "run")
    require_new_folder(spark, folder)
    spark.range(1).write.parquet(f"{folder}/other")
    with pytest.raises(FileExistsError):
        require_new_folder(spark, folder)


@pytest.mark.parametrize("log_type, formula", [("proxy", "LogRank"), ("gateway", "Other")])
def test_wrong_settings_fail_before_any_read(spark, log_type, formula):
    def never(*_):
        raise AssertionError("a table was read")

    with pytest.raises(ValueError):
        daily_job(spark, log_type, never, never, never, out="unused", formula=formula)
