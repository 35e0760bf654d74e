"""Writers for hits, rank tables, breakdowns, quarantines and the database.

Every writer takes the destination as an argument. Run folders are written
with ``errorifexists`` so a second run never mixes into the first; breakdown
folders are appended to, with a header in every file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.functions.time import compact_date

RANK_CSV_COLUMNS = (
    "dailySessionCount",
    "dailySessionDuration",
    "dailyVisitCount",
    "dailyVisitorCount",
    "date",
    "rankScore",
    "targetSiteID",
    "logTypeID",
    "rankNum",
)

RANK_CSV_SCHEMA = (
    "dailySessionCount bigint, dailySessionDuration bigint, dailyVisitCount bigint, "
    "dailyVisitorCount bigint, date string, rankScore double, targetSiteID string, "
    "logTypeID int, rankNum int"
)


def write_hits(hits: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store hits as Parquet partitioned by day, so later reads prune days.

    Each day's hits are brought together first and written as a few files of even size.
    Adaptive execution, on by default, splits a day that is too large for one task.
    """
    hits.hint("rebalance", "day").write.mode(mode).partitionBy("day").parquet(path)


def write_quarantine(rejects: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store rejected rows, with their reason, as a Parquet table."""
    rejects.write.mode(mode).parquet(path)


def write_blocklist(blocklist: DataFrame, path: str) -> None:
    """Write the listed addresses as CSV with header ``fraud_ip``; blanks around them are kept."""
    blocklist.select("fraud_ip").write.mode("errorifexists").option("header", True).option(
        "quoteAll", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).csv(path)


def rank_table_rows(daily_rank: DataFrame) -> DataFrame:
    """Daily ranks in the stored CSV layout: no domain, day as ``yyyyMMdd``."""
    return daily_rank.select(
        F.col("sessions").alias("dailySessionCount"),
        F.col("dwell_seconds").alias("dailySessionDuration"),
        F.col("page_views").alias("dailyVisitCount"),
        F.col("visitors").alias("dailyVisitorCount"),
        compact_date("day").alias("date"),
        F.col("score").alias("rankScore"),
        F.col("site_id").alias("targetSiteID"),
        F.col("log_type_id").cast("int").alias("logTypeID"),
        F.col("rank").cast("int").alias("rankNum"),
    )


def require_new_folder(spark: SparkSession, out: str) -> None:
    """Fail if the run folder ``out`` exists, whatever it holds."""
    path = spark._jvm.org.apache.hadoop.fs.Path(out)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        raise FileExistsError(f"run folder {out} exists already")


def write_rank_tables(daily_rank: DataFrame, out: str, started: bool = False) -> dict[str, str]:
    """Write one run's daily ranks and site directory as CSV with headers.

    ``out`` must not exist yet: the write fails and leaves an existing folder
    unchanged. A job that has written to its own new run folder before sets
    ``started``. Returns the two folders written.
    """
    if not started:
        require_new_folder(daily_rank.sparkSession, out)
    folders = {"daily_rank": f"{out}/daily_rank", "site_directory": f"{out}/site_directory"}
    rank_table_rows(daily_rank).write.mode("errorifexists").option("header", True).csv(
        folders["daily_rank"]
    )
    (
        daily_rank.select(F.col("site_id").alias("targetSiteID"), "domain")
        .distinct()
        .write.mode("errorifexists")
        .option("header", True)
        .csv(folders["site_directory"])
    )
    return folders


def breakdown_rows(breakdown: DataFrame, dimension: str) -> DataFrame:
    """A dimension's breakdown in the stored CSV layout; the label is not written."""
    return breakdown.select(
        F.col("log_type_id").cast("int").alias("logTypeID"),
        compact_date("day").alias("day"),
        F.col("site_id").alias("domainID"),
        F.col("id").cast("int").alias(f"{dimension}ID"),
        F.col("visitors").alias("count"),
    )


def append_breakdown(breakdown: DataFrame, dimension: str, out: str) -> None:
    """Append a breakdown to the dimension's CSV folder; every file has a header."""
    breakdown_rows(breakdown, dimension).write.mode("append").option("header", True).csv(
        f"{out}/{dimension}"
    )


def append_unmatched(unmatched: DataFrame, dimension: str, out: str) -> None:
    """Append a dimension's labels without an id to its unmatched CSV folder.

    Every field is quoted, so a null label is written as an empty field on a
    line of its own (not as a blank line, which readers skip) and reads back
    as null; an empty label reads back as null too.
    """
    (
        unmatched.select("value")
        .write.mode("append")
        .option("header", True)
        .option("quoteAll", True)
        .csv(f"{out}/unmatched_{dimension}")
    )


def write_period_rank(period_rank: DataFrame, path: str) -> None:
    """Write the period ranking as a single CSV file ordered by rank.

    One task sorts and writes all rows, as one file was asked for.
    """
    (
        period_rank.select(
            F.col("site_id").alias("targetSiteID"),
            F.col("period_score").alias("monthlyScore"),
            F.col("rank").cast("int").alias("rank"),
        )
        .repartition(1)
        .sortWithinPartitions("rank")
        .write.mode("errorifexists")
        .option("header", True)
        .csv(path)
    )


def publish_jdbc(daily_rank: DataFrame, url: str, properties: dict | None = None,
                 site_table: str = "target_site", rank_table: str = "daily_visit_rank") -> None:
    """Append the site directory and the daily ranks to two database tables."""
    props = dict(properties or {})
    sites = daily_rank.select(F.col("site_id").alias("targetSiteID"), "domain").distinct()
    sites.write.jdbc(url, site_table, mode="append", properties=props)
    ranks = rank_table_rows(daily_rank).withColumn("date", F.to_date("date", "yyyyMMdd"))
    ranks.write.jdbc(url, rank_table, mode="append", properties=props)
