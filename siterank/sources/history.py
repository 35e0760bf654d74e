"""Stored daily ranks: read from a table or a database, dates parsed back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.functions.time import parse_compact_date

HISTORY_COLUMNS = (
    "target_site_id",
    "log_type_id",
    "rank_num",
    "daily_visitor_count",
    "daily_visit_count",
    "daily_session_count",
    "daily_session_duration",
    "rank_score",
    "date",
)


def scan_rank_history(history: DataFrame) -> DataFrame:
    """Add ``day``: the ``yyyyMMdd`` text of ``date`` as a date, null when invalid.

    No row is dropped and the stored columns are unchanged.
    """
    return history.select(*HISTORY_COLUMNS, parse_compact_date("date").alias("day"))


def read_rank_history_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "daily_visit_rank",
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read stored ranks from a database table, split into parallel range reads.

    The database columns follow the rank table's CSV names; they are renamed
    to the history columns and the date text is parsed like
    :func:`scan_rank_history`.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column and num_partitions:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    raw = reader.load()
    renamed = raw.select(
        F.col("targetSiteID").alias("target_site_id"),
        F.col("logTypeID").cast("bigint").alias("log_type_id"),
        F.col("rankNum").cast("bigint").alias("rank_num"),
        F.col("dailyVisitorCount").cast("bigint").alias("daily_visitor_count"),
        F.col("dailyVisitCount").cast("bigint").alias("daily_visit_count"),
        F.col("dailySessionCount").cast("bigint").alias("daily_session_count"),
        F.col("dailySessionDuration").cast("bigint").alias("daily_session_duration"),
        F.col("rankScore").cast("double").alias("rank_score"),
        F.date_format(F.col("date"), "yyyyMMdd").alias("date"),
    )
    return scan_rank_history(renamed)
