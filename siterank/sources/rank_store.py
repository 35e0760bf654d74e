"""The stored rank history as a table that is replaced in one step.

Below the table's folder, each change writes the rows of the days it touches to a new
folder of its own. The file ``current`` lists the folder that holds each day. A reader
sees the history that this file names; a change ends with the atomic renaming of a new
list over it. A change that stops earlier leaves the old history in place, and days
that it does not touch are never rewritten. Only one job may change a table at a time.

Renaming over a file is atomic on HDFS and on local and shared POSIX file systems.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.functions.time import parse_compact_date
from siterank.sources.history import HISTORY_COLUMNS

HISTORY_SCHEMA = (
    "target_site_id string, log_type_id bigint, rank_num bigint, daily_visitor_count bigint, "
    "daily_visit_count bigint, daily_session_count bigint, daily_session_duration bigint, "
    "rank_score double, date string"
)

# Rows whose date is not a real one are stored together.
NO_DAY = "none"


def _day(date: str = "date"):
    return F.when(parse_compact_date(date).isNotNull(), F.col(date)).otherwise(F.lit(NO_DAY))


def _listed(spark: SparkSession, folder: str) -> dict[str, str]:
    """Which folder holds each stored day; one entry per day."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/current")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return {}
    return dict(row.value.split("\t") for row in spark.read.text(f"{folder}/current").collect())


def _switch(spark: SparkSession, folder: str, days: dict[str, str]) -> None:
    """Write a new list of days beside the current one and rename it over that."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    new = hadoop.Path(f"{folder}/next-{uuid.uuid4().hex}")
    stream = new.getFileSystem(conf).create(new, False)
    stream.write("".join(f"{day}\t{part}\n" for day, part in sorted(days.items())).encode())
    stream.close()
    over = spark._sc._gateway.new_array(hadoop.Options.Rename, 1)
    over[0] = hadoop.Options.Rename.OVERWRITE
    current = hadoop.Path(f"{folder}/current")
    hadoop.FileContext.getFileContext(current.getFileSystem(conf).getUri(), conf).rename(new, current, over)


def read_rank_store(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the current history; empty if nothing was stored yet."""
    parts = [f"{folder}/{part}/stored_day={day}" for day, part in _listed(spark, folder).items()]
    if not parts:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(*parts)


def replace_days(rows: DataFrame, folder: str, days: set[str] | None = None) -> None:
    """Put ``rows`` in the place of all stored rows of ``days``, or of all rows.

    ``days`` are dates as text (``yyyyMMdd``) or ``NO_DAY``; ``rows`` must hold no others.
    """
    spark = rows.sparkSession
    part = f"change-{uuid.uuid4().hex}"
    stored = rows.select(*HISTORY_COLUMNS, _day().alias("stored_day"))
    stored.repartition("stored_day", F.pmod(F.xxhash64("target_site_id"), F.lit(4))).write.partitionBy(
        "stored_day").parquet(f"{folder}/{part}")
    found = {row.stored_day for row in spark.read.schema(f"{HISTORY_SCHEMA}, stored_day string").parquet(
        f"{folder}/{part}").select("stored_day").distinct().collect()}
    if days is not None and not found <= days:
        raise ValueError(f"rows of other days than those to replace: {sorted(found - days)}")
    kept = {} if days is None else {
        day: at for day, at in _listed(spark, folder).items() if day not in days}
    _switch(spark, folder, kept | dict.fromkeys(found, part))
