"""Session settings, shared work folders and guarded broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.config import MAX_BROADCAST_ROWS


# Hadoop's default compression codecs, plus the LZO codec bundled with Spark.
_CODECS_WITH_LZO = (
    "org.apache.hadoop.io.compress.DefaultCodec",
    "org.apache.hadoop.io.compress.GzipCodec",
    "org.apache.hadoop.io.compress.BZip2Codec",
    "org.apache.hadoop.io.compress.DeflateCodec",
    "org.apache.hadoop.io.compress.SnappyCodec",
    "org.apache.hadoop.io.compress.Lz4Codec",
    "org.apache.hadoop.io.compress.ZStandardCodec",
    "io.airlift.compress.lzo.LzopCodec",
)


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "siterank", lzo: bool = False) -> SparkSession:
    """Create or reuse a session configured for the jobs.

    Times are handled in UTC, adaptive execution re-plans joins and partition
    counts at run time, skewed sort-merge joins are split, and checkpoint
    files of DataFrames no longer referenced are removed (long-running
    streams checkpoint their rankings once per batch). With ``lzo`` set,
    ``.lzo`` log files are read (and can be written) like gzip files.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if lzo:
        builder = builder.config("spark.hadoop.io.compression.codecs", ",".join(_CODECS_WITH_LZO))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local-mode session without
    the setting gets a private folder of its own; a cluster session must name
    a folder that every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="siterank-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_folder(spark: SparkSession, name: str) -> str:
    """Return a new, not yet existing folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded(df: DataFrame, limit: int = MAX_BROADCAST_ROWS, what: str = "lookup") -> DataFrame:
    """Broadcast hint for a lookup table whose row count is checked first.

    Tables above ``limit`` rows are returned without the hint, so Spark plans
    a shuffled join for them instead of shipping them to every task.
    """
    rows = df.limit(limit + 1).count()
    if rows <= limit:
        return F.broadcast(df)
    return df
