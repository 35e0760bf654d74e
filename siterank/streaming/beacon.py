"""Beacon lines as a stream, parsed into stored hits.

Parsing, site reduction and client labelling are stateless (site rules are
a static broadcast table and client rules a compiled expression), so the
stream writes with Spark's file sink, whose commit log gives exactly-once
appends across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siterank.config import BEACON_MARKER
from siterank.operators.clients import ClientRules
from siterank.operators.sites import SuffixRules
from siterank.plans.hits import beacon_hits


def stream_hits(lines_stream: DataFrame, rules: SuffixRules, clients: ClientRules,
                marker: str = BEACON_MARKER) -> DataFrame:
    """Beacon hits of a stream of log lines (column ``line``)."""
    marked = lines_stream.where(F.col("line").contains(marker)).select("line")
    return beacon_hits(marked, rules, clients)


def start_beacon_hits(lines_stream: DataFrame, rules: SuffixRules, clients: ClientRules,
                      hits_table: str, checkpoint: str, available_now: bool = False,
                      processing_time: str | None = None) -> StreamingQuery:
    """Continuously append parsed beacon hits to ``hits_table``, partitioned by day."""
    writer = (
        stream_hits(lines_stream, rules, clients)
        .writeStream.format("parquet")
        .option("path", hits_table)
        .option("checkpointLocation", checkpoint)
        .partitionBy("day")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
