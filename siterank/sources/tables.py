"""Named Parquet tables kept side by side in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siterank.config import GATEWAY_SCHEMA

# Column types of the raw tables. Reading with them skips the footer-reading
# job that schema discovery would otherwise start for every table.
TABLE_SCHEMAS = {
    "gateway_log": GATEWAY_SCHEMA,
    "beacon_log": "line string",
    "blocklist": "fraud_ip string",
    "rank_history": (
        "target_site_id string, log_type_id bigint, rank_num bigint, "
        "daily_visitor_count bigint, daily_visit_count bigint, daily_session_count bigint, "
        "daily_session_duration bigint, rank_score double, date string"
    ),
    "geo_ranges": "ip_from bigint, ip_to bigint, country string, province string, city string",
    "dim_labels": "dimension string, line_no int, name string, id int",
    "suffixes": "rule string",
    "client_rules": "kind string, priority int, pattern string, label string",
    "ip_domains": "line_no bigint, ip string, domain string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections push into the scan.

    Known tables are read with their declared column types; others with the
    types stored in the files.
    """
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
