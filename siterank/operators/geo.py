"""Visitor addresses mapped to country, region and city codes.

Location ranges are inclusive, non-overlapping ranges of the numeric IPv4
address. A bare range join would be a nested loop, so each range is exploded
into the /16 blocks it touches; a hit then joins on its own block with an
equality and checks the bounds. The exploded table has at most one row per
range plus one per /16 block (65,536), whatever the traffic volume, so it is
broadcast and the hits are never shuffled for the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.functions.net import ipv4_number, strip_blanks
from siterank.session import bounded

_BLOCK_BITS = 16


def geo_blocks(ranges: DataFrame) -> DataFrame:
    """Ranges exploded to the /16 blocks they touch, codes lowercased.

    A null province or city becomes ''.
    """
    return ranges.where(
        F.col("ip_from").isNotNull() & F.col("ip_to").isNotNull() & (F.col("ip_from") <= F.col("ip_to"))
    ).select(
        F.explode(
            F.sequence(
                F.shiftright("ip_from", _BLOCK_BITS), F.shiftright("ip_to", _BLOCK_BITS)
            )
        ).alias("_geo_block"),
        F.col("ip_from").alias("_geo_from"),
        F.col("ip_to").alias("_geo_to"),
        F.lower("country").alias("_geo_country"),
        F.coalesce(F.lower("province"), F.lit("")).alias("_geo_province"),
        F.coalesce(F.lower("city"), F.lit("")).alias("_geo_city"),
    )


def add_location(df: DataFrame, ip: str, ranges: DataFrame) -> DataFrame:
    """Add ``country``, ``province`` and ``city`` for the address in column ``ip``.

    The address is trimmed of spaces and tabs and must be four integers
    0-255. A miss, a null or a malformed address gives '' for all three.
    """
    blocks = bounded(geo_blocks(ranges), what="location ranges")
    df = df.withColumn("_geo_n", ipv4_number(strip_blanks(F.col(ip))))
    cond = (F.shiftright(F.col("_geo_n"), _BLOCK_BITS) == F.col("_geo_block")) & F.col(
        "_geo_n"
    ).between(F.col("_geo_from"), F.col("_geo_to"))
    joined = df.join(blocks, cond, "left")
    return (
        joined.withColumn("country", F.coalesce(F.col("_geo_country"), F.lit("")))
        .withColumn("province", F.coalesce(F.col("_geo_province"), F.lit("")))
        .withColumn("city", F.coalesce(F.col("_geo_city"), F.lit("")))
        .drop("_geo_n", "_geo_block", "_geo_from", "_geo_to", "_geo_country", "_geo_province",
              "_geo_city")
    )


def geolocate(addresses: DataFrame, ranges: DataFrame, ip: str = "user_ip") -> DataFrame:
    """One row per distinct address, null included: (user_ip, country, province, city)."""
    distinct = addresses.select(F.col(ip).alias("user_ip")).distinct()
    return add_location(distinct, "user_ip", ranges).select(
        "user_ip", "country", "province", "city"
    )
