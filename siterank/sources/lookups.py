"""Label dictionaries and the server-address map.

Both come as name-to-id (or address-to-name) lines where a later line wins
over an earlier one with the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.functions.net import strip_blanks


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of small text files with their 1-based position in the file."""
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("pos", "text")
    ).select((F.col("pos") + 1).alias("line_no"), "text")


def read_dimension_tsv(spark: SparkSession, path: str, dimension: str) -> DataFrame:
    """Read a ``name<TAB>id`` dictionary file into (dimension, line_no, name, id)."""
    lines = _numbered_lines(spark, path)
    parts = F.split(F.col("text"), "\t")
    return lines.select(
        F.lit(dimension).alias("dimension"),
        F.col("line_no").cast("int").alias("line_no"),
        F.get(parts, 0).alias("name"),
        strip_blanks(F.get(parts, 1)).try_cast("int").alias("id"),
    )


def read_ip_domains_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read an ``ip<TAB>domain`` map file into (line_no, ip, domain)."""
    lines = _numbered_lines(spark, path)
    parts = F.split(F.col("text"), "\t")
    return lines.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        F.get(parts, 0).alias("ip"),
        F.get(parts, 1).alias("domain"),
    )


def load_dimension(labels: DataFrame) -> DataFrame:
    """Normalize label dictionaries into one row per (dimension, name).

    Names lose leading and trailing spaces and tabs and are lowercased; empty
    names and lines without an id are skipped; for a repeated name the line
    with the largest ``line_no`` gives the id. Dimensions never mix.
    """
    name = F.lower(strip_blanks("name"))
    return (
        labels.select("dimension", "line_no", name.alias("name"), "id")
        .where((F.col("name") != "") & F.col("id").isNotNull())
        .groupBy("dimension", "name")
        .agg(F.max_by("id", "line_no").alias("id"))
    )


def load_ip_domains(ip_domains: DataFrame) -> DataFrame:
    """Normalize the server-address map into one row per address.

    Address and name are trimmed of spaces and tabs and lowercased; lines
    with either part empty are skipped; the latest line wins. Names are not
    reduced to sites.
    """
    ip = F.lower(strip_blanks("ip"))
    domain = F.lower(strip_blanks("domain"))
    return (
        ip_domains.select("line_no", ip.alias("ip"), domain.alias("domain"))
        .where((F.col("ip") != "") & (F.col("domain") != ""))
        .groupBy("ip")
        .agg(F.max_by("domain", "line_no").alias("domain"))
    )
