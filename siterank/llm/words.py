"""Column expressions and joins on the words of texts, all inside the JVM."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Everything in ASCII but digits and lower-case letters separates words.
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column) -> Column:
    """Lower-cased words of ASCII letters, digits and non-ASCII characters; null has none."""
    parts = F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_ALPHANUMERIC)
    return F.array_remove(parts, "")


def word_count(text: Column) -> Column:
    """How many ``words`` a text has; cheaper, as letters keep their case."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.size(F.array_remove(parts, "")).cast("long")


def with_row_key(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Reduce ``df`` to its id, its text (null: empty) and a key for joining results back.

    The key is a digest of the text plus a hash of the id. Rows that agree in
    both have the same text, so results that depend on the text alone fit each
    of them, whether ids are missing or repeated. The id keeps one text with
    very many copies from becoming one hot join key.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return df.select(
        F.col(id_col).alias("id"),
        text.alias("text"),
        F.unhex(F.md5(text)).alias("text_key"),
        F.xxhash64(F.col(id_col)).alias("id_key"),
    )


ROW_KEY = ["text_key", "id_key"]


def aligned(tokens: DataFrame, postings: DataFrame) -> DataFrame:
    """Look up every word in a positional index and keep places where the phrase stands.

    ``tokens`` has the row key and the array ``words``. ``postings`` has
    ``word``, its ``offset`` in an entry, and the entry's ``phrase`` (words that
    must stand consecutively) with ``phrase_offset``, its place in the entry;
    other columns are passed on. The result has one row per agreeing word, with
    ``start``, the word number in the text at which the entry would begin.

    The caller decides whether the index is broadcast. The words array is only
    read for rows that the join keeps.
    """
    hits = tokens.select(*ROW_KEY, "words", F.posexplode_outer("words").alias("pos", "word")).join(
        postings, "word"
    )
    start = F.col("pos") - F.col("offset")
    begin = start + F.col("phrase_offset")
    stands = (begin >= 0) & (
        F.slice("words", F.greatest(begin, F.lit(0)) + 1, F.size("phrase")) == F.col("phrase")
    )
    return hits.where(stands).select(
        *ROW_KEY, start.alias("start"),
        *[c for c in postings.columns if c not in ("phrase", "phrase_offset")],
    )
