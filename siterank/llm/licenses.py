"""Licence notices in documents, found through a positional index of rare words.

Every notice is a list of words with one key phrase that must stand in the text
word for word. The index holds, per notice, its rarest words: those with the
highest inverse document frequency, measured over all documents. A text's words
are looked up in that index; postings that agree on where the notice would
begin support each other, and the key phrase is verified there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siterank.llm.words import ROW_KEY, aligned, with_row_key, word_count, words


@dataclass(frozen=True)
class Notice:
    """A notice's label, its words, and the phrase in it that is mandatory."""

    label: str
    text: str
    key_phrase: str
    basic: bool = False


# Short phrases that count as a notice wherever they stand.
PHRASES = (
    Notice("cc-by", "cc by", "cc by", basic=True),
    Notice("gpl", "general public license", "general public license", basic=True),
    Notice("reserved", "all rights reserved", "all rights reserved", basic=True),
)

# Opening words of common licences.
NOTICES = (
    Notice("apache", "licensed under the apache license version 2 0", "apache license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without "
           "modification are permitted", "source and binary forms"),
    Notice("lgpl", "gnu lesser general public license", "lesser general public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy "
           "of this software", "permission is hereby granted free of charge"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
)

# Words of a notice that the index holds, at most half of them.
INDEXED_WORDS = 4


def _postings(documents: DataFrame, notices: tuple[Notice, ...], indexed: int) -> DataFrame:
    """The index: per notice, its rarest words over all documents and their places."""
    rows = []
    for number, notice in enumerate(notices):
        tokens, phrase = notice.text.split(), notice.key_phrase.split()
        at = next(i for i in range(len(tokens)) if tokens[i:i + len(phrase)] == phrase)
        keep = min(indexed, (len(tokens) + 1) // 2)
        rows += [(number, notice.label, notice.basic, word, offset, phrase, at, keep)
                 for offset, word in enumerate(tokens)]
    entries = documents.sparkSession.createDataFrame(
        rows, "notice int, label string, basic boolean, word string, offset int, "
              "phrase array<string>, phrase_offset int, keep int")
    vocabulary = F.array(*[F.lit(w) for w in sorted({row[3] for row in rows})])
    frequency = (
        documents.select(F.explode_outer(F.array_intersect("words", vocabulary)).alias("word"))
        .groupBy("word").agg(F.count("*").alias("n_docs"))
    )
    rarest = Window.partitionBy("notice").orderBy(F.coalesce("n_docs", F.lit(0)), "offset")
    return (
        entries.join(F.broadcast(frequency), "word", "left")
        .withColumn("place", F.row_number().over(rarest))
        .where(F.col("place") <= F.col("keep"))
        .drop("n_docs", "place")
    )


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    notices: tuple[Notice, ...] = PHRASES + NOTICES,
                    indexed: int = INDEXED_WORDS) -> DataFrame:
    """Per document row, the licence notices in its text.

    Returns the id, ``n_words``, the places of basic phrases (``n_base``, with
    the smallest and largest word number in ``first_word`` and ``last_word``),
    ``base_labels`` and ``labels`` (distinct, sorted, comma-joined) and
    ``score``: of the best notice, the share of its indexed words in place.

    Null texts are empty; a text without notices has no places, empty labels
    and score 0; repeated rows are judged one by one; columns other than those
    named are not read.
    """
    keyed = with_row_key(docs, id_col, text_col).withColumn("words", words(F.col("text")))
    tokens = keyed.select(*ROW_KEY, "words")
    places = (
        aligned(tokens, F.broadcast(_postings(tokens, notices, indexed)))
        .groupBy(*ROW_KEY, "notice", "label", "basic", "start")
        .agg((F.count_distinct("offset") / F.first("keep")).alias("share"))
    )
    basic = F.col("basic")
    found = places.groupBy(*ROW_KEY).agg(
        F.count_if(basic).alias("n_base"),
        F.min(F.when(basic, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(basic, F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(basic, F.col("label")))), ",")
        .alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    return keyed.select(F.col("id").alias(id_col), *ROW_KEY,
                        word_count(F.col("text")).alias("n_words")).join(
        found, ROW_KEY, "left"
    ).select(
        id_col, "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
